"""Readers and writers for tables, shapefiles, GeoJSON, CSV and key lists."""

SELECT layer, gid, area, perimeter, area_km2, len(geom)::INT AS n_polygons,
    (len(flatten(geom)) - len(geom))::INT AS n_holes, len(flatten(flatten(geom)))::INT AS n_vertices
FROM boundary_shapes LEFT JOIN shape_measures USING (layer, gid)

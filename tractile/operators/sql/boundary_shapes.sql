-- Every row of the four boundary layers.
SELECT 'state_areas' AS layer, gid, geom FROM state_areas
UNION ALL SELECT 'zip_areas', gid, geom FROM zip_areas
UNION ALL SELECT 'block_groups', gid, geom FROM block_groups
UNION ALL SELECT 'council_districts', gid, geom FROM council_districts

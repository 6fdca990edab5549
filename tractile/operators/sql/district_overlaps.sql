SELECT gid_a AS gid, gid_b AS district_gid, shared_area, share, area_b AS district_area
FROM shared_areas
WHERE layer_a = 'block_groups' AND layer_b = 'council_districts' AND share > 1e-6

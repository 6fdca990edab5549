SELECT gid_a AS bg_gid, gid_b AS zip_gid, geoid, zcta5ce20
FROM meeting_shapes JOIN block_groups b ON b.gid = gid_a JOIN zip_areas z ON z.gid = gid_b
WHERE layer_a = 'block_groups' AND layer_b = 'zip_areas'

SELECT gid_a AS gid, zcta5ce20, share
FROM shared_areas JOIN zip_areas ON zip_areas.gid = gid_b
WHERE layer_a = 'block_groups' AND layer_b = 'zip_areas' AND share > 1e-6

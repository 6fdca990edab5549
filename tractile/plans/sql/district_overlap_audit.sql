SELECT gid_a, gid_b, shared_area, 100 * shared_area / least(area_a, area_b) AS pct_of_smaller,
    CASE WHEN shared_area >= 0.9999 * greatest(area_a, area_b) THEN 'duplicate'
        WHEN pct_of_smaller >= 99.99 THEN 'contained' ELSE 'overlap' END AS kind
FROM shared_areas
WHERE layer_a = 'council_districts' AND layer_b = 'council_districts' AND gid_a < gid_b AND pct_of_smaller > 1e-4

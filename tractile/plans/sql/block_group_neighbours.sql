SELECT gid_a, gid_b,
    CASE WHEN interiors_meet THEN 'overlap' WHEN shared_length > 0 THEN 'edge' ELSE 'corner' END AS contact,
    shared_length
FROM adjoining_block_groups
WHERE gid_a < gid_b

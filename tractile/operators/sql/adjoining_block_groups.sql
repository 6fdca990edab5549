-- Block groups that share a point, in both orders, and each with itself.
SELECT gid_a, gid_b, interiors_meet, shared_length
FROM meeting_shapes
WHERE layer_a = 'block_groups' AND layer_b = 'block_groups'

-- Pairs of shapes that share a point: their outlines meet, or they have area in common.
WITH turns AS (
    SELECT *,
        least(greatest(py, qy), greatest(ry, sy)) - greatest(least(py, qy), least(ry, sy)) AS common_height,
        sign((sx - rx) * (py - ry) - (sy - ry) * (px - rx)) AS p,
        sign((sx - rx) * (qy - ry) - (sy - ry) * (qx - rx)) AS q,
        sign((qx - px) * (ry - py) - (qy - py) * (rx - px)) AS r,
        sign((qx - px) * (sy - py) - (qy - py) * (sx - px)) AS s
    FROM edge_pairs
), evidence AS (
    SELECT layer_a, gid_a, layer_b, gid_b, false AS overlapping,
        if(p = 0 AND q = 0, sqrt((high_x - low_x) ** 2 + common_height ** 2), 0) AS stretch
    FROM turns
    WHERE common_height >= 0 AND p * q <= 0 AND r * s <= 0
    UNION ALL
    SELECT layer_a, gid_a, layer_b, gid_b, true, 0 FROM shared_areas WHERE shared_area > 1e-13 * least(area_a, area_b)
)
SELECT layer_a, gid_a, layer_b, gid_b, bool_or(overlapping) AS interiors_meet, sum(stretch) AS shared_length
FROM evidence
GROUP BY ALL

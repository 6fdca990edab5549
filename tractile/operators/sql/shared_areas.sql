-- The area that two shapes share: a signed sum of the areas between each edge of one and each of the other.
WITH gaps AS (
    SELECT *,
        py - ry + (low_x - px) * (qy - py) / (qx - px) - (low_x - rx) * (sy - ry) / (sx - rx) AS g1,
        py - ry + (high_x - px) * (qy - py) / (qx - px) - (high_x - rx) * (sy - ry) / (sx - rx) AS g2
    FROM edge_pairs
    WHERE low_x < high_x
), totals AS (
    SELECT layer_a, gid_a, layer_b, gid_b, -fsum(sense * sign(qx - px) * sign(sx - rx) * (high_x - low_x)
        * if(g1 * g2 >= 0, abs(g1 + g2), (g1 * g1 + g2 * g2) / abs(g1 - g2))) / 4 AS shared_area
    FROM gaps
    GROUP BY ALL
)
SELECT totals.*, a.area AS area_a, b.area AS area_b, shared_area / a.area AS share
FROM totals
JOIN shape_measures a ON a.layer = layer_a AND a.gid = gid_a
JOIN shape_measures b ON b.layer = layer_b AND b.gid = gid_b

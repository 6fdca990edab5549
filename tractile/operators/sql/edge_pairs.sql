-- All pairs of edges, p to q of shape a and r to s of shape b, whose shapes' boxes meet and whose longitudes overlap.
WITH edges AS NOT MATERIALIZED (
    SELECT *, least(x1, x2) AS west, greatest(x1, x2) AS east,
        unnest(generate_series(floor(west * 256)::BIGINT, floor(east * 256)::BIGINT)) AS strip
    FROM shape_edges JOIN shape_boxes USING (layer, gid)
)
SELECT a.layer AS layer_a, a.gid AS gid_a, b.layer AS layer_b, b.gid AS gid_b, a.sense * b.sense AS sense,
    a.x1 AS px, a.y1 AS py, a.x2 AS qx, a.y2 AS qy, b.x1 AS rx, b.y1 AS ry, b.x2 AS sx, b.y2 AS sy,
    greatest(a.west, b.west) AS low_x, least(a.east, b.east) AS high_x
FROM edges a JOIN edges b ON a.strip = b.strip
WHERE a.ymin <= b.ymax AND b.ymin <= a.ymax AND low_x <= high_x AND a.strip = floor(low_x * 256)

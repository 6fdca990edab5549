-- Area, perimeter and centre of mass of every shape that is not null.
WITH shifted AS (
    SELECT *, x1 - xmin AS u1, y1 - ymin AS v1, x2 - xmin AS u2, y2 - ymin AS v2, sense * (u1 * v2 - u2 * v1) AS wedge
    FROM shape_edges JOIN shape_boxes USING (layer, gid)
)
SELECT layer, gid,
    sum(wedge) / 2 AS area,
    sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) AS perimeter,
    sum(sense * radians(u1 + u2) * (sin(radians(y2)) - sin(radians(y1)))) / 2 * 6371.0088 ** 2 AS area_km2,
    xmin + sum(wedge * (u1 + u2)) / sum(wedge) / 3 AS x,
    ymin + sum(wedge * (v1 + v2)) / sum(wedge) / 3 AS y
FROM shifted
GROUP BY layer, gid, xmin, ymin

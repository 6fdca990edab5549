WITH stray AS (
    SELECT x, y, count(*) AS n_rows
    FROM court_records ANTI JOIN (FROM point_placements WHERE layer = 'block_groups' AND NOT on_border) USING (x, y)
    WHERE usable
    GROUP BY x, y
), feet AS (
    SELECT *,
        least(1, greatest(0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / ((x2 - x1) ** 2 + (y2 - y1) ** 2))) AS t,
        sqrt((x - x1 - t * (x2 - x1)) ** 2 + (y - y1 - t * (y2 - y1)) ** 2) AS d
    FROM stray
    JOIN shape_boxes ON x BETWEEN xmin - 0.05 AND xmax + 0.05 AND y BETWEEN ymin - 0.05 AND ymax + 0.05
    JOIN shape_edges USING (layer, gid)
    WHERE layer = 'block_groups'
), tied AS (
    SELECT x, y, gid, if(min(d) < 1e-12, 0, min(d)) AS gap
    FROM feet WHERE d <= 0.05 GROUP BY x, y, gid
    QUALIFY gap <= min(gap) OVER (PARTITION BY x, y) + 1e-12
)
SELECT x, y, n_rows, min(gid) AS gid, arg_min(gap, gid) AS distance FROM stray LEFT JOIN tied USING (x, y) GROUP BY ALL

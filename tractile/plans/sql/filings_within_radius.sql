WITH centres AS (
    SELECT gid, x, y FROM shape_measures WHERE layer = 'block_groups'
), near AS (
    SELECT gid, 2 * 6371008.8 * asin(least(1, sqrt(sin(radians(r.y - c.y) / 2) ** 2
        + cos(radians(r.y)) * cos(radians(c.y)) * sin(radians(r.x - c.x) / 2) ** 2))) AS metres
    FROM centres c JOIN court_records r ON r.y BETWEEN c.y - 0.01 AND c.y + 0.01
    WHERE countable AND metres <= 1000
)
SELECT gid, count(*) FILTER (metres <= 500) AS n_500m, count(metres) AS n_1000m, min(metres) AS nearest_m
FROM centres LEFT JOIN near USING (gid)
GROUP BY gid

-- Each distinct point of a court record, with every shape that has it inside or on a ring, by ray casting.
WITH points AS (
    SELECT DISTINCT x, y, floor(y * 256)::BIGINT AS strip FROM court_records WHERE usable
), edges AS (
    SELECT *,
        unnest(generate_series(floor(least(y1, y2) * 256)::BIGINT, floor(greatest(y1, y2) * 256)::BIGINT)) AS strip
    FROM shape_edges JOIN shape_boxes USING (layer, gid)
), sides AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM points JOIN edges USING (strip)
    WHERE x BETWEEN xmin AND xmax AND y BETWEEN least(y1, y2) AND greatest(y1, y2)
)
SELECT layer, gid, x, y, bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_border
FROM sides
GROUP BY layer, gid, x, y
HAVING on_border OR count(*) FILTER ((y1 > y) != (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1

WITH reached AS (
    SELECT (floor(x * 256) + i)::INT AS cell_x, (floor(y * 256) + j)::INT AS cell_y,
        1 - (((cell_x + 0.5::DOUBLE) / 256 - x) ** 2 + ((cell_y + 0.5::DOUBLE) / 256 - y) ** 2) / 1e-4 AS nearness
    FROM court_records, range(-3, 4) across(i), range(-3, 4) up(j)
    WHERE countable
)
SELECT cell_x, cell_y, sum(nearness ** 2) AS heat FROM reached WHERE nearness > 1e-9 GROUP BY cell_x, cell_y

WITH boxes AS (
    SELECT * FROM block_groups JOIN shape_boxes USING (gid) WHERE layer = 'block_groups'
), frame AS (
    SELECT min(xmin) AS west, min(ymin) AS south, max(xmax) AS east, max(ymax) AS north
    FROM boxes GROUP BY statefp, countyfp ORDER BY count(*) DESC, statefp, countyfp LIMIT 1
)
SELECT gid, geoid, xmin, ymin, xmax, ymax, n_vertices
FROM boxes JOIN frame ON xmin <= east AND xmax >= west AND ymin <= north AND ymax >= south

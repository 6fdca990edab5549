-- Every edge of every shape. sense is 1 if the interior lies on its left, else -1.
WITH rings AS (
    SELECT layer, gid, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no
    FROM (SELECT layer, gid, unnest(geom) AS polygon FROM boundary_shapes)
), sensed AS (
    SELECT layer, gid, ring, if(ring_no = 1, 1, -1) * sign(list_sum(list_transform(
        list_zip(ring[:-2], ring[2:]), lambda e: (e[1].x - e[2].x) * (e[1].y - y0 + (e[2].y - y0))))) AS sense
    FROM (SELECT *, ring[1].y AS y0 FROM rings)
)
SELECT layer, gid, sense, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
FROM (SELECT layer, gid, sense, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM sensed)
WHERE a != b

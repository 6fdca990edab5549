-- Bounding box and vertex count of every shape that is not null.
SELECT layer, gid, min(v.x) AS xmin, min(v.y) AS ymin, max(v.x) AS xmax, max(v.y) AS ymax, count(*)::INT AS n_vertices
FROM (SELECT layer, gid, unnest(flatten(flatten(geom))) AS v FROM boundary_shapes)
GROUP BY layer, gid

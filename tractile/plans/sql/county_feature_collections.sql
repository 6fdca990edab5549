SELECT statefp, countyfp, count(*) AS n_features, count(*) - count(geom) AS n_null_geometries,
    coalesce(sum(n_vertices), 0)::BIGINT AS n_vertices,
    min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
FROM block_groups b LEFT JOIN shape_boxes s ON s.gid = b.gid AND s.layer = 'block_groups'
GROUP BY statefp, countyfp

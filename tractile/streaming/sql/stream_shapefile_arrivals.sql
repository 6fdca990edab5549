SELECT regexp_replace(path, '\.(shp|dbf|shp\.iso\.xml)$', '') AS dataset, if(count(*) = 3, 'ready', 'waiting') AS state,
    count(*)::INT AS n_files, min(received_at) AS first_at, if(count(*) = 3, max(received_at), NULL) AS ready_at,
    (epoch_us(ready_at) - epoch_us(first_at)) // 1000000 AS wait_seconds
FROM boundary_files
WHERE content IS NOT NULL AND dataset != path
GROUP BY dataset

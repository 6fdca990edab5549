WITH ranked AS (
    SELECT *, share >= max(share) OVER (PARTITION BY gid) - 1e-9 AS leads FROM zip_overlaps
)
SELECT gid, min(zcta5ce20) FILTER (leads) AS zcta5ce20, arg_min(share, zcta5ce20) FILTER (leads) AS share,
    count(leads)::INT AS n_zips
FROM block_groups LEFT JOIN ranked USING (gid)
GROUP BY gid

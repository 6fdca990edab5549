WITH scored AS (
    SELECT gid, rate, ln(1 + rate) AS v, avg(v) OVER () AS m, stddev_pop(v) OVER () AS s, count(*) OVER () AS total
    FROM rented_block_groups
), sums AS (
    SELECT gid_a AS gid, count(*) AS k, sum(v) AS t
    FROM adjoining_block_groups JOIN scored ON gid = gid_b
    GROUP BY gid_a
)
SELECT gid, rate, k::INT AS k,
    if(s = 0 OR k = total, NULL, (t - k * m) / (s * sqrt(k * (total - k) / (total - 1)))) AS z,
    CASE WHEN z > 1.96 THEN 'hot' WHEN z < -1.96 THEN 'cold' ELSE 'none' END AS spot
FROM scored JOIN sums USING (gid)

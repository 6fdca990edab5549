WITH tallied AS (
    SELECT gid, x, y, firm, count(*) OVER (PARTITION BY gid, x, y) AS at_point,
        nullif(count(firm) OVER (PARTITION BY gid, firm), 0) AS by_firm
    FROM placed_filings
    WHERE layer = 'block_groups' AND countable
)
SELECT gid, count(*) AS n_filings, count(DISTINCT (x, y)) AS n_points, max(at_point) / count(*) AS top_point_share,
    count(DISTINCT firm) AS n_plaintiffs, first(firm ORDER BY by_firm DESC NULLS LAST, firm) AS top_plaintiff,
    max(by_firm) / count(*) AS top_plaintiff_share
FROM tallied
GROUP BY gid

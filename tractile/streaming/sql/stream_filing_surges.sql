WITH months AS (
    SELECT gid, date_trunc('month', filing_date)::DATE AS month_start, count(*) AS n_filings
    FROM placed_filings
    WHERE layer = 'block_groups' AND filing_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(sum(n_filings) OVER (PARTITION BY gid ORDER BY month_start
    RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING), 0)::BIGINT AS n_prior
FROM months
QUALIFY year(month_start) BETWEEN 2016 AND 2023 AND n_filings >= 5 AND 4 * n_filings > n_prior

SELECT gid, filing_year, n_filings, n_filings - lag(n_filings) OVER series AS change,
    100 * change / nullif(lag(n_filings) OVER series, 0) AS pct_change,
    if(filing_year >= 2018, avg(n_filings) OVER (series ROWS 2 PRECEDING), NULL) AS mean_3y,
    (sum(n_filings) OVER series)::BIGINT AS running_total
FROM block_group_years
WHERE has_shape
WINDOW series AS (PARTITION BY gid ORDER BY filing_year)

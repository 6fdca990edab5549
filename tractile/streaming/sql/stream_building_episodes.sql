WITH dated AS (
    SELECT x, y, filing_date, count(*) AS n,
        filing_date - lag(filing_date) OVER (PARTITION BY x, y ORDER BY filing_date) > 90 AS after_gap
    FROM court_records
    WHERE usable AND filing_year BETWEEN 2015 AND 2023
    GROUP BY x, y, filing_date
)
SELECT x, y, min(filing_date) AS first_date, max(filing_date) AS last_date, count(*)::INT AS n_days,
    sum(n)::BIGINT AS n_filings
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY x, y ORDER BY filing_date) AS episode FROM dated)
GROUP BY x, y, episode

WITH filed AS (
    SELECT gid, filing_year, count(*) AS n FROM placed_filings WHERE layer = 'council_districts' GROUP BY ALL
)
SELECT gid, filing_year, city, district_no, coalesce(n, 0) AS n_filings
FROM council_districts CROSS JOIN reporting_years LEFT JOIN filed USING (gid, filing_year)

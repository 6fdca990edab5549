WITH filed AS (
    SELECT gid, filing_year, count(*) AS n FROM placed_filings WHERE layer = 'zip_areas' GROUP BY ALL
), estimated AS (
    SELECT zcta5ce20, sum(share * renter_count) AS renters
    FROM zip_overlaps JOIN block_group_census USING (gid)
    GROUP BY zcta5ce20
)
SELECT zcta5ce20, filing_year, coalesce(n, 0) AS n_filings, coalesce(renters, 0) AS est_renters,
    coalesce(100 * n / nullif(renters, 0), 0) AS filing_rate
FROM zip_areas CROSS JOIN reporting_years
LEFT JOIN filed USING (gid, filing_year) LEFT JOIN estimated USING (zcta5ce20)
WHERE geom IS NOT NULL

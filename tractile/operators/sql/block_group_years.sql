-- Every block group and reporting year, with its census counts, filings and rate in whole numbers and hundredths.
WITH filed AS (
    SELECT gid, filing_year, count(*) AS n FROM placed_filings WHERE layer = 'block_groups' GROUP BY ALL
)
SELECT * EXCLUDE (n, geom), geom IS NOT NULL AS has_shape, coalesce(n, 0) AS n_filings,
    if(n IS NULL OR renter_count = 0, 0, (200 * n + renter_count) // nullif(2 * renter_count, 0)) AS whole_rate,
    if(n IS NULL OR renter_count = 0, 0, (20000 * n + renter_count) // nullif(2 * renter_count, 0)) AS hundredths
FROM block_group_census CROSS JOIN reporting_years LEFT JOIN filed USING (gid, filing_year)

WITH totals AS (
    SELECT level, if(digits = 0, 'all', geoid[:digits]) AS code, filing_year, count(*) AS n_areas,
        sum(renter_count)::BIGINT AS renter_count, sum(n_filings)::BIGINT AS n_filings
    FROM block_group_years, (VALUES ('tract', 11), ('county', 5), ('state', 2), ('all', 0)) levels(level, digits)
    WHERE has_shape AND renter_count IS NOT NULL
    GROUP BY ALL
)
SELECT *, (coalesce((20000 * n_filings + renter_count) // nullif(2 * renter_count, 0), 0) * 0.01)::DECIMAL(18, 2)
    AS filing_rate
FROM totals

WITH totals AS (
    SELECT district_gid, filing_year, count(*) AS n_areas,
        sum(renter_count)::BIGINT AS renter_count, sum(n_filings)::BIGINT AS n_filings
    FROM district_overlaps JOIN block_group_years USING (gid)
    WHERE share > 0.2 AND renter_count IS NOT NULL
    GROUP BY ALL
)
SELECT *, (coalesce((20000 * n_filings + renter_count) // nullif(2 * renter_count, 0), 0) * 0.01)::DECIMAL(18, 2)
    AS filing_rate
FROM totals

SELECT statefp, countyfp, filing_year,
    (row_number() OVER (PARTITION BY statefp, countyfp, filing_year
        ORDER BY n_filings::HUGEINT * 1e24::HUGEINT // renter_count DESC, n_filings DESC, geoid))::INT AS place,
    geoid, n_filings, renter_count, 100 * n_filings / renter_count AS filing_rate
FROM block_group_years
WHERE renter_count > 0 AND n_filings > 0
QUALIFY place <= 10

SELECT gid, filing_year, 100 * n_filings / renter_count AS filing_rate,
    rank() OVER (PARTITION BY filing_year ORDER BY n_filings::HUGEINT * 1e24::HUGEINT // renter_count) - 1 AS n_below,
    (1 + 5 * n_below // count(*) OVER (PARTITION BY filing_year))::INT AS rate_class
FROM block_group_years
WHERE has_shape AND renter_count > 0

SELECT gid, filing_year, geoid, n_filings, renter_count, (hundredths * 0.01)::DECIMAL(18, 2) AS filing_rate
FROM block_group_years

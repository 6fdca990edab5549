SELECT gid, filing_year, n_filings, (hundredths * 0.01)::DECIMAL(18, 2) AS filing_rate
FROM block_group_years
WHERE in_census AND n_filings > 0

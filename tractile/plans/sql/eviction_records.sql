SELECT gid, filing_year, filing_year || short_name AS id, short_name AS geog_name, n_filings,
    (hundredths * 0.01)::DECIMAL(18, 2) AS filing_rate, owner_count, renter_count
FROM block_group_years
WHERE in_census AND gid IN (SELECT gid FROM district_overlaps WHERE share > 0.2)

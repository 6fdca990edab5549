SELECT b.gid, filing_year::VARCHAR AS filing_year, filing_year || short_name AS id,
    'Block Group ' || short_name AS geog_name, n_filings, whole_rate AS filing_rate, owner_count, renter_count, x, y
FROM block_group_years b LEFT JOIN shape_measures m ON m.gid = b.gid AND m.layer = 'block_groups'
WHERE countyfp = '025' AND in_census

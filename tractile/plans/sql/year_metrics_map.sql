SELECT gid, geoid, '{' || string_agg(
        printf('"%d":{"n_filings":%d,"filing_rate":%s}', filing_year, n_filings, coalesce(whole_rate::VARCHAR, 'null')),
        ',' ORDER BY filing_year) || '}' AS evictions
FROM block_group_years
GROUP BY gid, geoid

SELECT stusps, date_trunc('month', filing_date)::DATE AS month_start, count(*) AS n_filings,
    count(DISTINCT case_id) AS n_cases
FROM placed_filings JOIN state_areas USING (gid)
WHERE layer = 'state_areas' AND countable
GROUP BY ALL

WITH current_records AS (
    SELECT *
    FROM court_records, (VALUES (true), (false)) moments(at_cutoff)
    WHERE NOT at_cutoff OR received_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY at_cutoff, case_id
        ORDER BY received_at DESC, filing_date DESC, x DESC, y DESC, defendant_address DESC) = 1
)
SELECT gid, filing_year, count(*) FILTER (at_cutoff) AS n_before, count(*) FILTER (NOT at_cutoff) AS n_after
FROM current_records JOIN point_placements USING (x, y)
WHERE layer = 'block_groups' AND countable AND NOT on_border
GROUP BY gid, filing_year

WITH places AS (
    SELECT x, y, bool_or(NOT on_border AND in_census) AS counted, bool_or(NOT on_border) AS inside
    FROM point_placements JOIN block_group_census USING (gid)
    WHERE layer = 'block_groups'
    GROUP BY x, y
), outcomes AS (
    SELECT coalesce(court_county, 'unknown') AS court_county,
        CASE WHEN filing_date IS NULL THEN 'no_date' WHEN filing_year NOT BETWEEN 2016 AND 2023 THEN 'other_year'
            WHEN defendant_address IS NULL THEN 'no_address' WHEN NOT usable THEN 'no_point'
            WHEN counted THEN 'counted' WHEN inside THEN 'no_census_row' WHEN NOT inside THEN 'on_border'
            ELSE 'outside' END AS outcome
    FROM court_records LEFT JOIN places USING (x, y)
)
SELECT court_county, outcome, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY court_county) AS share
FROM outcomes
GROUP BY court_county, outcome

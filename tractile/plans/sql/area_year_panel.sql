WITH members AS (
    SELECT 'county' AS panel, gid FROM block_groups WHERE countyfp = '025'
    UNION SELECT 'city', gid FROM district_overlaps WHERE share > 0.2
)
SELECT panel, gid::VARCHAR AS gid, filing_year, short_name AS block_group_name,
    len(flatten(flatten(geom)))::INT AS n_vertices
FROM members JOIN block_group_census USING (gid) CROSS JOIN reporting_years

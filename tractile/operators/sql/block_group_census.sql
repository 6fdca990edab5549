-- Every block group with the counts of its census row, if it has one.
SELECT b.*, ltrim(b.tractce, '0') || b.blkgrpce AS short_name, t.name AS tract_name, h.tract IS NOT NULL AS in_census,
    h.owner_count, h.renter_count, h.vacant_count, h.median_rent
FROM block_groups b
LEFT JOIN tracts t USING (statefp, countyfp, tractce)
LEFT JOIN housing_census h
    ON (h.statefp, h.countyfp, h.block_group::VARCHAR) = (b.statefp, b.countyfp, b.blkgrpce) AND h.tract = t.name

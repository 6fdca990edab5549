SELECT if(tract_name IS NULL, 'no_tract', 'no_census_row') AS problem, statefp, countyfp, tractce AS tract,
    blkgrpce AS block_group
FROM block_group_census
WHERE NOT in_census
UNION ALL (
    SELECT 'no_block_group', statefp, countyfp, tract, block_group::VARCHAR FROM housing_census
    EXCEPT SELECT 'no_block_group', statefp, countyfp, tract_name, blkgrpce FROM block_group_census
)

SELECT gid, geoid, short_name AS short_id, owner_count, renter_count, owner_count + renter_count AS n_households,
    if(owner_count = 0, 100, if(renter_count = 0, 0, round_even(renter_count / n_households * 100, 0)))::BIGINT
        AS renter_rate
FROM block_group_census
WHERE greatest(owner_count, renter_count) > 0

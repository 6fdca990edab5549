-- Block groups with a shape and renters, with their filings over all reporting years and the mean yearly rate.
SELECT gid, statefp, countyfp, renter_count, sum(n_filings)::BIGINT AS n, 100 * n / (8 * renter_count) AS rate
FROM block_group_years
WHERE has_shape AND renter_count > 0
GROUP BY gid, statefp, countyfp, renter_count

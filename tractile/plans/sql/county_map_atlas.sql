SELECT statefp, countyfp, 2 * count(DISTINCT gid) AS n_features,
    coalesce(sum(owner_count + renter_count) FILTER (filing_year = 2016), 0)::BIGINT AS n_households,
    sum(n_filings)::BIGINT AS n_filings, max(whole_rate) AS max_filing_rate
FROM block_group_years
WHERE greatest(owner_count, renter_count) > 0
GROUP BY statefp, countyfp

WITH parts AS (
    SELECT *, if(median_rent IS NOT NULL AND renter_count > 0, share * renter_count, NULL) AS rent_weight
    FROM district_overlaps JOIN block_group_census USING (gid)
    WHERE in_census
)
SELECT d.gid, count(share) AS n_areas,
    coalesce(sum(share * owner_count), 0) AS est_owners, coalesce(sum(share * renter_count), 0) AS est_renters,
    est_renters / nullif(est_owners + est_renters, 0) AS renter_share,
    sum(rent_weight * median_rent) / sum(rent_weight) AS est_rent
FROM council_districts d LEFT JOIN parts ON district_gid = d.gid
GROUP BY d.gid

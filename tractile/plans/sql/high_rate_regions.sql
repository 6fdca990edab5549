WITH RECURSIVE high AS MATERIALIZED (
    SELECT * FROM rented_block_groups WHERE 100 * n > 24 * renter_count
), links AS MATERIALIZED (
    SELECT gid_a, gid_b FROM adjoining_block_groups WHERE gid_b IN (SELECT gid FROM high)
), reach(gid, other) AS (
    SELECT gid, gid FROM high UNION SELECT gid, gid_b FROM reach JOIN links ON gid_a = other
)
SELECT own.gid, own.rate, min(member.gid) AS region_id, count(*) AS region_areas,
    sum(member.n)::BIGINT AS region_filings, sum(member.renter_count)::BIGINT AS region_renters
FROM high own JOIN reach USING (gid) JOIN high member ON member.gid = other
GROUP BY own.gid, own.rate

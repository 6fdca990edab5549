WITH means AS (
    SELECT gid, statefp, countyfp, n, 8 * renter_count AS e, n / e AS r, sum(n) OVER county / sum(e) OVER county AS m
    FROM rented_block_groups
    WINDOW county AS (PARTITION BY statefp, countyfp)
), spreads AS (
    SELECT *, greatest(0, sum(e * (r - m) ** 2) OVER county / sum(e) OVER county - m / avg(e) OVER county) AS a
    FROM means
    WINDOW county AS (PARTITION BY statefp, countyfp)
)
SELECT gid, n, 100 * r AS raw_rate, 100 * m AS county_rate, if(a = 0, 0, a / (a + m / e)) AS weight,
    100 * (weight * r + (1 - weight) * m) AS shrunken_rate
FROM spreads

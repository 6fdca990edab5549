WITH marked AS (
    SELECT address, x, y, usable AND (x != 0 OR y != 0) AS good FROM court_records WHERE address IS NOT NULL
), best AS (
    SELECT address, x, y, count(*) AS n, count(*) OVER (PARTITION BY address) AS candidates
    FROM marked WHERE good GROUP BY address, x, y
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY n DESC, x, y) = 1
)
SELECT address, n_missing, x, y, coalesce(n, 0) AS n_support, coalesce(candidates, 0) AS n_candidates
FROM (SELECT address, count(*) AS n_missing FROM marked WHERE NOT good GROUP BY address) LEFT JOIN best USING (address)

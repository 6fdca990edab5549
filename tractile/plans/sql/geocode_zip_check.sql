WITH places AS (
    SELECT x, y, list(zcta5ce20) AS codes
    FROM point_placements JOIN zip_areas USING (gid)
    WHERE layer = 'zip_areas'
    GROUP BY x, y
), stated AS (
    SELECT upper(string_split(address, ' ')[-1]) AS zipcode, usable, list_contains(codes, zipcode) AS agrees
    FROM court_records LEFT JOIN places USING (x, y)
)
SELECT zipcode, zipcode IN (SELECT zcta5ce20 FROM zip_areas) AS known, count(*) AS n_rows,
    count(*) FILTER (NOT usable) AS n_no_point, count(*) FILTER (agrees) AS n_agree,
    count(*) FILTER (NOT agrees) AS n_other_zip, count(*) FILTER (usable AND agrees IS NULL) AS n_outside
FROM stated
WHERE regexp_full_match(zipcode, '[A-Z0-9][0-9]{4}')
GROUP BY zipcode

-- Court records with their coordinates, year, and address and plaintiff in the form in which they are compared.
SELECT *, defendant_address_point.x AS x, defendant_address_point.y AS y, year(filing_date)::INT AS filing_year,
    coalesce(abs(x) <= 180 AND abs(y) <= 90, false) AS usable,
    usable AND defendant_address IS NOT NULL AND filing_year BETWEEN 2016 AND 2023 AS countable,
    nullif(trim(regexp_replace(lower(defendant_address), '[ \t-\r]+', ' ', 'g'), ' '), '') AS address,
    nullif(trim(regexp_replace(lower(plaintiff), '[ \t-\r]+', ' ', 'g'), ' '), '') AS firm
FROM eviction_cases

WITH cases AS (
    SELECT address, case_id, min(filing_date) AS filing_date
    FROM court_records
    WHERE address IS NOT NULL AND filing_year BETWEEN 2015 AND 2023
    GROUP BY address, case_id
)
SELECT *, row_number() OVER history AS case_no,
    (filing_date - lag(filing_date) OVER history)::INT AS days_since_previous,
    coalesce(days_since_previous <= 365, false) AS is_serial
FROM cases
WINDOW history AS (PARTITION BY address ORDER BY filing_date, case_id)

SELECT case_id, defendant_address, x, y, filing_date, court_county, plaintiff, received_at
FROM court_records
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY received_at DESC, filing_date DESC, x DESC, y DESC,
    defendant_address DESC, court_county DESC, plaintiff DESC) = 1

SELECT DISTINCT case_id, defendant_address, x, y, filing_date, court_county, plaintiff, received_at FROM court_records

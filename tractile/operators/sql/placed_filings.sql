-- Each record with an address, once per shape that has its point strictly inside.
SELECT * FROM court_records JOIN point_placements USING (x, y) WHERE defendant_address IS NOT NULL AND NOT on_border

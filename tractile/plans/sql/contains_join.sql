SELECT case_id, filing_date, r.x, r.y, p.gid, geoid
FROM court_records r
LEFT JOIN point_placements p ON p.x = r.x AND p.y = r.y AND p.layer = 'block_groups' AND NOT p.on_border
LEFT JOIN block_groups b ON b.gid = p.gid

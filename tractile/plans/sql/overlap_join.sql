SELECT b.gid AS bg_gid, geoid, district_gid, city, district_no, 100 * share AS bg_pct
FROM district_overlaps JOIN block_groups b USING (gid) JOIN council_districts d ON d.gid = district_gid
WHERE share > 0.2

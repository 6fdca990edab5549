SELECT gid AS bg_gid, district_gid, shared_area, 100 * share AS bg_pct,
    100 * shared_area / district_area AS district_pct, share > 0.2 AS qualifies
FROM district_overlaps

SELECT zoom::INT AS zoom, least(floor(2 ** zoom * (x + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
    floor(2 ** zoom * (1 - asinh(tan(radians(y))) / pi()) / 2)::INT AS tile_y, filing_year, count(*) AS n_filings
FROM court_records, range(4, 15) zooms(zoom)
WHERE countable AND abs(y) <= 85
GROUP BY ALL

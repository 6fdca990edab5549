WITH received AS (
    SELECT gid, filing_date, make_timestamp(epoch_us(received_at))::DATE AS received_on
    FROM placed_filings
    WHERE layer = 'council_districts'
)
SELECT gid AS district_gid, date_trunc('week', received_on)::DATE - 7 * back::INT AS window_start,
    count(*) AS n_filings, count(*) FILTER (received_on - filing_date > 30) AS n_late
FROM received, range(4) weeks(back)
GROUP BY ALL

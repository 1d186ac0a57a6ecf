-- Bounds of recency, frequency and monetary over each month and the eleven before it.
-- Exact while a month has fewer than 2,000 values of a measure.
WITH clean AS (
    -- one row per booking_id with a guest and a catalogue listing
    SELECT DISTINCT b.booking_id, b.user_id, b.listing_id, b.booked_at, b.ingested_at, b.nights, b.source
    FROM bookings b
    WHERE b.user_id IS NOT NULL
      AND b.listing_id IN (SELECT listing_id FROM listings)
),
seqd AS (
    SELECT c.user_id, c.booking_id, c.listing_id, c.booked_at, l.price,
           epoch_us(c.booked_at) // 86400000000 AS day,
           row_number() OVER (PARTITION BY c.user_id ORDER BY c.booked_at, c.booking_id) AS seq,
           first_value(l.price) OVER (PARTITION BY c.user_id ORDER BY c.booked_at, c.booking_id) AS p1,
           sum(l.price) OVER (PARTITION BY c.user_id ORDER BY c.booked_at, c.booking_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s_before,
           count(*) FILTER (WHERE l.price IS NULL) OVER (PARTITION BY c.user_id ORDER BY c.booked_at, c.booking_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_null_before,
           lag(epoch_us(c.booked_at) // 86400000000) OVER (PARTITION BY c.user_id ORDER BY c.booked_at, c.booking_id) AS prev_day
    FROM clean c JOIN listings l ON c.listing_id = l.listing_id
),
log AS (
    SELECT user_id, CAST(seq AS INTEGER) AS seq, booking_id, listing_id, booked_at,
           CAST(COALESCE(day - prev_day, 0) AS INTEGER) AS gap_days, price,
           CASE WHEN COALESCE(n_null_before, 0) = 0 AND p1 IS NOT NULL
                THEN (p1 + COALESCE(s_before, 0)) / seq END AS running_avg_price
    FROM seqd
),
positives AS (
    SELECT CAST(date_trunc('month', make_timestamp(epoch_us(booked_at))) AS DATE) AS month, unnest([
        {'measure': 'recency', 'value': CAST(gap_days AS DOUBLE)},
        {'measure': 'frequency', 'value': CAST(seq - 1 AS DOUBLE)},
        {'measure': 'monetary', 'value': running_avg_price}], recursive := true)
    FROM log WHERE seq > 1
),
months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM positives
),
windows AS (
    SELECT m.month, k.measure, p.value,
           row_number() OVER (PARTITION BY m.month, k.measure ORDER BY p.value) AS place,
           count(p.value) OVER (PARTITION BY m.month, k.measure) AS n
    FROM months m CROSS JOIN (VALUES ('recency'), ('frequency'), ('monetary')) k(measure)
    LEFT JOIN positives p ON p.measure = k.measure AND p.value IS NOT NULL AND NOT isnan(p.value)
         AND p.month <= m.month AND p.month > m.month - INTERVAL 12 MONTH
)
SELECT month, measure, max(n) AS examples, min(value) AS min_value,
       min(value) FILTER (WHERE place >= ceil(0.5 * n)) AS median_value,
       min(value) FILTER (WHERE place >= ceil(0.98 * n)) AS p98_value
FROM windows GROUP BY month, measure

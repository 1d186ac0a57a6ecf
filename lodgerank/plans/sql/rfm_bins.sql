-- RFM bands at fractions of the maxima over the positives.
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
    SELECT user_id, listing_id, 1 AS label, CAST(seq - 1 AS INTEGER) AS frequency,
           gap_days AS recency, running_avg_price AS monetary
    FROM log WHERE seq > 1
),
mx AS (SELECT max(recency) AS r, max(frequency) AS f, max(monetary) AS m FROM positives),
bins AS (
    SELECT user_id, listing_id, frequency,
           CASE WHEN recency IS NULL THEN 'null' WHEN recency < 0 THEN 'out_of_range'
                WHEN recency < 0.33::DOUBLE * r THEN 'high' WHEN recency < 0.66::DOUBLE * r THEN 'medium' ELSE 'low' END AS recency_bin,
           CASE WHEN frequency IS NULL THEN 'null' WHEN frequency < 0 THEN 'out_of_range'
                WHEN frequency < 0.20::DOUBLE * f THEN 'low' WHEN frequency < 0.80::DOUBLE * f THEN 'medium' ELSE 'high' END AS frequency_bin,
           CASE WHEN monetary IS NULL THEN 'null' WHEN monetary < 0 THEN 'out_of_range'
                WHEN monetary < 0.15::DOUBLE * m THEN 'low' WHEN monetary < 0.50::DOUBLE * m THEN 'medium' ELSE 'high' END AS monetary_bin
    FROM positives, mx
)
SELECT user_id, frequency, recency_bin, frequency_bin, monetary_bin FROM bins

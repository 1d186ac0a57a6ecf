-- Declared booking counts that disagree with the clean log.
WITH clean AS (
    -- one row per booking_id with a guest and a catalogue listing
    SELECT DISTINCT b.booking_id, b.user_id, b.listing_id, b.booked_at, b.ingested_at, b.nights, b.source
    FROM bookings b
    WHERE b.user_id IS NOT NULL
      AND b.listing_id IN (SELECT listing_id FROM listings)
),
counts AS (SELECT user_id, count(*) AS log_bookings FROM clean GROUP BY user_id)
SELECT COALESCE(g.user_id, c.user_id) AS user_id, g.declared_bookings, COALESCE(c.log_bookings, 0) AS log_bookings
FROM guests g FULL OUTER JOIN counts c ON g.user_id = c.user_id
WHERE g.declared_bookings IS DISTINCT FROM COALESCE(c.log_bookings, 0)

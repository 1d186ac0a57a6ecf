-- Guests with at least two clean bookings.
WITH clean AS (
    -- one row per booking_id with a guest and a catalogue listing
    SELECT DISTINCT b.booking_id, b.user_id, b.listing_id, b.booked_at, b.ingested_at, b.nights, b.source
    FROM bookings b
    WHERE b.user_id IS NOT NULL
      AND b.listing_id IN (SELECT listing_id FROM listings)
)
SELECT user_id, count(*) AS frequency FROM clean GROUP BY user_id HAVING count(*) >= 2

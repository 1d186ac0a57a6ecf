-- Ten most booked listings per area.
WITH clean AS (
    -- one row per booking_id with a guest and a catalogue listing
    SELECT DISTINCT b.booking_id, b.user_id, b.listing_id, b.booked_at, b.ingested_at, b.nights, b.source
    FROM bookings b
    WHERE b.user_id IS NOT NULL
      AND b.listing_id IN (SELECT listing_id FROM listings)
),
cnt AS (SELECT listing_id, count(*) AS bookings FROM clean GROUP BY listing_id)
SELECT neighbourhood_group, CAST(rk AS INTEGER) AS popularity_rank, listing_id, bookings
FROM (SELECT l.neighbourhood_group, c.listing_id, c.bookings,
             row_number() OVER (PARTITION BY l.neighbourhood_group ORDER BY c.bookings DESC, c.listing_id) AS rk
      FROM cnt c JOIN listings l ON l.listing_id = c.listing_id
      WHERE l.neighbourhood_group IS NOT NULL)
WHERE rk <= 10

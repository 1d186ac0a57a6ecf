-- Quarantined bookings with the first failing reason.
WITH d AS (SELECT DISTINCT booking_id, user_id, listing_id, booked_at, ingested_at, nights, source FROM bookings)
SELECT d.*,
       CASE WHEN user_id IS NULL THEN 'null_user' WHEN listing_id IS NULL THEN 'null_listing'
            ELSE 'unknown_listing' END AS reason
FROM d
WHERE user_id IS NULL OR listing_id IS NULL OR listing_id NOT IN (SELECT listing_id FROM listings)

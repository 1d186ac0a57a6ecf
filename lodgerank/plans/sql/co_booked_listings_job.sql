-- Each listing's ten listings with the largest share of common guests, over all pairs.
WITH booked AS (
    SELECT DISTINCT user_id, listing_id FROM bookings
    WHERE user_id IS NOT NULL AND listing_id IN (SELECT listing_id FROM listings)
),
sizes AS (SELECT listing_id, count(*) AS guests FROM booked GROUP BY listing_id),
pairs AS (
    SELECT a.listing_id AS x, b.listing_id AS y, count(*) AS guests_both
    FROM booked a JOIN booked b ON a.user_id = b.user_id AND a.listing_id <> b.listing_id
    GROUP BY a.listing_id, b.listing_id
),
shared AS (
    SELECT x, y, guests_both, p.guests + q.guests - guests_both AS guests_either
    FROM pairs JOIN sizes p ON p.listing_id = x JOIN sizes q ON q.listing_id = y
)
SELECT x AS listing_id_x, CAST(place AS INTEGER) AS overlap_rank, y AS listing_id_y, guests_both, guests_either,
       guests_both / guests_either AS overlap
FROM (SELECT *, row_number() OVER (PARTITION BY x ORDER BY guests_both / guests_either DESC, y) AS place FROM shared)
WHERE place <= 10

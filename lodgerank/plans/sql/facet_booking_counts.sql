-- Listings, clean bookings and distinct guests per facet value.
WITH clean AS (
    -- one row per booking_id with a guest and a catalogue listing
    SELECT DISTINCT b.booking_id, b.user_id, b.listing_id, b.booked_at, b.ingested_at, b.nights, b.source
    FROM bookings b
    WHERE b.user_id IS NOT NULL
      AND b.listing_id IN (SELECT listing_id FROM listings)
),
facets AS (
    SELECT listing_id, metadata_type, metadata_value FROM (
        SELECT listing_id,
               COALESCE(CAST(host_is_superhost AS VARCHAR), 'null') AS host_is_superhost,
               COALESCE(neighbourhood_group, 'null') AS neighbourhood,
               CASE WHEN accommodates IS NULL THEN 'null' WHEN accommodates > 10 THEN '+10'
               ELSE CAST(accommodates AS VARCHAR) END AS accommodates,
               CASE WHEN price IS NULL THEN 'null'
               WHEN price >= 0.0::DOUBLE AND price <= 50.99::DOUBLE THEN '0-50'
               WHEN price > 50.99::DOUBLE AND price <= 100.99::DOUBLE THEN '51-100'
               WHEN price > 100.99::DOUBLE AND price <= 200.99::DOUBLE THEN '101-200'
               WHEN price > 200.99::DOUBLE AND price <= 300.99::DOUBLE THEN '201-300'
               WHEN price > 300.99::DOUBLE AND price <= 500.99::DOUBLE THEN '301-500'
               ELSE '500+' END AS price_bin,
               CASE WHEN review_scores_rating IS NULL THEN 'null'
               WHEN review_scores_rating < 2.0::DOUBLE THEN '0-1'
               WHEN review_scores_rating < 4.0::DOUBLE THEN '2-3'
               WHEN review_scores_rating < 4.4::DOUBLE THEN '4-4.3'
               WHEN review_scores_rating < 4.9::DOUBLE THEN '4.4-4.8'
               WHEN review_scores_rating <= 5.0::DOUBLE THEN '4.9-5.0'
               ELSE 'out_of_range' END AS rating_bin
        FROM listings
    ) UNPIVOT (metadata_value FOR metadata_type IN (host_is_superhost, neighbourhood, accommodates, price_bin, rating_bin))
)
SELECT f.metadata_type, f.metadata_value, count(DISTINCT f.listing_id) AS listings,
       count(c.booking_id) AS bookings, count(DISTINCT c.user_id) AS guests
FROM facets f LEFT JOIN clean c ON c.listing_id = f.listing_id
GROUP BY f.metadata_type, f.metadata_value

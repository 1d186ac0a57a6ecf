-- Capacity as text, folded into '+10' above ten.
SELECT listing_id, accommodates, CASE WHEN accommodates IS NULL THEN 'null' WHEN accommodates > 10 THEN '+10'
               ELSE CAST(accommodates AS VARCHAR) END AS accommodates_category
FROM listings

-- Each listing's nightly price band.
SELECT listing_id, price, CASE WHEN price IS NULL THEN 'null'
               WHEN price >= 0.0::DOUBLE AND price <= 50.99::DOUBLE THEN '0-50'
               WHEN price > 50.99::DOUBLE AND price <= 100.99::DOUBLE THEN '51-100'
               WHEN price > 100.99::DOUBLE AND price <= 200.99::DOUBLE THEN '101-200'
               WHEN price > 200.99::DOUBLE AND price <= 300.99::DOUBLE THEN '201-300'
               WHEN price > 300.99::DOUBLE AND price <= 500.99::DOUBLE THEN '301-500'
               ELSE '500+' END AS price_bin
FROM listings

-- LIBSVM line per listing; the label slot holds the row id.
WITH dict AS (
    SELECT feature_class, feature_type, feature_category,
           CAST(row_number() OVER (ORDER BY feature_class, feature_type, feature_category) AS INTEGER) AS feature_id
    FROM (SELECT DISTINCT feature_class, feature_type, feature_category FROM fm_factors WHERE feature_class <> 'bias')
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
),
enc AS (
    SELECT f.listing_id, d.feature_id
    FROM facets f JOIN dict d
      ON d.feature_class = 'listing' AND d.feature_type = f.metadata_type AND d.feature_category = f.metadata_value
),
pairs AS (SELECT listing_id, string_agg(feature_id || ':1.0', ' ' ORDER BY feature_id) AS p FROM enc GROUP BY listing_id),
rows AS (SELECT listing_id, row_number() OVER (ORDER BY listing_id) AS row_id FROM listings),
dd AS (SELECT count(*) AS d FROM dict)
SELECT r.row_id, r.listing_id,
       concat_ws(' ', CAST(r.row_id AS VARCHAR), pairs.p, CAST(dd.d + 1 AS VARCHAR) || ':0.0') AS libsvm_line
FROM rows r LEFT JOIN pairs ON pairs.listing_id = r.listing_id, dd

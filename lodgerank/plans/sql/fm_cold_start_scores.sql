-- Cold-start FM score of every listing from its own facets.
WITH facets AS (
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
params AS (SELECT feature_type, feature_category, weight, factors FROM fm_factors WHERE feature_class = 'listing'),
w0 AS (SELECT max(weight) AS w0 FROM fm_factors WHERE feature_class = 'bias'),
known AS (
    SELECT f.listing_id, p.weight, p.factors
    FROM facets f JOIN params p ON p.feature_type = f.metadata_type AND p.feature_category = f.metadata_value
),
lin AS (SELECT listing_id, count(*) AS n, sum(weight) AS ws FROM known GROUP BY listing_id),
fac AS (
    SELECT listing_id, i, sum(factors[i]) AS s, sum(factors[i] * factors[i]) AS q
    FROM known, generate_series(1, len(known.factors)) AS t(i)
    GROUP BY listing_id, i
),
pair AS (SELECT listing_id, 0.5 * sum(s * s - q) AS pr FROM fac GROUP BY listing_id),
scores AS (
    SELECT l.listing_id, CAST(COALESCE(lin.n, 0) AS INTEGER) AS n_features,
           w0 + COALESCE(lin.ws, 0) + COALESCE(pair.pr, 0) AS margin
    FROM listings l LEFT JOIN lin USING (listing_id) LEFT JOIN pair USING (listing_id), w0
)
SELECT listing_id, n_features, margin, 1.0 / (1.0 + exp(-margin)) AS y_prob FROM scores

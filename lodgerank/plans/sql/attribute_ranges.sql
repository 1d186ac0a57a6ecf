-- Spread of each numeric attribute over non-null values.
SELECT 'accommodates' AS attribute, min(accommodates)::DOUBLE AS min_value, max(accommodates)::DOUBLE AS max_value,
       (max(accommodates) - min(accommodates))::DOUBLE AS value_range FROM listings
UNION ALL
SELECT 'price', min(price), max(price), max(price) - min(price) FROM listings
UNION ALL
SELECT 'review_scores_rating', min(review_scores_rating), max(review_scores_rating),
       max(review_scores_rating) - min(review_scores_rating) FROM listings

-- Each listing's review score band.
SELECT listing_id, review_scores_rating, CASE WHEN review_scores_rating IS NULL THEN 'null'
               WHEN review_scores_rating < 2.0::DOUBLE THEN '0-1'
               WHEN review_scores_rating < 4.0::DOUBLE THEN '2-3'
               WHEN review_scores_rating < 4.4::DOUBLE THEN '4-4.3'
               WHEN review_scores_rating < 4.9::DOUBLE THEN '4.4-4.8'
               WHEN review_scores_rating <= 5.0::DOUBLE THEN '4.9-5.0'
               ELSE 'out_of_range' END AS rating_bin
FROM listings

-- Usable listings, each area in its most frequent spelling.
WITH named AS (
    SELECT *, regexp_replace(neighbourhood_group, '^\s+|\s+$', '', 'g') AS area
    FROM listings
),
spellings AS (
    SELECT lower(area) AS area_key, area,
           row_number() OVER (PARTITION BY lower(area) ORDER BY count(*) DESC, area) AS place
    FROM named
    WHERE area <> ''
    GROUP BY area
)
SELECT listing_id, host_is_superhost, s.area AS neighbourhood_group, accommodates, price, review_scores_rating
FROM named n
JOIN spellings s ON s.area_key = lower(n.area) AND s.place = 1
WHERE host_is_superhost IN (0, 1)
  AND accommodates >= 1
  AND price > 0 AND isfinite(price)
  AND review_scores_rating BETWEEN 0 AND 5

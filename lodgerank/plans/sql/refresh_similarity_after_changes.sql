-- Top 100 neighbours of the catalogue after the change feed.
WITH ch AS (SELECT DISTINCT * FROM listing_changes ),
win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, change_id DESC) AS rn
                   FROM ch)
    WHERE rn = 1
),
merged AS (
    SELECT COALESCE(l.listing_id, w.listing_id) AS listing_id,
           CASE WHEN w.op = 'upsert' THEN w.host_is_superhost ELSE l.host_is_superhost END AS host_is_superhost,
           CASE WHEN w.op = 'upsert' THEN w.neighbourhood_group ELSE l.neighbourhood_group END AS neighbourhood_group,
           CASE WHEN w.op = 'upsert' THEN w.accommodates ELSE l.accommodates END AS accommodates,
           CASE WHEN w.op = 'upsert' THEN w.price ELSE l.price END AS price,
           CASE WHEN w.op = 'upsert' THEN w.review_scores_rating ELSE l.review_scores_rating END AS review_scores_rating,
           w.change_id AS last_change_id
    FROM listings l FULL OUTER JOIN win w ON l.listing_id = w.listing_id
    WHERE w.op IS NULL OR w.op = 'upsert'
),
l AS (
    SELECT listing_id AS id, host_is_superhost AS sh, neighbourhood_group AS a,
           accommodates AS c, price AS p, review_scores_rating AS r
    FROM merged
),
rg AS (SELECT max(c) - min(c) AS rc, max(p) - min(p) AS rp, max(r) - min(r) AS rr FROM l),
pr AS (
    SELECT x.id AS listing_id_x, y.id AS listing_id_y,
           CASE WHEN x.sh = y.sh THEN 1 ELSE 0 END AS superhost_sim,
           CASE WHEN x.a = y.a THEN 1 ELSE 0 END AS neighbourhood_sim,
           CASE WHEN rc = 0 THEN (CASE WHEN x.c IS NOT NULL AND y.c IS NOT NULL THEN 1.0::DOUBLE END)
                ELSE 1.0::DOUBLE - abs(x.c - y.c)::DOUBLE / rc END AS accommodates_sim,
           CASE WHEN rp = 0 THEN (CASE WHEN x.p IS NOT NULL AND y.p IS NOT NULL THEN 1.0::DOUBLE END)
                ELSE 1.0::DOUBLE - abs(x.p - y.p) / rp END AS price_sim,
           CASE WHEN rr = 0 THEN (CASE WHEN x.r IS NOT NULL AND y.r IS NOT NULL THEN 1.0::DOUBLE END)
                ELSE 1.0::DOUBLE - abs(x.r - y.r) / rr END AS rating_sim
    FROM l x, l y, rg
    WHERE x.id <> y.id
),
sc AS (
    SELECT *, 0.20::DOUBLE * superhost_sim + 0.25::DOUBLE * neighbourhood_sim + 0.10::DOUBLE * accommodates_sim
              + 0.35::DOUBLE * price_sim + 0.10::DOUBLE * rating_sim AS listing_sim
    FROM pr
),
nb AS (
    SELECT listing_id_x, listing_id_y, listing_sim, superhost_sim, neighbourhood_sim,
           accommodates_sim, price_sim, rating_sim, CAST(rk AS INTEGER) AS similarity_rank
    FROM (SELECT *, row_number() OVER (PARTITION BY listing_id_x
                                      ORDER BY round(listing_sim, 9) DESC NULLS LAST, listing_id_y) AS rk
          FROM sc)
    WHERE rk <= 100
)
SELECT * FROM nb

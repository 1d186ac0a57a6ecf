-- Hit rate, recall and mean reciprocal rank of three recommenders that see only
-- bookings before the cutoff, over repeat guests with a new booking after it.
WITH bookings AS (
    SELECT * FROM main.bookings WHERE booked_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
),
clean_all AS (
    SELECT DISTINCT booking_id, user_id, listing_id, booked_at FROM main.bookings
    WHERE user_id IS NOT NULL AND listing_id IN (SELECT listing_id FROM listings)
),
history AS (SELECT * FROM clean_all WHERE booked_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
targets AS (
    SELECT DISTINCT user_id, listing_id FROM clean_all
    WHERE booked_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
      AND (user_id, listing_id) NOT IN (SELECT (user_id, listing_id) FROM history)
      AND user_id IN (SELECT user_id FROM history GROUP BY user_id HAVING count(*) > 1)
),
by_similarity AS (
    WITH clean AS (
        -- one row per booking_id with a guest and a catalogue listing
        SELECT DISTINCT b.booking_id, b.user_id, b.listing_id, b.booked_at, b.ingested_at, b.nights, b.source
        FROM bookings b
        WHERE b.user_id IS NOT NULL
          AND b.listing_id IN (SELECT listing_id FROM listings)
    ),
    seqd AS (
        SELECT c.user_id, c.booking_id, c.listing_id, c.booked_at, l.price,
               epoch_us(c.booked_at) // 86400000000 AS day,
               row_number() OVER (PARTITION BY c.user_id ORDER BY c.booked_at, c.booking_id) AS seq,
               first_value(l.price) OVER (PARTITION BY c.user_id ORDER BY c.booked_at, c.booking_id) AS p1,
               sum(l.price) OVER (PARTITION BY c.user_id ORDER BY c.booked_at, c.booking_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s_before,
               count(*) FILTER (WHERE l.price IS NULL) OVER (PARTITION BY c.user_id ORDER BY c.booked_at, c.booking_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_null_before,
               lag(epoch_us(c.booked_at) // 86400000000) OVER (PARTITION BY c.user_id ORDER BY c.booked_at, c.booking_id) AS prev_day
        FROM clean c JOIN listings l ON c.listing_id = l.listing_id
    ),
    log AS (
        SELECT user_id, CAST(seq AS INTEGER) AS seq, booking_id, listing_id, booked_at,
               CAST(COALESCE(day - prev_day, 0) AS INTEGER) AS gap_days, price,
               CASE WHEN COALESCE(n_null_before, 0) = 0 AND p1 IS NOT NULL
                    THEN (p1 + COALESCE(s_before, 0)) / seq END AS running_avg_price
        FROM seqd
    ),
    last AS (
        SELECT user_id, listing_id FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rd FROM log) WHERE rd = 1
    ),
    l AS (
        SELECT listing_id AS id, host_is_superhost AS sh, neighbourhood_group AS a,
               accommodates AS c, price AS p, review_scores_rating AS r
        FROM listings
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
    ),
    cand AS (
        SELECT last.user_id, nb.listing_id_y AS listing_id, nb.similarity_rank, nb.listing_sim
        FROM last JOIN nb ON nb.listing_id_x = last.listing_id
        WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.user_id = last.user_id AND c.listing_id = nb.listing_id_y)
    )
    SELECT user_id, CAST(rec_rank AS INTEGER) AS rec_rank, listing_id, similarity_rank, listing_sim
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity_rank) AS rec_rank FROM cand)
    WHERE rec_rank <= 10
),
by_score AS (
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
    ),
    lastg AS (
        SELECT user_id, listing_id FROM (
            SELECT user_id, listing_id, count(*) OVER (PARTITION BY user_id) AS n,
                   row_number() OVER (PARTITION BY user_id ORDER BY booked_at DESC, booking_id DESC) AS rd
            FROM clean)
        WHERE rd = 1 AND n >= 2
    ),
    area AS (
        SELECT g.user_id, l.neighbourhood_group AS a FROM lastg g JOIN listings l ON l.listing_id = g.listing_id
        WHERE l.neighbourhood_group IS NOT NULL
    ),
    cand AS (
        SELECT a.user_id, l.listing_id, 1.0 / (1.0 + exp(-s.margin)) AS y_prob
        FROM area a JOIN listings l ON l.neighbourhood_group = a.a JOIN scores s ON s.listing_id = l.listing_id
        WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.user_id = a.user_id AND c.listing_id = l.listing_id)
    )
    SELECT user_id, CAST(rec_rank AS INTEGER) AS rec_rank, listing_id, y_prob
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(y_prob, 9) DESC, listing_id) AS rec_rank
          FROM cand)
    WHERE rec_rank <= 10
),
by_popularity AS (
    WITH clean AS (
        -- one row per booking_id with a guest and a catalogue listing
        SELECT DISTINCT b.booking_id, b.user_id, b.listing_id, b.booked_at, b.ingested_at, b.nights, b.source
        FROM bookings b
        WHERE b.user_id IS NOT NULL
          AND b.listing_id IN (SELECT listing_id FROM listings)
    ),
    cnt AS (SELECT listing_id, count(*) AS bookings FROM clean GROUP BY listing_id)
    SELECT neighbourhood_group, CAST(rk AS INTEGER) AS popularity_rank, listing_id, bookings
    FROM (SELECT l.neighbourhood_group, c.listing_id, c.bookings,
                 row_number() OVER (PARTITION BY l.neighbourhood_group ORDER BY c.bookings DESC, c.listing_id) AS rk
          FROM cnt c JOIN listings l ON l.listing_id = c.listing_id
          WHERE l.neighbourhood_group IS NOT NULL)
    WHERE rk <= 10
),
latest AS (
    SELECT user_id, arg_max(listing_id, (booked_at, booking_id)) AS listing_id FROM history GROUP BY user_id
),
recommended AS (
    SELECT 'similar' AS recommender, user_id, listing_id, rec_rank FROM by_similarity
    UNION ALL SELECT 'scored', user_id, listing_id, rec_rank FROM by_score
    UNION ALL SELECT 'popular', t.user_id, p.listing_id, p.popularity_rank
    FROM latest t JOIN listings l ON l.listing_id = t.listing_id
    JOIN by_popularity p ON p.neighbourhood_group = l.neighbourhood_group
),
per_guest AS (
    SELECT n.recommender, t.user_id, count(*) AS targets, count(r.rec_rank) AS hits, min(r.rec_rank) AS first_hit
    FROM (VALUES ('similar'), ('scored'), ('popular')) n(recommender) CROSS JOIN targets t
    LEFT JOIN recommended r ON r.recommender = n.recommender AND r.user_id = t.user_id AND r.listing_id = t.listing_id
    GROUP BY ALL
)
SELECT recommender, count(*) AS guests, CAST(sum(hits) AS BIGINT) AS hits,
       avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate,
       avg(hits / targets) AS recall, avg(COALESCE(1.0 / first_hit, 0)) AS mrr
FROM per_guest GROUP BY recommender

"""Small invented tables with values worked out by hand from the formulas."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lodgerank.functions.bins import fraction_bands
from lodgerank.operators import affinity, bookings, catalogue, examples, features, model, similarity
from lodgerank.sources import files

ITEMS = [
    (1, 1, "north", 2, 100.0, 5.0),
    (2, 1, "north", 2, 100.0, 5.0),
    (3, 0, "north", 4, 200.0, 4.5),
    (4, 0, "south", 12, 600.0, 3.0),
]
ITEM_SCHEMA = (
    "listing_id bigint, host_is_superhost int, neighbourhood_group string, "
    "accommodates int, price double, review_scores_rating double"
)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, ITEM_SCHEMA)


def test_similarity_scores_and_neighbours(items):
    top = similarity.top_k_similar(items, k=2).toPandas()
    scores = {(r.listing_id_x, r.listing_id_y): r.listing_sim for r in top.itertuples()}
    assert math.isclose(scores[(1, 2)], 1.0)
    assert math.isclose(scores[(1, 3)], 0.685)
    assert math.isclose(scores[(4, 3)], 0.315)
    lists = {
        x: list(g.sort_values("similarity_rank").listing_id_y) for x, g in top.groupby("listing_id_x")
    }
    assert lists == {1: [2, 3], 2: [1, 3], 3: [1, 2], 4: [3, 1]}


def test_constant_numeric_column_scores_one(spark):
    rows = [(i, 1, "a", 3, float(10 * i), 4.0) for i in range(1, 5)]
    top = similarity.top_k_similar(spark.createDataFrame(rows, ITEM_SCHEMA), k=3).toPandas()
    assert (top.accommodates_sim == 1.0).all()
    assert (top.rating_sim == 1.0).all()


def test_null_numeric_scores_rank_last_and_fill_by_id(spark):
    rows = ITEMS + [(0, 1, "north", None, 100.0, 5.0)]
    top = similarity.top_k_similar(spark.createDataFrame(rows, ITEM_SCHEMA), k=4).toPandas()
    null_x = top[top.listing_id_x == 0].sort_values("similarity_rank")
    assert list(null_x.listing_id_y) == [1, 2, 3, 4]
    assert null_x.listing_sim.isna().all()
    one = top[top.listing_id_x == 1].sort_values("similarity_rank")
    assert list(one.listing_id_y)[-1] == 0


def test_facets_of_item_four(items):
    f = catalogue.listing_facets(items).where("listing_id = 4").toPandas()
    got = dict(zip(f.metadata_type, f.metadata_value))
    assert got == {
        "host_is_superhost": "0",
        "neighbourhood": "south",
        "accommodates": "+10",
        "price_bin": "500+",
        "rating_bin": "2-3",
    }


@pytest.mark.parametrize(
    "price,label",
    [(0.0, "0-50"), (50.99, "0-50"), (51.0, "51-100"), (500.99, "301-500"), (501.0, "500+"), (-1.0, "500+"),
     (None, "null")],
)
def test_price_bin_edges(spark, price, label):
    df = spark.createDataFrame([(price,)], "p double")
    assert df.select(catalogue.price_bin(F.col("p"))).first()[0] == label


@pytest.mark.parametrize(
    "rating,label",
    [(-1.0, "0-1"), (1.99, "0-1"), (2.0, "2-3"), (4.0, "4-4.3"), (4.4, "4.4-4.8"), (4.9, "4.9-5.0"),
     (5.0, "4.9-5.0"), (5.01, "out_of_range"), (54.0, "out_of_range")],
)
def test_rating_bin_edges(spark, rating, label):
    df = spark.createDataFrame([(rating,)], "r double")
    assert df.select(catalogue.rating_bin(F.col("r"))).first()[0] == label


def test_capacity_category(spark):
    df = spark.createDataFrame([(0,), (10,), (11,), (None,)], "c int")
    got = [r[0] for r in df.select(catalogue.capacity_category(F.col("c"))).collect()]
    assert got == ["0", "10", "+10", "null"]


def test_fraction_bands(spark):
    df = spark.createDataFrame([(32,), (34,), (67,), (-1,), (None,)], "r int")
    band = fraction_bands(F.col("r"), F.lit(100.0), [(0.33, "high"), (0.66, "medium")], "low")
    assert [r[0] for r in df.select(band).collect()] == ["high", "medium", "low", "out_of_range", "null"]


def _ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


BOOKINGS = [
    (11, 1, 1, _ts("2024-01-01")),
    (12, 1, 3, _ts("2024-01-11")),
    (13, 1, 4, _ts("2024-01-31")),
    (21, 2, 3, _ts("2024-01-01")),
    (22, 2, 1, _ts("2024-02-10")),
    (23, 2, 2, _ts("2024-02-15")),
    (31, 3, 2, _ts("2024-01-05")),
]


@pytest.fixture(scope="module")
def log(spark, items):
    rows = [(b, u, l, t, t, 1, "web") for b, u, l, t in BOOKINGS]
    # a redelivered copy, a row without guest and one for an unknown listing
    rows += [(11, 1, 1, _ts("2024-01-01"), _ts("2024-01-01"), 1, "web")]
    rows += [(40, None, 1, _ts("2024-03-01"), _ts("2024-03-01"), 1, "web")]
    rows += [(41, 3, 99, _ts("2024-03-01"), _ts("2024-03-01"), 1, "web")]
    raw = spark.createDataFrame(
        rows,
        "booking_id bigint, user_id bigint, listing_id bigint, booked_at timestamp, "
        "ingested_at timestamp, nights int, source string",
    )
    return bookings.booking_log(raw, items).cache()


def test_history_gaps_and_running_average(log):
    got = {(r.user_id, r.seq): (r.gap_days, r.running_avg_price) for r in log.collect()}
    want = {
        (1, 1): (0, 100.0), (1, 2): (10, 100.0), (1, 3): (20, 133.333333),
        (2, 1): (0, 200.0), (2, 2): (40, 200.0), (2, 3): (5, 166.666667),
        (3, 1): (0, 100.0),
    }
    assert set(got) == set(want)
    for k, (gap, avg) in want.items():
        assert got[k][0] == gap
        assert math.isclose(got[k][1], avg, rel_tol=1e-6)


def test_latest_rfm(log):
    got = {r.user_id: (r.recency, r.frequency, r.monetary) for r in examples.latest_rfm(log).collect()}
    assert got == {1: (20, 3, 250.0), 2: (5, 3, 150.0)}


def test_negatives_take_whole_pool_when_quota_exceeds_it(log, items):
    pos = examples.positive_examples(log)
    neg = examples.sample_negatives(pos, items, 2, seed=7).collect()
    got = {}
    for r in neg:
        got.setdefault(r.user_id, set()).add(r.listing_id)
    assert got == {1: {1, 2}, 2: {3, 4}}


def test_affinity_hand_worked(log, items):
    facets = catalogue.listing_facets(items)
    eng = affinity.facet_engagement(log, facets).where("frequency = 2")
    eng = eng.withColumn("RFM_Cohort", F.lit(1))
    aff = affinity.facet_affinity(eng).toPandas()
    rows = {(r.user_id, r.metadata_type, r.metadata_value): (r.RAdjF, r.affinity) for r in aff.itertuples()}
    assert rows[(1, "host_is_superhost", "0")] == (0.25, 1.0)
    assert rows[(2, "host_is_superhost", "1")] == (1.0, 1.0)
    assert rows[(1, "neighbourhood", "north")] == (0.25, 0.0)
    assert rows[(2, "neighbourhood", "north")] == (1.0, 1.0)
    assert (1, "host_is_superhost", "1") in rows and rows[(1, "host_is_superhost", "1")][1] == 0.0
    first = affinity.facet_affinity(
        affinity.facet_engagement(log, facets).where("frequency = 1").withColumn("RFM_Cohort", F.lit(1))
    )
    assert {r.affinity for r in first.collect()} == {0.0}


def test_reconcile_reports_guest_without_bookings(spark, log):
    guests = spark.createDataFrame([(1, 3), (2, 5), (9, 2)], "user_id bigint, declared_bookings int")
    got = {r.user_id: (r.declared_bookings, r.log_bookings)
           for r in bookings.reconcile_booking_counts(guests, log).collect()}
    assert got == {2: (5, 3), 9: (2, 0), 3: (None, 1)}


def test_libsvm_line_round_trip(spark, tmp_path):
    rows = spark.createDataFrame(
        [(7, [(1, 1.0)])], "row_id bigint, features array<struct<feature_id:int,feature_value:double>>"
    )
    line = rows.select(features.libsvm_line("row_id", "features", 3).alias("l")).first()[0]
    assert line == "7 1:1.0 4:0.0"
    empty = spark.createDataFrame([(8, [])], "row_id bigint, features array<struct<feature_id:int,feature_value:double>>")
    assert empty.select(features.libsvm_line("row_id", "features", 3)).first()[0] == "8 4:0.0"
    path = str(tmp_path / "lines")
    rows.select(features.libsvm_line("row_id", "features", 3).alias("v")).write.text(path)
    loaded = files.import_libsvm(spark, path, 4).first()
    assert loaded.row_id == 7
    assert loaded.features.size == 4
    assert list(loaded.features.indices) == [0]


def test_pr_curve_and_area(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.7, 1), (0.6, 0)], "score double, label int")
    curve = model.pr_curve(scored).orderBy("point").collect()
    pts = [(r.recall, r.precision) for r in curve]
    want = [(0.0, 1.0), (0.5, 1.0), (0.5, 0.5), (1.0, 2 / 3), (1.0, 0.5)]
    for (r, p), (wr, wp) in zip(pts, want):
        assert math.isclose(r, wr) and math.isclose(p, wp)
    assert math.isclose(model.pr_auc(model.pr_curve(scored)).first()[0], 0.791667, rel_tol=1e-5)


def test_fm_margin_closed_form(spark):
    df = spark.createDataFrame(
        [([0.2, -0.4], [[1.0, 2.0], [0.5, -1.0]], [1.0, 0.5])],
        "w array<double>, v array<array<double>>, x array<double>",
    )
    m = df.select(model.fm_margin(F.lit(0.1), F.col("w"), F.col("v"), F.col("x")).alias("m")).first()[0]
    assert math.isclose(m, -0.65)
    p = df.select(model.sigmoid(F.lit(m))).first()[0]
    assert math.isclose(p, 0.342990, rel_tol=1e-5)


def test_engagement_ranges_cover_long_histories(spark):
    """A guest of 150 bookings: looking up frequencies gives what adding up the
    history gives, and the stored ranges are as many as the touched values."""
    stays = [(1, n, n % 7, None if n == 1 else n % 5) for n in range(1, 151)] + [(2, 1, 3, None)]
    log = spark.createDataFrame(stays, "user_id bigint, seq int, listing_id bigint, gap_days int")
    facets = spark.createDataFrame(
        [(i, "area", "north" if i else "south") for i in range(7)],
        "listing_id bigint, metadata_type string, metadata_value string",
    )
    assert affinity.engagement_ranges(log, facets).count() == len(stays)
    asked = [(1, f) for f in (1, 6, 7, 63, 64, 65, 128, 150)] + [(2, 1), (2, 2), (3, 1)]
    got = affinity.facet_engagement(log, facets, spark.createDataFrame(asked * 2, "user_id bigint, frequency int"))
    want = {}
    for user, frequency in asked:
        if frequency <= max((n for u, n, *_ in stays if u == user), default=0):
            for u, n, listing, gap in stays:
                if u == user and n <= frequency:
                    key = (user, frequency, "north" if listing else "south")
                    want[key] = want.get(key, 0) + (gap or 0)
    rows = got.collect()
    assert len(rows) == len(want)
    assert {(r.user_id, r.frequency, r.metadata_value): r.RAdjF for r in rows} == {k: v / 4 for k, v in want.items()}

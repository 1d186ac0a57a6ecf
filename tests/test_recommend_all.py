"""Suggestions for every guest and the backtest measures, worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lodgerank.operators import backtest, recommend

LISTINGS = [(1, "Old Town"), (2, " old town "), (3, "Harbour"), (4, None), (5, "Harbour"), (6, "Hills")]


def test_popular_near_home(spark):
    listings = spark.createDataFrame(LISTINGS, "listing_id bigint, neighbourhood_group string")
    booked = [1, 2, 2, 3, 4, 4, 4, 5]
    clean = spark.createDataFrame([(9, x) for x in booked], "user_id bigint, listing_id bigint")
    guests = spark.createDataFrame(
        [(1, "OLD TOWN\t"), (2, "Harbour"), (3, None), (4, "  "), (5, "Hills"), (6, "Nowhere")], "user_id bigint, home_area string"
    )
    lists = {}
    for r in recommend.popular_near_home(guests, clean, listings, n=3).orderBy("rec_rank").collect():
        lists.setdefault(r.user_id, []).append(r.listing_id)
    everywhere = [4, 2, 1]
    assert lists == {1: [2, 1], 2: [3, 5], 3: everywhere, 4: everywhere, 5: everywhere, 6: everywhere}


def test_each_guest_has_the_source_of_its_history(spark):
    clean = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (7, 1)], "user_id bigint, listing_id bigint")
    guests = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    offer = lambda x: spark.createDataFrame([(u, 1, x) for u in (1, 2, 3, 7)], "user_id bigint, rec_rank int, listing_id bigint")
    got = recommend.recommend_to_all(guests, clean, offer(10), offer(20), offer(30)).collect()
    assert {tuple(r) for r in got} == {(1, 1, 10, "model"), (2, 1, 20, "similar"), (3, 1, 30, "popular")}


def test_backtest_sees_only_the_past(spark):
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    rows = [(1, 1, day(1)), (1, 2, day(2)), (1, 1, day(5)), (1, 3, day(5)), (1, 4, day(6)), (2, 1, day(1)), (2, 9, day(7))]
    rows += [(3, 5, day(1)), (3, 6, day(1)), (3, 7, day(9)), (3, 7, day(9)), (4, 1, day(1)), (4, 2, day(2))]
    clean = spark.createDataFrame(rows, "user_id bigint, listing_id bigint, booked_at timestamp")
    history, targets = backtest.split_at(clean, day(5))
    assert history.where(F.col("booked_at") >= F.lit(day(5))).count() == 0 and history.count() == 7
    judged = backtest.judged_targets(history, targets)
    assert {tuple(r) for r in judged.collect()} == {(1, 3), (1, 4), (3, 7)}  # 1 was known; guest 2 has one booking
    offered = spark.createDataFrame([(1, 8, 1), (1, 4, 2), (3, 8, 1), (2, 9, 1)], "user_id bigint, listing_id bigint, rec_rank int")
    assert tuple(backtest.ranking_measures({"a": offered}, judged).first()) == ("a", 2, 1, 0.5, 0.25, 0.25)
    nobody = backtest.ranking_measures({"a": offered}, judged.limit(0)).first()
    assert tuple(nobody) == ("a", 0, 0, None, None, None)

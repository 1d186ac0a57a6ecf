"""Engagement across blocks of a long history, and how affinity rows meet their bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgerank.operators import affinity


def test_engagement_carries_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(affinity, "_SEQ_CHUNK", 3)
    # Made-up histories: listing 1 is red, 2 is blue and large.
    booked = {7: [1, 2, 1, 1, 2, 2, 2, 2, 2, 2, 1], 8: [2, 1]}
    rows = [(u, seq, x, seq * 2) for u, ids in booked.items() for seq, x in enumerate(ids, 1)]
    log = spark.createDataFrame(rows, "user_id long, seq int, listing_id long, gap_days int")
    values = {1: [("colour", "red")], 2: [("colour", "blue"), ("size", "large")]}
    facets = spark.createDataFrame(
        [(x, *v) for x, vs in values.items() for v in vs], "listing_id long, metadata_type string, metadata_value string"
    )
    expected = {}
    for user, ids in booked.items():
        for frequency in range(1, len(ids) + 1):
            for seq, x in enumerate(ids[:frequency], 1):
                for v in values[x]:
                    expected[user, frequency, *v] = expected.get((user, frequency, *v), 0) + seq * 2
    got = affinity.facet_engagement(log, facets).collect()
    assert len(got) == len(expected)
    assert {tuple(r)[:4]: r.RAdjF for r in got} == {k: v / 22 for k, v in expected.items()}


def test_affinity_moves_no_engagement_rows(spark):
    rows = spark.range(400_000).select(
        F.col("id").alias("user_id"),
        F.lit(1).alias("frequency"),
        (F.col("id") % 4).alias("RFM_Cohort"),
        F.lit("colour").alias("metadata_type"),
        F.when(F.col("id") < 4, "rare").otherwise("red").alias("metadata_value"),
        (F.col("id") / 400_000).alias("RAdjF"),
    )
    found = affinity.facet_affinity(rows)
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    ends = found.groupBy("metadata_value").agg(F.count("*").alias("n"), F.min("affinity").alias("lo"), F.max("affinity").alias("hi"))
    assert {tuple(r) for r in ends.collect()} == {("rare", 4, 0.0, 0.0), ("red", 399_996, 0.0, 1.0)}

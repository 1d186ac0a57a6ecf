"""Bounds of recency, frequency and monetary over the last months, kept current
from one stored summary per month.

A summary holds how many values a measure had in its month, the smallest, and a
thousand or so of them at even steps of rank.  Summaries add up: the
ranks that a window's quantile can be off by are at most a thousandth of the
window's values, however many months it spans.  They depend on the values alone,
so a later month never alters an answer given before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgerank.functions.sequencing import chunked_sequence
from lodgerank.operators.bookings import utc_day
from lodgerank.operators.cohorts import RFM_COLUMNS

SUMMARY_SCHEMA = "measure string, examples bigint, min_value double, points array<struct<value:double,n:bigint>>, month date"


def month_summaries(examples: DataFrame, points: int = 1000) -> DataFrame:
    """One row per UTC month of ``booked_at`` and measure; nulls and NaN don't count.

    ``points`` is how many values are kept, about; a month with fewer than twice as
    many is kept whole.
    """
    day = F.date_from_unix_date(utc_day(F.col("booked_at")).cast("int"))
    measures = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in RFM_COLUMNS]
    values = examples.select(F.trunc(day, "month").alias("month"), *measures).unpivot("month", RFM_COLUMNS, "measure", "value")
    counts = values.groupBy("month", "measure", "value").agg(F.count("value").alias("n"))
    totals = counts.groupBy("month", "measure").agg(F.sum("n").alias("examples"), F.min("value").alias("min_value"))

    distinct = counts.where("value is not null").withColumn("_chunk", F.floor("value"))
    ranked = chunked_sequence(distinct, ["month", "measure"], "_chunk", ["value"], index="_i", sums_before=["n"])
    step = F.greatest(F.lit(1), F.floor(F.col("examples") / points))
    before, upto = F.col("sum_before_n"), F.col("sum_before_n") + F.col("n")
    kept = ranked.join(totals, ["month", "measure"]).where(
        (F.floor(upto / step) > F.floor(before / step)) | (upto == F.col("examples"))
    )
    ranks = kept.groupBy("month", "measure").agg(F.sort_array(F.collect_list(F.struct("value", upto.alias("upto")))).alias("ranks"))
    since_last = F.transform(
        "ranks",
        lambda p, i: F.struct(
            p["value"].alias("value"),
            (p["upto"] - F.when(i == 0, 0).otherwise(F.get("ranks", i - 1)["upto"])).alias("n"),
        ),
    )
    return totals.join(ranks, ["month", "measure"], "left").select(
        "measure", "examples", "min_value", since_last.alias("points"), "month"
    )


def store_month_summaries(examples: DataFrame, path: str) -> None:
    """Write the summaries of the months in ``examples``, each with all its rows;
    those of other months stay as they are."""
    summaries = month_summaries(examples).repartition("month")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_month_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def moving_bounds(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Per month and measure: number of values, minimum, median and 98th percentile
    over that month and those before it, ``months`` in all.

    Covers every month from the first summary to the last.  Without values the
    three bounds are null.
    """
    span = summaries.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    every = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    every = every.select("month", F.explode(F.array(*map(F.lit, RFM_COLUMNS))).alias("measure"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    within = summaries.withColumn("_ahead", ahead).withColumn("month", F.add_months("month", F.col("_ahead")))
    key = ["month", "measure"]
    totals = within.groupBy(*key).agg(F.sum("examples").alias("examples"), F.min("min_value").alias("min_value"))

    points = within.select(*key, F.inline("points")).groupBy(*key, "value").agg(F.sum("n").alias("n"))
    rank = F.sum("n").over(Window.partitionBy(*key).orderBy("value"))
    ranked = points.withColumn("rank", rank).join(totals, key)

    def quantile(q: float) -> Column:
        wanted = F.ceil(F.round(F.lit(q) * F.col("examples"), 6))
        return F.min(F.when(F.col("rank") >= wanted, F.col("value")))

    quantiles = ranked.groupBy(*key).agg(quantile(0.5).alias("median_value"), quantile(0.98).alias("p98_value"))
    return every.join(totals, key, "left").join(quantiles, key, "left").select(
        *key, F.coalesce("examples", F.lit(0)).alias("examples"), "min_value", "median_value", "p98_value"
    )

"""The stored booking log: how many partitions it takes and what a read opens."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgerank.sources import files
from lodgerank.sources.tables import LOG_SCHEMA


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A made-up log of one guest with 20,000 bookings and many with up to three."""
    busy = spark.range(1, 20_001).select(F.lit(0).alias("user_id"), F.col("id").alias("seq"))
    others = spark.range(300).select((F.col("id") % 100 + 1).alias("user_id"), F.floor(F.col("id") / 100 + 1).alias("seq"))
    rows = busy.union(others).withColumn("booking_id", F.col("user_id") * 100_000 + F.col("seq"))
    log = rows.select(
        *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA]
    )
    path = tmp_path_factory.mktemp("log") / "log"
    files.write_log(log, str(path))
    return path, log


def test_long_history_takes_few_partitions(spark, stored):
    path, log = stored
    assert len(list(path.glob("seq_from=*"))) < 400
    back = files.read_log(spark, str(path))
    assert back.select("user_id", "seq", "booking_id").exceptAll(log.select("user_id", "seq", "booking_id")).count() == 0
    assert back.count() == log.count()


@pytest.mark.parametrize(("seq", "rows"), [(1, 101), (3, 101), (63, 1), (64, 1), (12_345, 1), (20_000, 1), (20_001, 0)])
def test_one_sequence_number_opens_one_partition(spark, stored, seq, rows):
    path, _ = stored
    found = files.read_log(spark, str(path), seq=seq)
    assert [r.seq for r in found.collect()] == [seq] * rows
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(seq_from" in plan

"""Numbering and running values within groups, without one task per group.

A plain ``row_number().over(Window.partitionBy(user))`` sends every row of a
group to one task, so a single very active user (or a hot listing) becomes
the long pole of the stage.  ``chunked_sequence`` numbers rows in two levels:

1. rows are hash-partitioned by (group, chunk), where the chunk is a coarse,
   order-compatible slice of the group such as the calendar day, and numbered
   locally inside each chunk;
2. one summary row per chunk (count, last value, sums) is turned into
   offsets with a window over the chunks of a group, which is small even for
   the hottest group, and joined back.

``dense_index`` gives 1..n over a whole frame in a total order the same way:
Spark's range-partitioned sort splits the rows into ordered partitions, each
partition numbers its rows locally, and a table with one row per partition
holds the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


_KEPT: list[DataFrame] = []


def release_kept() -> None:
    """Unpersist the inputs ``chunked_sequence`` kept, once every result that
    reads them has been written (for example at the end of a pipeline stage)."""
    while _KEPT:
        _KEPT.pop().unpersist()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def chunked_sequence(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    *,
    index: str = "seq",
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    sums_before: Sequence[str] = (),
    first: Sequence[str] = (),
) -> DataFrame:
    """Number rows 1..n within ``keys`` in ``order`` and add running values.

    ``chunk`` names a column that is non-null and non-decreasing along
    ``order`` inside a group (for example the day of the ordering timestamp).
    ``order`` must be a total order within a group.  When ``df`` is already
    hash-partitioned by ``keys + [chunk]`` no further shuffle of the rows is
    needed; only the per-chunk summary moves.

    Adds ``index``; ``prev_<c>`` (value of the previous row in the group) for
    ``previous``; ``next_<c>`` (value of the next row) for ``following``;
    ``sum_before_<c>`` and ``nulls_before_<c>`` (sum of the
    non-null values and count of nulls over all earlier rows) for
    ``sums_before``; ``first_<c>`` (value on the group's first row) for
    ``first``.
    """
    keys = list(keys)
    order = list(order)
    part = keys + [chunk]
    # The rows feed both the local numbering and the chunk summary; keeping
    # them (spilling to disk as needed) avoids scanning and shuffling the
    # source twice.  Lost blocks are recomputed from lineage.
    d = df.persist(StorageLevel.MEMORY_AND_DISK)
    _KEPT.append(d)

    w = Window.partitionBy(*part).orderBy(*order)
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = [F.row_number().over(w).alias("_lrn")]
    for c in previous:
        local_cols.append(F.lag(c).over(w).alias(f"_lprev_{c}"))
    for c in following:
        local_cols.append(F.lead(c).over(w).alias(f"_lnext_{c}"))
    for c in sums_before:
        local_cols.append(F.sum(c).over(w_before).alias(f"_lsum_{c}"))
        local_cols.append(
            F.sum(F.col(c).isNull().cast("long")).over(w_before).alias(f"_lnull_{c}")
        )
    local = d.select("*", *local_cols)

    ordered = [F.col(c) for c in order]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in previous:
        aggs.append(F.max(F.struct(*ordered, F.col(c).alias("v")))["v"].alias(f"_last_{c}"))
    for c in following:
        aggs.append(F.min(F.struct(*ordered, F.col(c).alias("v")))["v"].alias(f"_head_{c}"))
    for c in sums_before:
        aggs.append(F.sum(c).alias(f"_csum_{c}"))
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"_cnull_{c}"))
    for c in first:
        aggs.append(F.min(F.struct(*ordered, F.col(c).alias("v")))["v"].alias(f"_cfirst_{c}"))
    summary = d.groupBy(*part).agg(*aggs)

    ws = Window.partitionBy(*keys).orderBy(chunk)
    ws_before = ws.rowsBetween(Window.unboundedPreceding, -1)
    ws_upto = ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    off_cols = [F.coalesce(F.sum("_n").over(ws_before), F.lit(0)).alias("_off"), F.col("_n").alias("_cn")]
    for c in previous:
        off_cols.append(F.lag(f"_last_{c}").over(ws).alias(f"_cprev_{c}"))
    for c in following:
        off_cols.append(F.lead(f"_head_{c}").over(ws).alias(f"_cnext_{c}"))
    for c in sums_before:
        off_cols.append(F.sum(f"_csum_{c}").over(ws_before).alias(f"_csumb_{c}"))
        off_cols.append(
            F.coalesce(F.sum(f"_cnull_{c}").over(ws_before), F.lit(0)).alias(f"_cnullb_{c}")
        )
    for c in first:
        off_cols.append(F.first(f"_cfirst_{c}").over(ws_upto).alias(f"_gfirst_{c}"))
    offsets = summary.select(*part, *off_cols)

    out = local.join(offsets, part)
    result = [F.col(c) for c in df.columns]
    result.append((F.col("_off") + F.col("_lrn")).alias(index))
    for c in previous:
        result.append(
            F.when(F.col("_lrn") == 1, F.col(f"_cprev_{c}"))
            .otherwise(F.col(f"_lprev_{c}"))
            .alias(f"prev_{c}")
        )
    for c in following:
        result.append(
            F.when(F.col("_lrn") == F.col("_cn"), F.col(f"_cnext_{c}"))
            .otherwise(F.col(f"_lnext_{c}"))
            .alias(f"next_{c}")
        )
    for c in sums_before:
        result.append(
            (
                F.coalesce(F.col(f"_csumb_{c}"), F.lit(0))
                + F.coalesce(F.col(f"_lsum_{c}"), F.lit(0))
            ).alias(f"sum_before_{c}")
        )
        result.append(
            (F.col(f"_cnullb_{c}") + F.coalesce(F.col(f"_lnull_{c}"), F.lit(0))).alias(
                f"nulls_before_{c}"
            )
        )
    for c in first:
        result.append(F.col(f"_gfirst_{c}").alias(f"first_{c}"))
    return out.select(*result)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and continue
    from there: later reads see exactly these rows, even after executor loss."""
    from lodgerank.sources.files import work_root

    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ordered_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, with ``_pid`` = the
    partition number, which never decreases along the order."""
    return df.orderBy(*[_col(c) for c in order]).withColumn("_pid", F.spark_partition_id())


def dense_index(df: DataFrame, order: Sequence[Column | str], name: str = "row_id") -> DataFrame:
    """Add ``name`` = 1..n over the whole frame in ``order`` (a total order).

    No step holds more than one range partition of rows; the offsets table
    has one row per partition, so broadcasting it is bounded by the number of
    shuffle partitions, not by the data.
    """
    cols = list(df.columns)
    ordered = ordered_partitions(df, order).withColumn("_mid", F.monotonically_increasing_id())
    # Partition ids only mean something for one execution of the sort, and
    # the ids are read twice below; a reliable checkpoint fixes them once.
    ordered = reliable_checkpoint(ordered)
    per_part = ordered.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0")
    )
    offsets = per_part.select(
        "_pid",
        "_m0",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    out = ordered.join(F.broadcast(offsets), "_pid")
    return out.select(
        *cols, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("long").alias(name)
    )

"""Exact duplicates found by merging sorted digest runs in a tree.

Rows start in runs dealt by doc_id, so the copies of one text, however many,
lie spread over all runs.  In each round runs exchange rows with partners whose
numbers differ in a few bits: a run keeps the digests that match its own bits.
Merging what arrives in digest order leaves one row per text, with the number
of copies behind it, so a text never has more rows in a task than runs that
meet there.  After the last round each digest has one place and one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.sources.files import new_work_dir

#: 2 to this power runs meet in a round.
ROUND_BITS = 3
#: Rows in a run, at most about; runs, and with them rounds, follow the row count.
RUN_ROWS = 1 << 20
SPACE = " \t\n\x0b\x0c\r"
#: Prints of copies up to this number are broadcast (16 bytes each); more are joined by shuffle.
FEW_COPIES = 1_000_000
ROW_PRINT = ["print_1", "print_2"]


def squeezed(text: Column | str) -> Column:
    """The text without any of ``[\\x20\\x09-\\x0D]``; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACE, "")


def merge_runs(rows: DataFrame, rounds: int) -> DataFrame:
    """One row per text (digest, check) with the best of its rows and their
    number.  ``rows`` has digest, check, best (a struct whose least value stays)
    and row_id."""
    runs = 1 << (ROUND_BITS * rounds)
    merged = rows.select(
        "digest", "check", "best", F.lit(1).cast("bigint").alias("n"), F.pmod("row_id", F.lit(runs)).alias("run")
    )
    own = F.pmod(F.xxhash64("digest"), F.lit(runs))
    for k in range(rounds):
        bits = (runs - 1) & (((1 << ROUND_BITS) - 1) << (ROUND_BITS * k))
        partner = F.col("run").bitwiseAND(~bits).bitwiseOR(own.bitwiseAND(bits))
        merged = (
            merged.withColumn("run", partner)
            .repartition("run")
            .sortWithinPartitions("run", "digest", "check")
            .groupBy("run", "digest", "check")
            .agg(F.min("best").alias("best"), F.sum("n").alias("n"))
        )
    return merged.drop("run")


def _fingerprints() -> list[Column]:
    plain = squeezed("text")
    return [
        F.unhex(F.sha2(plain, 256)).alias("digest"),
        F.struct(F.octet_length(plain).alias("bytes"), F.xxhash64(plain).alias("hash")).alias("check"),
    ]


def _row_print() -> list[Column]:
    """Two hashes of doc_id and exact text, by which a row is known when it is read again."""
    return [F.xxhash64(F.lit(k), "doc_id", "text").alias(name) for k, name in enumerate(ROW_PRINT)]


def rounds_for(rows: int) -> int:
    """Merge rounds for runs of at most ``RUN_ROWS`` rows; two at least, so that the
    copies of one text never start in one task."""
    rounds = 2
    while rows > RUN_ROWS << (ROUND_BITS * rounds):
        rounds += 1
    return rounds


def _groups(docs: DataFrame, rounds: int | None, *also: Column) -> tuple[DataFrame, DataFrame]:
    """Every row's fingerprints (with what ``also`` adds), and the best row of each text."""
    path = new_work_dir(docs.sparkSession, "digests")
    chars = F.length(F.coalesce("text", F.lit(""))).alias("chars")
    docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", chars, *_fingerprints(), *also).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)  # the written row_id stays the same whatever is read again
    best = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    return rows, merge_runs(rows.withColumn("best", best), rounds or rounds_for(rows.count()))


def exact_duplicates(docs: DataFrame, rounds: int | None = None) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) whose texts are equal without white space.

    One row per document: doc_id, keep_id, group_size, kept, text_sha256.  Of a
    group the row with the most characters stays, then the one with the smallest
    doc_id (null last), then either of two repeated rows.  Texts count as equal
    only if SHA-256, length and a second hash all agree.  Null texts are empty
    and equal each other; no rows give no rows.  ``rounds`` follow the number of
    rows unless given.
    """
    rows, groups = _groups(docs, rounds)
    return rows.join(groups, ["digest", "check"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row_id") == F.col("best.row_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame, rounds: int | None = None) -> DataFrame:
    """``docs``, with all its columns, less the copies that ``exact_duplicates``
    does not keep.  Copies are told by their row prints alone, so that texts stay
    where they are read unless the copies are too many to broadcast."""
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "copied")
    rows, groups = _groups(docs, rounds, *_row_print())
    groups.where("n > 1").select("digest", "check", F.col("best.row_id").alias("best_id")).write.parquet(f"{path}/groups")
    copied = rows.join(spark.read.parquet(f"{path}/groups"), ["digest", "check"])  # the written size tells Spark how to join
    prints = copied.groupBy(*ROW_PRINT).agg(F.max(F.col("row_id") == F.col("best_id")).alias("stays"), F.count(F.lit(1)).alias("n"))
    prints.where("n > 1 or not stays").write.parquet(f"{path}/prints")
    prints = spark.read.parquet(f"{path}/prints")
    repeated = prints.where("stays")  # rows that repeat doc_id and text: one of them is kept
    by_print = docs.select(*_row_print(), F.struct("*").alias("document"))
    met = F.broadcast if prints.count() <= FEW_COPIES else lambda x: x
    left = by_print.join(met(prints), ROW_PRINT, "left_anti")
    if not repeated.isEmpty():
        left = left.union(by_print.join(met(repeated), ROW_PRINT, "left_semi").dropDuplicates(ROW_PRINT))
    return left.select("document.*")

"""Large CSV files with quoted line breaks, read by many tasks.

A line break inside quotes does not end a record, and a task that starts in the
middle of a file cannot tell whether it is inside quotes.  So the quotes of every
file block are counted first: a block starts inside quotes if those before it add
up to an odd number.  Each task then joins the lines of its blocks into records.
Only a record that runs over the end of a block is put together afterwards, from
one piece per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
PIECES = "file string, block bigint, place int, text string, begins boolean, complete boolean, first boolean"


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """record: the text of every record of the CSV files at ``path``, without the
    header that each file begins with.

    Quotes are doubled inside quoted fields, so a record ends at the first line
    break after an even number of them.  Lines end in LF or CRLF; line breaks
    inside quotes are kept as they are.  Empty lines are no records."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("n")).withColumn("before", F.sum("n").over(before))
    # Only the blocks that cut a quoted field: some of those of 128 MB each.
    inside = {tuple(r) for r in blocks.where("before % 2 = 1").select("file", "block").collect()}

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, quoted, begins, first = None, [], False, True, False
        for batch in batches:
            out = []
            for line, *where in zip(*(c.to_pylist() for c in batch.columns)):
                if tuple(where) != at:  # a task may read several blocks
                    if held:
                        out.append((*at, int(begins), "\n".join(held), begins, False, first))
                    at, held = tuple(where), []
                    quoted = at in inside
                    begins, first = not quoted, at[1] == 0
                held.append(line)
                quoted ^= line.count('"') % 2 == 1
                if not quoted:
                    out.append((*at, int(begins), "\n".join(held), begins, begins, first))
                    held, begins, first = [], True, False
            yield pieces(out)
        if held:
            yield pieces([(*at, int(begins), "\n".join(held), begins, False, first)])

    def pieces(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_(), pa.bool_()]
        columns = list(zip(*rows)) or [()] * len(kinds)
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    found = lines.select("value", "file", "block").mapInArrow(join, PIECES)
    whole = found.where("complete and not first").select("text")
    in_order = Window.partitionBy("file").orderBy("block", "place")  # two pieces per block at most
    cut = found.where("not complete").withColumn("number", F.sum(F.col("begins").cast("int")).over(in_order))
    parts = F.sort_array(F.collect_list(F.struct("block", "place", "text")))
    joined = cut.groupBy("file", "number").agg(F.max("first").alias("first"), F.array_join(parts["text"], "\n").alias("text"))
    records = whole.union(joined.where("not first").select("text"))
    return records.select(F.regexp_replace("text", r"\r\z", "").alias("record")).where("record <> ''")


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of CSV files with free text, under the declared ``schema``.

    Text keeps its line breaks, commas, outer spaces and backslashes.  An empty
    field is null, two quotes are an empty text.  Records with another number of
    fields, or one that does not fit its type, are returned in ``rejected``
    (record) instead of being filled with nulls."""
    wanted = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "escape": '"',
        "nullValue": "\0",  # what an unquoted empty field becomes, unlike a quoted one
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.fields)
    parsed = read_csv_records(spark, path).select("record", F.from_csv("record", ddl, options).alias("row"))
    broken = F.col(f"row.{CORRUPT}").isNotNull()
    return parsed.where(~broken).select(*[F.col(f"row.{f.name}") for f in schema.fields]), parsed.where(broken).select("record")

"""Stage tables, text exports and the folder they live in.

Jobs write their outputs under a work folder: the ``spark.lodgerank.workDir``
setting when present, else the cluster's shared ``spark.checkpoint.dir``.
Only a local session with neither set gets a fresh temporary folder, since
there the local disk is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from lodgerank.sources.tables import LISTING_SCHEMA, LOG_COLUMNS, LOG_SCHEMA

WORK_DIR_KEY = "spark.lodgerank.workDir"


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write under (see module docstring)."""
    root = spark.conf.get(WORK_DIR_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {WORK_DIR_KEY} or spark.checkpoint.dir to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="lodgerank-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/checkpoints")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``."""
    return f"{work_root(spark)}/lodgerank/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reaches."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet stage table; a rerun leaves no trace of an earlier,
    half-written attempt because the whole folder is replaced."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


#: Sequence numbers below twice this have a partition each; above, each doubling has so many.
_SEQ_RANGES = 32


def _seq_width(seq: Column) -> Column:
    """How many sequence numbers share the partition of ``seq``."""
    return F.pow(F.lit(2.0), F.greatest(F.lit(0), F.length(F.bin(seq)) - _SEQ_RANGES.bit_length())).cast("int")


def _seq_from(seq: Column) -> Column:
    """The partition of ``seq``, named after its first sequence number."""
    return seq - seq % _seq_width(seq)


def write_log(log: DataFrame, path: str, spread: int = 64) -> None:
    """Store the sequenced log partitioned by seq.

    Low seq values hold a row per guest and have a partition each.  High ones
    hold only the few longest histories, so they share partitions whose width
    grows with seq: a guest with a million bookings adds a few hundred folders,
    not a million.  Rows are spread over up to ``spread / seq`` writer tasks per
    value, or one for each value that shares the partition.
    """
    seq_from = _seq_from(F.col("seq"))
    buckets = F.greatest(_seq_width(F.col("seq")), F.floor(F.lit(spread) / F.col("seq")).cast("int"))
    ranged = log.withColumn("seq_from", seq_from)
    write_table(ranged.repartition("seq_from", F.pmod(F.xxhash64("user_id"), buckets)), path, ["seq_from"])


def read_log(spark: SparkSession, path: str, seq: int | None = None) -> DataFrame:
    """The stored log, or only the rows of ``seq``, from their partition."""
    df = spark.read.schema(T.StructType(LOG_SCHEMA.fields + [T.StructField("seq_from", T.IntegerType())])).parquet(path)
    if seq is not None:
        wanted = F.lit(int(seq))
        df = df.where((F.col("seq_from") == _seq_from(wanted)) & (F.col("seq") == wanted))
    return df.select(*LOG_COLUMNS)


def add_increment(rows: DataFrame, path: str, name: str, key: str) -> None:
    """Add to the table at ``path`` those ``rows`` whose ``key`` no other increment
    has, one row per key.

    An increment is a partition of the table: running it again, after a stop or by
    mistake, replaces what it had written and leaves the table as it was."""
    spark, new = rows.sparkSession, rows.dropDuplicates([key])
    if exists(spark, path):
        others = spark.read.parquet(path).where(F.col("increment") != name).select(key)
        new = new.join(others, key, "left_anti").select(rows.columns)
    new.write.mode("overwrite").parquet(f"{path}/increment={name}")


def read_increments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("increment")


CORRUPT = "_corrupt_record"


def read_listings_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of a header CSV export of the catalogue.

    Read under the declared all-nullable schema, never inferred; empty
    fields are NULL, quoted empty ones are empty text, and text keeps its exact
    spacing, case and (doubled) quotes.  Quoted line breaks need ``line_breaks``,
    which reads each file in one task; without it such records are rejected.  Records that
    do not parse are returned in ``rejected`` with their raw text instead of
    being turned into NULLs.
    """
    schema = T.StructType(LISTING_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("escape", '"')
        .option("nullValue", "\0")  # what an unquoted empty field becomes, unlike a quoted one
        .option("multiLine", line_breaks)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        # Spark only fills the corrupt-record column reliably on a kept
        # relation; the text is parsed once for both outputs.
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cols = [f.name for f in LISTING_SCHEMA.fields]
    good = raw.where(F.col(CORRUPT).isNull()).select(*cols)
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("record"))
    return good, bad


def write_listings_csv(listings: DataFrame, path: str) -> None:
    """Header CSV of the catalogue columns: NULL as an empty field, text
    written as is (padding kept) and quoted when needed."""
    (
        listings.select(*[f.name for f in LISTING_SCHEMA.fields])
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


DICTIONARY_COLUMNS = ["feature_class", "feature_type", "feature_category", "feature_id"]


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    """The feature dictionary as header CSV."""
    (
        dictionary.select(*DICTIONARY_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Every field read as text, then feature_id cast to int, so categories
    such as '+10' or 'null' stay text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in DICTIONARY_COLUMNS])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(
        "feature_class", "feature_type", "feature_category", F.col("feature_id").cast("int")
    )


def export_libsvm(rows: DataFrame, path: str, key_path: str, line: str = "libsvm_features",
                  key: list[str] | None = None) -> None:
    """Write LIBSVM lines as text and the row-id-to-key table as Parquet."""
    rows.select(F.col(line).alias("value")).write.mode("overwrite").text(path)
    key = key or []
    write_table(rows.select("row_id", *key), key_path)


def import_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LIBSVM text as (row_id, features) with vectors of width ``num_features``;
    the label slot carries the row id."""
    data = spark.read.format("libsvm").option("numFeatures", int(num_features)).load(path)
    return data.select(F.col("label").cast("long").alias("row_id"), "features")

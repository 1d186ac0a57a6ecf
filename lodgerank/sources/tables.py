"""The marketplace tables and their declared schemas.

Every job reads its inputs through these helpers, given the folder that holds
the tables, so the same code runs on a laptop folder or a cluster path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The catalogue attributes every job works with; all nullable.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType(), True),
        T.StructField("host_is_superhost", T.IntegerType(), True),
        T.StructField("neighbourhood_group", T.StringType(), True),
        T.StructField("accommodates", T.IntegerType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("review_scores_rating", T.DoubleType(), True),
    ]
)
LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]
ATTRIBUTE_COLUMNS = LISTING_COLUMNS[1:]

BOOKING_COLUMNS = [
    "booking_id",
    "user_id",
    "listing_id",
    "booked_at",
    "ingested_at",
    "nights",
    "source",
]

BOOKING_SCHEMA = T.StructType(
    [
        T.StructField("booking_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("listing_id", T.LongType(), True),
        T.StructField("booked_at", T.TimestampType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
        T.StructField("nights", T.IntegerType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("booking_id", T.LongType(), True),
        T.StructField("listing_id", T.LongType(), True),
        T.StructField("booked_at", T.TimestampType(), True),
        T.StructField("gap_days", T.IntegerType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("running_avg_price", T.DoubleType(), True),
        T.StructField("seq", T.IntegerType(), True),
    ]
)
LOG_COLUMNS = [
    "user_id",
    "seq",
    "booking_id",
    "listing_id",
    "booked_at",
    "gap_days",
    "price",
    "running_avg_price",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue restricted to the attributes the jobs use."""
    return read_table(spark, data_dir, "listings").select(*LISTING_COLUMNS)


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bookings").select(*BOOKING_COLUMNS)


def guests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "guests")


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_changes")


def fm_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fm_factors")


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Number, bytes and latest change of the files behind the catalogue and the
    booking log; it differs once they do.  File contents are not read."""
    found = []
    for name in ("listings", "bookings"):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{data_dir}/{name}.parquet")
        found += files.agg(F.count("path"), F.sum("length"), F.max(F.unix_micros("modificationTime"))).first()
    return tuple(found)

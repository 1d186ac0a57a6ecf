"""Booking log cleaning, sequencing and per-guest history.

The raw log arrives in delivery order with redelivered copies, rows without a
guest or listing, and rows naming listings that are not in the catalogue.
Everything downstream works on the *clean* log: one row per booking_id with a
known guest and a catalogue listing.  The sequenced log numbers each guest's
clean bookings in booking-time order and carries the gap in days since the
previous booking and a running average of earlier prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.functions.sequencing import chunked_sequence
from lodgerank.sources import files
from lodgerank.sources.tables import BOOKING_COLUMNS, LOG_COLUMNS

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC whatever the session zone.

    Declared non-null (booking times never are), so joins on it infer no
    extra filters and both sides of a self-join reuse one shuffle.
    """
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("long"), F.lit(0))


def dedupe_bookings(bookings: DataFrame) -> DataFrame:
    """One row per booking_id; copies are identical, so any copy will do."""
    return bookings.select(*BOOKING_COLUMNS).dropDuplicates(["booking_id"])


def validate_bookings(bookings: DataFrame, listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the deduplicated log into (clean, quarantine).

    Quarantine reasons, first match wins: 'null_user', 'null_listing',
    'unknown_listing'.  Late rows are not failures.
    """
    known = listings.select("listing_id", F.lit(True).alias("_known"))
    checked = dedupe_bookings(bookings).join(known, "listing_id", "left")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("listing_id").isNull(), F.lit("null_listing"))
        .when(F.col("_known").isNull(), F.lit("unknown_listing"))
    )
    checked = checked.withColumn("reason", reason)
    clean = checked.where(F.col("reason").isNull()).select(*BOOKING_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull()).select(*BOOKING_COLUMNS, "reason")
    return clean, quarantine


LOG_INPUT = ["booking_id", "user_id", "listing_id", "booked_at"]


def _priced(bookings: DataFrame, listings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a guest and a catalogue listing, with the listing's price.

    One inner join on listing_id both drops unknown listings and looks up
    the price; the hot listing's rows are split by adaptive skew-join
    handling rather than landing in one task.  Only ``columns`` are read:
    deduplication keeps whole rows, so columns must be chosen before it for
    the scan to skip the rest.
    """
    prices = listings.select("listing_id", "price")
    return (
        bookings.select(*(columns or BOOKING_COLUMNS))
        .where(F.col("user_id").isNotNull() & F.col("listing_id").isNotNull())
        .join(prices, "listing_id")
    )


def clean_bookings(bookings: DataFrame, listings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The clean log: one row per booking_id with a guest and a known
    listing, plus the listing's ``price``; ``columns`` picks the booking
    columns to keep (all by default)."""
    return _priced(bookings, listings, columns).dropDuplicates(["booking_id"])


def sequence_log(clean: DataFrame) -> DataFrame:
    """Sequence clean bookings (with ``price``) per guest.

    Adds seq (1..n by booked_at, then booking_id), gap_days (UTC calendar
    days since the previous booking, 0 for the first) and running_avg_price:
    r1 = p1 and rn = (r(n-1)*(n-1) + p(n-1)) / n, that is
    (p1 + p1 + ... + p(n-1)) / n, NULL once any price used is NULL.

    Rows are partitioned by (guest, day), so even the busiest guest's
    history is spread over one task per active day.  Redelivered copies share
    guest and booking time, so they are dropped inside that partitioning
    without a shuffle of their own.
    """
    d = (
        clean.withColumn("day", utc_day(F.col("booked_at")))
        .repartition("user_id", "day")
        .dropDuplicates(["user_id", "day", "booking_id"])
    )
    s = chunked_sequence(
        d,
        ["user_id"],
        "day",
        ["booked_at", "booking_id"],
        index="seq",
        previous=["day"],
        sums_before=["price"],
        first=["price"],
    )
    n = F.col("seq").cast("double")
    running = F.when(
        (F.col("nulls_before_price") == 0) & F.col("first_price").isNotNull(),
        (F.col("first_price") + F.col("sum_before_price")) / n,
    )
    return s.select(
        "user_id",
        F.col("seq").cast("int").alias("seq"),
        "booking_id",
        "listing_id",
        "booked_at",
        F.coalesce(F.col("day") - F.col("prev_day"), F.lit(0)).cast("int").alias("gap_days"),
        "price",
        running.alias("running_avg_price"),
    )


def booking_log(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """The sequenced clean log: user_id, seq, booking_id, listing_id,
    booked_at, gap_days, price, running_avg_price."""
    return sequence_log(_priced(bookings, listings, LOG_INPUT)).select(*LOG_COLUMNS)


def stored_booking_log(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """``booking_log``, written once and read back, for jobs that read it several
    times.  Each reading would otherwise number and sum up the bookings again."""
    path = files.new_work_dir(bookings.sparkSession, "sequenced_log")
    files.write_table(booking_log(bookings, listings), path)
    return files.read_table(bookings.sparkSession, path)


def guest_activity(log: DataFrame, min_events: int = 2) -> DataFrame:
    """Clean booking count per guest, keeping guests with at least ``min_events``."""
    return (
        log.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("frequency"))
        .where(F.col("frequency") >= F.lit(min_events))
    )


def reconcile_booking_counts(guests: DataFrame, log: DataFrame) -> DataFrame:
    """Guests whose declared count is distinct from their clean bookings.

    Covers guests on either side: a guest with no clean booking counts 0, a
    booking guest missing from ``guests`` has a NULL declared count, and a
    NULL declared count always disagrees.
    """
    counts = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("log_bookings"))
    declared = guests.select("user_id", "declared_bookings")
    both = declared.join(counts, "user_id", "full")
    return both.select(
        "user_id",
        "declared_bookings",
        F.coalesce(F.col("log_bookings"), F.lit(0)).cast("long").alias("log_bookings"),
    ).where(
        ~F.col("declared_bookings").cast("long").eqNullSafe(F.col("log_bookings"))
    )


def latest_snapshot(log: DataFrame) -> DataFrame:
    """Per guest: the last booking's columns and the clean booking count N."""
    last = F.max(
        F.struct(
            F.col("seq"),
            F.col("listing_id"),
            F.col("booking_id"),
            F.col("gap_days"),
            F.col("price"),
            F.col("running_avg_price"),
        )
    )
    return log.groupBy("user_id").agg(last.alias("last"), F.count(F.lit(1)).alias("n"))

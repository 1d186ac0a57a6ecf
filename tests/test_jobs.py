"""Laws of the stored, incremental, streaming and end-to-end jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lodgerank.operators import bookings, changes, recommend, similarity
from lodgerank.plans import queries
from lodgerank.plans.pipeline import Pipeline
from lodgerank.sources import files, tables
from lodgerank.streaming import catalogue as stream_catalogue


def _same(a, b) -> bool:
    """Same rows in any order (small frames, compared on the driver)."""
    cols = sorted(a.columns)
    if cols != sorted(b.columns):
        return False
    ra = sorted(map(repr, (tuple(r) for r in a.select(*cols).collect())))
    rb = sorted(map(repr, (tuple(r) for r in b.select(*cols).collect())))
    return ra == rb


@pytest.fixture(scope="module")
def tiny(data_root):
    return f"{data_root}/sf0.001"


def test_increments_can_run_again(spark, tiny, tmp_path):
    raw, path = tables.bookings(spark, tiny), str(tmp_path / "log")
    cut = raw.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    first, second = raw.where(F.col("ingested_at") < cut), raw.where(F.col("ingested_at") >= cut).unionByName(raw.limit(50))
    files.add_increment(first, path, "b1", "booking_id")
    assert files.read_increments(spark, path).count() == first.select("booking_id").distinct().count()
    second.limit(5).write.parquet(f"{path}/increment=b2")  # what a stopped run left
    for name, rows in (("b2", second), ("b2", second), ("b1", first)):
        files.add_increment(rows, path, name, "booking_id")
        assert _same(files.read_increments(spark, path), bookings.dedupe_bookings(raw))


def test_catalogue_stream_takes_changes_in_any_order(spark, tiny, tmp_path):
    listings, feed = tables.listings(spark, tiny), tables.listing_changes(spark, tiny)
    cut = feed.select(F.percentile_approx("emitted_at", 0.5)).first()[0]
    # The later half of the feed first, then the earlier half, then all of it again.
    for part in (feed.where(F.col("emitted_at") >= cut), feed.where(F.col("emitted_at") < cut), feed):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "src"))
        stream = spark.readStream.schema(feed.schema).parquet(str(tmp_path / "src"))
        stream_catalogue.start_catalogue_upserts(stream, str(tmp_path / "table")).awaitTermination()
    got = stream_catalogue.current_catalogue(listings, str(tmp_path / "table"))
    assert _same(got, changes.merge_listing_changes(listings, feed))


def test_catalogue_as_of_ignores_later_changes(spark, tiny):
    import datetime as dt

    listings, feed = tables.listings(spark, tiny), tables.listing_changes(spark, tiny)
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    got = changes.catalogue_as_of(listings, feed, t)
    later = got.join(feed.where(F.col("changed_at") > F.lit(t)).select(F.col("change_id").alias("last_change_id")),
                     "last_change_id")
    assert later.count() == 0


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_staged_jobs_follow_changed_tables(spark, tiny, tmp_path):
    folder = str(tmp_path)
    for name in ("listings", "bookings", "guests"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = queries.next_similar_listing(spark, folder).count()
    half = tables.bookings(spark, tiny).where("user_id % 2 = 0")
    half.write.mode("overwrite").parquet(f"{folder}/bookings.parquet")
    listings = tables.listings(spark, tiny).where("listing_id % 2 = 0")
    listings.write.mode("overwrite").parquet(f"{folder}/listings.parquet")
    after = queries.next_similar_listing(spark, folder)
    assert 0 < after.count() < before
    stale = after.join(listings.select(F.col("listing_id").alias("sim_listing_id")), "sim_listing_id", "left_anti")
    assert stale.where("sim_listing_id is not null").count() == 0


def test_csv_keeps_exact_text_and_sets_bad_records_aside(spark, tmp_path):
    # Made-up records, some deliberately malformed.
    lines = [
        "listing_id,host_is_superhost,neighbourhood_group,accommodates,price,review_scores_rating",
        '1,1,"say ""hi"", twice",2,99.5,4.5',
        '2,,"",,,',
        "3,0, Old Town ,4,10,",
        "4,yes,North,2,5.0,4.0",
        "5,1,North",
        '6,1,"two\nlines",2,5.0,4.0',
    ]
    path = tmp_path / "listings.csv"
    path.write_text("\n".join(lines) + "\n")
    rows, rejected = files.read_listings_csv(spark, str(path), line_breaks=True)
    got = {r.listing_id: (r.host_is_superhost, r.neighbourhood_group, r.accommodates) for r in rows.collect()}
    assert got == {
        1: (1, 'say "hi", twice', 2),
        2: (None, "", None),
        3: (0, " Old Town ", 4),
        6: (1, "two\nlines", 2),
    }
    assert rejected.count() == 2
    rows, rejected = files.read_listings_csv(spark, str(path))
    assert {r.listing_id for r in rows.collect()} == {1, 2, 3} and rejected.count() >= 3
    files.write_listings_csv(rows, str(tmp_path / "again"))
    assert _rows(files.read_listings_csv(spark, str(tmp_path / "again"))[0]) == _rows(rows)


@pytest.fixture(scope="module")
def full_run(spark, tiny):
    p = Pipeline(spark, tiny, files.new_work_dir(spark, "test-run"))
    recs = p.run(1)
    return p, recs.cache()


def test_end_to_end_ten_per_repeat_guest(full_run, spark, tiny):
    p, recs = full_run
    repeat = queries.latest_rfm(spark, tiny).count()
    per = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("listing_id").alias("d"))
    assert per.count() == repeat
    assert per.where("n != 10 or d != 10").count() == 0
    assert recs.where("y_prob <= 0 or y_prob >= 1").count() == 0
    assert set(p.timings) == {"similarity", "facets", "log", "examples", "cohorts", "affinities", "features",
                              "libsvm", "model"}


def test_resume_gives_same_rows(full_run, spark, tiny):
    p, recs = full_run
    again = Pipeline(spark, tiny, p.out_dir).run(start=6)
    assert _same(again, recs)


def test_run_report_has_every_stage(full_run):
    p, recs = full_run
    rows = {r.stage: r for r in p.read("run_report").where("run = 1").collect()}
    assert sorted(rows) == list(range(1, 10))
    assert all(r.status == "ok" and r.seconds > 0 for r in rows.values())
    assert rows[4].rows_written == rows[5].rows_written == rows[8].rows_written
    assert rows[2].rows_written == 5 * p.listings().count() and rows[9].rows_written == recs.count()


def test_half_written_table_is_missing(spark, tiny, tmp_path):
    p = Pipeline(spark, tiny, str(tmp_path))
    (tmp_path / "log" / "seq=1").mkdir(parents=True)  # what a stopped write leaves
    with pytest.raises(FileNotFoundError):
        p.log()


def test_resume_needs_earlier_tables(spark, tiny):
    from lodgerank.plans.pipeline import StageError

    with pytest.raises(StageError) as err:
        Pipeline(spark, tiny, tempfile.mkdtemp(prefix="empty-")).run(start=4)
    assert err.value.stage == 4


def test_model_round_trip_and_quality(full_run, spark):
    p, _ = full_run
    from lodgerank.operators import model

    loaded = model.load_model(p.path("model"))
    rows = p.labelled_vectors("training")
    a = model.positive_probability(p.fitted, rows).select("row_id", F.col("y_prob").alias("a"))
    b = model.positive_probability(loaded, rows).select("row_id", F.col("y_prob").alias("b"))
    assert a.join(b, "row_id").where("a != b").count() == 0
    report = p.read("evaluation").first()
    assert report.pr_auc > report.positive_rate


def test_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    log = queries._log(spark, odd).cache()
    per = log.groupBy("user_id").agg(F.count("*").alias("n"), F.max("seq").alias("m"), F.min("gap_days").alias("g"))
    assert per.where("n != m or g < 0").count() == 0
    assert log.count() == log.select("booking_id").distinct().count()
    top = queries.similar_listings_top10(spark, odd)
    n = tables.listings(spark, odd).count()
    assert top.count() == n * min(10, n - 1)
    merged = queries.catalogue_as_of(spark, odd)
    assert merged.count() == merged.select("listing_id").distinct().count()


def test_engagement_reads_the_log_from_a_table(spark, data_root):
    """The log is read several times for it; each reading of a plan that still has
    to number the bookings would do so again."""
    engagement = queries.facet_engagement(spark, f"{data_root}/sf0.001")
    assert "InMemoryTableScan" not in engagement._jdf.queryExecution().executedPlan().toString()

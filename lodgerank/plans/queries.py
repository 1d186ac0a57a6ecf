"""Ready-to-run jobs over a folder of marketplace tables.

Every function takes a SparkSession and the folder holding the tables
(``listings``, ``bookings``, ``guests``, ``listing_changes``,
``fm_factors``) and returns a DataFrame.  Jobs that write tables put them in
a fresh folder under the session's work folder (see
``lodgerank.sources.files.work_root``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.operators import (
    affinity,
    backtest,
    bookings,
    catalogue,
    changes,
    co_booking,
    cohorts,
    examples,
    features,
    model,
    neighbour_updates,
    recommend,
    rolling_bounds,
    similarity,
    stats,
)
from lodgerank.plans.pipeline import EXAMPLE_KEY, NEIGHBOURS_K, Pipeline
from lodgerank.sources import files, tables

SEED = 2195
UTC = dt.timezone.utc
# Instant of the catalogue snapshot and cutoff of the two booking increments.
CATALOGUE_INSTANT = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=UTC)
INCREMENT_CUTOFF = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=UTC)
# Recommenders are tried on what guests booked from this instant on.
BACKTEST_INSTANT = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=UTC)

_PIPELINES: dict[tuple, Pipeline] = {}


def _stages(spark: SparkSession, data_dir: str, last: int) -> Pipeline:
    """A dataflow for ``data_dir`` that has run stage ``last`` and those it needs,
    shared by the jobs of a session for as long as the input files stay the same."""
    key = (spark.sparkContext.applicationId, data_dir, tables.input_state(spark, data_dir))
    p = _PIPELINES.get(key)
    if p is None:
        p = _PIPELINES[key] = Pipeline(spark, data_dir, files.new_work_dir(spark, "pipeline"))
    p.complete(last)
    return p


def _listings(spark, d):
    return tables.listings(spark, d)


def _log(spark, d):
    return bookings.booking_log(tables.bookings(spark, d), _listings(spark, d))


def _stored_log(spark, d):
    """The log for jobs that read it several times."""
    return bookings.stored_booking_log(tables.bookings(spark, d), _listings(spark, d))


def _clean(spark, d):
    """Clean bookings reduced to the columns the reports use."""
    return bookings.clean_bookings(
        tables.bookings(spark, d), _listings(spark, d), ["booking_id", "user_id", "listing_id", "booked_at"]
    )


def _positives(spark, d):
    return examples.positive_examples(_log(spark, d))


# -- catalogue -----------------------------------------------------------------
def price_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's nightly price band."""
    return catalogue.with_price_bins(_listings(spark, data_dir))


def rating_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's review score band."""
    return catalogue.with_rating_bins(_listings(spark, data_dir))


def capacity_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's capacity as text, with capacities above ten folded into '+10'."""
    return catalogue.with_capacity_category(_listings(spark, data_dir))


def attribute_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each numeric attribute that scales the similarity score."""
    return catalogue.attribute_ranges(_listings(spark, data_dir))


def sample_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 5% sample of the catalogue, renumbered in id order."""
    return catalogue.sample_listings(_listings(spark, data_dir), 0.05, SEED)


def clean_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean catalogue and the rows set aside, with a reason; returns the clean one."""
    clean, unusable = catalogue.clean_listings(_listings(spark, data_dir))
    out = files.new_work_dir(spark, "clean_listings")
    files.write_table(clean, f"{out}/clean")
    files.write_table(unusable, f"{out}/set_aside")
    return files.read_table(spark, f"{out}/clean")


def listing_facets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the long facet table."""
    return Pipeline(spark, data_dir, files.new_work_dir(spark, "facets")).facets()


# -- similarity ----------------------------------------------------------------
def similar_listings_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's ten most similar listings."""
    return similarity.top_k_similar(_listings(spark, data_dir), k=10)


def listing_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns each listing's 100 most similar listings."""
    return Pipeline(spark, data_dir, files.new_work_dir(spark, "similarity")).similarity()


def refresh_similarity_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-100 neighbours of the catalogue after the change feed is merged, by
    updating the stored table of the catalogue before it."""
    out, listings = files.new_work_dir(spark, "refresh_similarity"), _listings(spark, data_dir)
    current = changes.merge_listing_changes(listings, tables.listing_changes(spark, data_dir))
    files.write_table(current.select(*tables.LISTING_COLUMNS), f"{out}/catalogue")
    merged = files.read_table(spark, f"{out}/catalogue")
    neighbour_updates.store_neighbours(_stages(spark, data_dir, 1).read("neighbours"), f"{out}/neighbours")
    neighbour_updates.update_neighbours(spark, f"{out}/neighbours", listings, merged, NEIGHBOURS_K, f"{out}/work")
    return neighbour_updates.read_neighbours(spark, f"{out}/neighbours")


def next_similar_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guest, the closest neighbour of the latest booked listing and its price."""
    listings = _listings(spark, data_dir)
    nb = _stages(spark, data_dir, 1).read("neighbours")
    return recommend.next_similar_listing(_clean(spark, data_dir), nb, listings, rank=1)


def similar_to_last_booked_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guest, ten unbooked neighbours of the latest booked listing."""
    nb = _stages(spark, data_dir, 1).read("neighbours")
    return recommend.similar_to_last_booked(_clean(spark, data_dir), nb, 10)


def co_booked_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the ten listings that share the largest part of each listing's guests."""
    path = files.new_work_dir(spark, "co_booked")
    files.write_table(co_booking.co_booked_listings(_clean(spark, data_dir)), path)
    return files.read_table(spark, path)


# -- booking log ---------------------------------------------------------------
def dedupe_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per booking_id."""
    return bookings.dedupe_bookings(tables.bookings(spark, data_dir))


def validate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean and quarantine tables; returns the quarantine."""
    clean, quarantine = bookings.validate_bookings(tables.bookings(spark, data_dir), _listings(spark, data_dir))
    out = files.new_work_dir(spark, "validate_bookings")
    files.write_table(clean, f"{out}/clean")
    files.write_table(quarantine, f"{out}/quarantine")
    return files.read_table(spark, f"{out}/quarantine")


def sequence_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequenced clean log with gaps and prices."""
    return _log(spark, data_dir).select("user_id", "seq", "booking_id", "listing_id", "booked_at", "gap_days", "price")


def running_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged running average of prices before each booking."""
    return _log(spark, data_dir).select("user_id", "seq", "price", "running_avg_price")


def guest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests with at least two clean bookings and their counts."""
    return bookings.guest_activity(_clean(spark, data_dir), 2)


def reconcile_booking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests whose declared booking count disagrees with the clean log."""
    return bookings.reconcile_booking_counts(tables.guests(spark, data_dir), _clean(spark, data_dir))


def booking_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the log partitioned by seq, per-guest counts and the
    reconciliation; returns the log."""
    return Pipeline(spark, data_dir, files.new_work_dir(spark, "booking_log")).booking_log()


def read_log_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition seq = 3 of the stored log, read with partition pruning."""
    p = _stages(spark, data_dir, 3)
    return files.read_log(spark, p.path("log"), seq=3)


def append_new_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated log built from two arrival-time increments."""
    raw, path = tables.bookings(spark, data_dir), f"{files.new_work_dir(spark, 'append_bookings')}/log"
    cutoff = F.lit(INCREMENT_CUTOFF)
    files.add_increment(raw.where(F.col("ingested_at") < cutoff), path, "before-cutoff", "booking_id")
    files.add_increment(raw.where(F.col("ingested_at") >= cutoff), path, "from-cutoff", "booking_id")
    return files.read_increments(spark, path)


# -- examples -----------------------------------------------------------------
def positive_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat bookings (seq > 1) as label-1 examples with their RFM snapshot."""
    return _positives(spark, data_dir)


def latest_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeat guest's latest recency, frequency and monetary snapshot."""
    return examples.latest_rfm(_log(spark, data_dir))


def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twice as many unbooked listings per guest as positive examples, drawn repeatably."""
    return examples.sample_negatives(_positives(spark, data_dir), _listings(spark, data_dir), 2, SEED)


def borrow_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled negatives carrying a random positive snapshot of the same guest."""
    pos = examples.positive_examples(_stored_log(spark, data_dir))
    neg = examples.sample_negatives(pos, _listings(spark, data_dir), 2, SEED)
    return examples.borrow_context(neg, pos, SEED)


def training_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the training examples (positives and sampled negatives)."""
    return _stages(spark, data_dir, 4).read("training_examples")


def scoring_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns 99 random candidates per repeat guest with its latest snapshot."""
    return _stages(spark, data_dir, 4).read("scoring_examples")


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each positive example's repeatable 90/10 train/test assignment."""
    return examples.split_examples(_positives(spark, data_dir), ["user_id", "frequency"], (0.9, 0.1), SEED).select(
        "user_id", "frequency", "split"
    )


# -- cohorts ------------------------------------------------------------------
def rfm_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum recency, frequency and monetary over the positives."""
    return cohorts.rfm_bounds(_positives(spark, data_dir))


def rfm_bounds_p98(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and approximate 98th percentile of each RFM column over the positives."""
    return cohorts.rfm_bounds_p98(_positives(spark, data_dir))


def rolling_rfm_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes a summary of the positives of each month; returns what the summaries
    tell about each month and the eleven before it."""
    path = files.new_work_dir(spark, "month_summaries")
    rolling_bounds.store_month_summaries(examples.positive_examples(_log(spark, data_dir), "booked_at"), path)
    return rolling_bounds.moving_bounds(rolling_bounds.read_month_summaries(spark, path))


def scale_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted min-max scaled RFM values of the positives."""
    return cohorts.scale_rfm(_positives(spark, data_dir)).select(
        "user_id", "frequency", "recency_scaled", "frequency_scaled", "monetary_scaled"
    )


def cluster_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means cluster (k = 4) of every positive on its scaled RFM values."""
    return cohorts.cluster_rfm(cohorts.scale_rfm(_positives(spark, data_dir))).select(
        "user_id", "frequency", "cluster"
    )


def rfm_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes cohort tables for both example sets; returns their rows together."""
    p = _stages(spark, data_dir, 5)
    return p.read("training_cohorts").unionByName(p.read("scoring_cohorts"))


# -- affinities ---------------------------------------------------------------
def facet_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-weighted engagement of each positive example with every touched facet value."""
    log = _stored_log(spark, data_dir)
    facets = catalogue.listing_facets(_listings(spark, data_dir))
    return affinity.facet_engagement(log, facets, examples.positive_examples(log))


def facet_affinities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes peer-normalised affinity tables for both example sets; returns their rows together."""
    p = _stages(spark, data_dir, 6)
    return p.read("training_affinities").unionByName(p.read("scoring_affinities"))


# -- features -----------------------------------------------------------------
def rfm_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each positive's recency, frequency and monetary bands."""
    return features.rfm_bins(_positives(spark, data_dir)).select(
        "user_id", "frequency", "recency_bin", "frequency_bin", "monetary_bin"
    )


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three one-hot RFM feature rows per positive."""
    return features.rfm_features(features.rfm_bins(_positives(spark, data_dir)), ["user_id", "frequency"])


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five one-hot facet feature rows per positive from its listing."""
    facets = catalogue.listing_facets(_listings(spark, data_dir))
    pos = _positives(spark, data_dir)
    out = features.listing_features(pos, facets, ["user_id", "frequency", "listing_id"])
    return out.select(
        "user_id", "frequency", "feature_class", "feature_type", "feature_category", "feature_value", "listing_id"
    )


def _model_dictionary(spark, data_dir):
    return features.dictionary_from_model(tables.fm_factors(spark, data_dir))


def _listing_rows(spark, data_dir):
    listings = _listings(spark, data_dir)
    facets = catalogue.listing_facets(listings)
    listing_feats = facets.select(
        "listing_id",
        F.lit("listing").alias("feature_class"),
        F.col("metadata_type").alias("feature_type"),
        F.col("metadata_value").alias("feature_category"),
        F.lit(1.0).alias("feature_value"),
    )
    dictionary = _model_dictionary(spark, data_dir).cache()
    return listings, features.encode_features(listing_feats, dictionary), dictionary


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing facet features encoded with the saved model's dictionary."""
    _, encoded, _ = _listing_rows(spark, data_dir)
    return encoded.select("listing_id", "feature_type", "feature_category", "feature_id", "feature_value")


def sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's facet features as sorted (id, value) pairs in the model's feature space."""
    listings, encoded, dictionary = _listing_rows(spark, data_dir)
    return features.sparse_rows(listings, encoded, ["listing_id"], dictionary.count())


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives numbered 1..n in key order, independent of partitioning."""
    return features.assign_row_ids(_positives(spark, data_dir).select(*EXAMPLE_KEY), EXAMPLE_KEY)


def _exported(spark, data_dir):
    listings, encoded, dictionary = _listing_rows(spark, data_dir)
    d = dictionary.count()
    rows = features.assign_row_ids(features.sparse_rows(listings, encoded, ["listing_id"], d), ["listing_id"])
    rows = rows.select("row_id", "listing_id", features.libsvm_line("row_id", "features", d).alias("libsvm_line"))
    out = files.new_work_dir(spark, "export_libsvm")
    files.export_libsvm(rows, f"{out}/libsvm", f"{out}/keys", line="libsvm_line", key=["listing_id"])
    return out, d, rows


def export_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes LIBSVM text and the row-id table for every listing's facet row."""
    out, _, rows = _exported(spark, data_dir)
    return rows


def import_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the exported LIBSVM text back with the listing key joined."""
    out, d, _ = _exported(spark, data_dir)
    vecs = files.import_libsvm(spark, f"{out}/libsvm", d + 1)
    keys = files.read_table(spark, f"{out}/keys")
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(F.col("features"))
    entries = F.filter(
        F.transform(arr, lambda v, i: F.struct(i.alias("i"), v.alias("v"))), lambda e: e["v"] != 0.0
    )
    return vecs.join(keys, "row_id").select(
        "row_id",
        "listing_id",
        F.lit(d + 1).cast("int").alias("vector_size"),
        F.transform(entries, lambda e: e["i"]).alias("indices"),
        F.transform(entries, lambda e: e["v"]).alias("values"),
    )


def feature_dictionary_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the model's dictionary as header CSV and reads it back."""
    out = files.new_work_dir(spark, "dictionary")
    files.write_dictionary(_model_dictionary(spark, data_dir), out)
    return files.read_dictionary(spark, out)


def feature_stitching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes long feature tables for both sets and the training dictionary; returns both sets."""
    p = _stages(spark, data_dir, 7)
    return p.read("training_features").unionByName(p.read("scoring_features"))


def libsvm_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes sparse rows, LIBSVM text and row-id tables for both sets; returns both sets."""
    p = _stages(spark, data_dir, 8)
    return p.read("training_rows").unionByName(p.read("scoring_rows"))


# -- model --------------------------------------------------------------------
def fm_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits, evaluates (held-out PR-AUC) and saves the factorization machine; returns the report."""
    p = _stages(spark, data_dir, 8)
    if not p._exists("evaluation"):
        p.train()
    return p.read("evaluation")


def train_fm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters of the fitted model: weight and factors per feature position."""
    p = _stages(spark, data_dir, 8)
    if not p._exists("model"):
        p.train()
    return model.fm_parameters(spark, model.load_model(p.path("model")))


def fm_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the training rows before saving and after reloading."""
    p = _stages(spark, data_dir, 8)
    if getattr(p, "fitted", None) is None:
        p.train()
    fitted = p.fitted
    rows = p.labelled_vectors("training")
    path = files.new_work_dir(spark, "fm_model")
    model.save_model(fitted, path)
    loaded = model.load_model(path)
    a = model.positive_probability(fitted, rows).select("row_id", F.col("y_prob").alias("y_prob_saved"))
    b = model.positive_probability(loaded, rows).select("row_id", F.col("y_prob").alias("y_prob_loaded"))
    return a.join(b, "row_id")


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class probability of every scoring candidate under the saved model."""
    p = _stages(spark, data_dir, 8)
    if not p._exists("model"):
        p.train()
    fitted = model.load_model(p.path("model"))
    scored = model.positive_probability(fitted, p.labelled_vectors("scoring"))
    return scored.select("user_id", "listing_id", "label", "frequency", "y_prob")


def fm_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeat guest's ten most probable candidates under the saved model."""
    p = _stages(spark, data_dir, 8)
    if not p._exists("model"):
        p.train()
    return p.recommend()


def fm_cold_start_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing scored from its own facets with the saved model table."""
    listings = _listings(spark, data_dir)
    return model.cold_start_scores(catalogue.listing_facets(listings), tables.fm_factors(spark, data_dir), listings)


def top_n_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best cold-start-scored unbooked listings in the area of each repeat
    guest's latest booking."""
    listings = _listings(spark, data_dir)
    scores = model.cold_start_scores(
        catalogue.listing_facets(listings), tables.fm_factors(spark, data_dir), listings
    )
    return recommend.top_n_in_latest_area(_clean(spark, data_dir), listings, scores, 10)


def recommend_every_guest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns up to ten suggestions for every registered guest: by the
    model, by similarity or by local popularity, as the guest's history allows."""
    guests, clean = tables.guests(spark, data_dir), _clean(spark, data_dir)
    found = recommend.recommend_to_all(
        guests,
        clean,
        fm_recommendation_job(spark, data_dir),
        similar_to_last_booked_top10(spark, data_dir),
        recommend.popular_near_home(guests, clean, _listings(spark, data_dir)),
    )
    path = files.new_work_dir(spark, "every_guest")
    files.write_table(found, path)
    return files.read_table(spark, path)


def recommendation_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well three recommenders that see only bookings before the cutoff foresee
    what repeat guests booked afterwards."""
    listings = _listings(spark, data_dir)
    history, targets = backtest.split_at(_clean(spark, data_dir), BACKTEST_INSTANT)
    path = files.new_work_dir(spark, "backtest")
    files.write_table(history, f"{path}/history")
    history = files.read_table(spark, f"{path}/history")
    files.write_table(backtest.judged_targets(history, targets), f"{path}/targets")
    targets = files.read_table(spark, f"{path}/targets")

    judged = history.join(targets.select("user_id").distinct(), "user_id", "left_semi")
    scores = model.cold_start_scores(catalogue.listing_facets(listings), tables.fm_factors(spark, data_dir), listings)
    areas = recommend.latest_bookings(judged).join(
        listings.select(F.col("listing_id").alias("last_listing_id"), "neighbourhood_group"), "last_listing_id"
    )
    popular = recommend.popular_listings_by_area(history, listings).withColumnRenamed("popularity_rank", "rec_rank")
    return backtest.ranking_measures(
        {
            "similar": recommend.similar_to_last_booked(judged, _stages(spark, data_dir, 1).read("neighbours")),
            "scored": recommend.top_n_in_latest_area(judged, listings, scores),
            "popular": areas.select("user_id", "neighbourhood_group").join(popular, "neighbourhood_group"),
        },
        targets,
    )


# -- reports ------------------------------------------------------------------
def popular_listings_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most booked listings in each area."""
    return recommend.popular_listings_by_area(_clean(spark, data_dir), _listings(spark, data_dir), 10)


def facet_booking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, clean bookings and distinct guests for every facet value."""
    listings = _listings(spark, data_dir)
    return stats.facet_booking_counts(_clean(spark, data_dir), catalogue.listing_facets(listings))


def booking_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of repeat-booking gaps."""
    return stats.booking_gap_quantiles(_log(spark, data_dir))


def rfm_quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 98th percentile of guests' latest RFM values."""
    return stats.rfm_quantile_summary(examples.latest_rfm(_log(spark, data_dir)))


def approx_distinct_guests_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct guests per booked listing."""
    return stats.approx_distinct_guests(_clean(spark, data_dir))


# -- catalogue changes --------------------------------------------------------
def merge_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the catalogue after the change feed."""
    path = files.new_work_dir(spark, "catalogue")
    files.write_table(changes.merge_listing_changes(_listings(spark, data_dir), tables.listing_changes(spark, data_dir)), path)
    return files.read_table(spark, path)


def catalogue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as it stood at the snapshot instant."""
    return changes.catalogue_as_of(
        _listings(spark, data_dir), tables.listing_changes(spark, data_dir), CATALOGUE_INSTANT
    )


# -- whole dataflow -------------------------------------------------------------
def recommend_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine stages in a fresh folder; returns the recommendations."""
    p = Pipeline(spark, data_dir, files.new_work_dir(spark, "recommend"))
    return p.run(1)


def recommend_resume_from_stage(spark: SparkSession, data_dir: str, start: int = 5, only: bool = False) -> DataFrame:
    """Runs the stages before ``start``, as a run that stops there does, and then
    resumes from the tables they left: with ``only``, for that one stage."""
    stopped = Pipeline(spark, data_dir, files.new_work_dir(spark, "resume"))
    for n in range(1, start):
        stopped.stage(n)
    return Pipeline(spark, data_dir, stopped.out_dir).run(start, only)


def stage_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, seconds and rows written of every stage: all nine in a first run,
    then the cohort stage alone over the tables of that run."""
    p = Pipeline(spark, data_dir, files.new_work_dir(spark, "run_report"))
    p.run(1)
    p.run(5, only=True)
    return p.read("run_report")

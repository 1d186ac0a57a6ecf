"""The nine-stage recommendation dataflow, from catalogue and booking log to
ten suggestions per repeat guest.

Each stage reads the tables earlier stages wrote, writes its own tables
(overwriting them completely) and returns its main output read back from
storage, which also cuts the lineage between stages.  A run can start at any
stage, or run one stage only, as long as the earlier stages' tables exist.

Stages:

1. similarity: top-100 neighbours of every listing;
2. facets: the five string facets of every listing;
3. log: clean, sequenced booking log (partitioned by seq), per-guest counts
   and the declared-count reconciliation;
4. examples: training examples and scoring candidates;
5. cohorts: RFM cohorts of both example sets;
6. affinities: facet affinities of both sets;
7. features: long feature tables and the training dictionary (CSV);
8. libsvm: encoded sparse rows, row ids and LIBSVM text for both sets;
9. model: train, evaluate and save the FM, then score and rank candidates.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.operators import (
    affinity,
    bookings,
    catalogue,
    cohorts,
    examples,
    features,
    model,
    recommend,
    similarity,
)
from lodgerank.functions.sequencing import release_kept
from lodgerank.sources import files, tables

EXAMPLE_KEY = ["user_id", "listing_id", "label", "frequency"]
SETS = ["training", "scoring"]
STAGES = ["similarity", "facets", "log", "examples", "cohorts", "affinities", "features", "libsvm", "model"]
# The stages whose tables each stage reads.
NEEDS = {4: [3], 5: [4], 6: [2, 3, 5], 7: [2, 5, 6], 8: [2, 5, 6, 7], 9: [8]}
# The tables that make up each stage's result.
RESULTS = [
    ["neighbours"],
    ["facets"],
    ["log"],
    *[[f"{s}_{name}" for s in SETS] for name in ("examples", "cohorts", "affinities", "features", "rows")],
    ["recommendations"],
]
REPORT_SCHEMA = "run int, stage int, status string, seconds double, rows_written bigint"
# Training rows that one task of the model fit holds, about.
ROWS_PER_TASK = 250_000
NEIGHBOURS_K = 100
TEST_FRACTION = 0.1
SEED = 2195


class StageError(RuntimeError):
    """A stage failed; ``stage`` is its 1-based number."""

    def __init__(self, stage: int, cause: BaseException):
        super().__init__(f"stage {stage} ({STAGES[stage - 1]}) failed: {cause}")
        self.stage = stage
        self.cause = cause


@dataclass
class Pipeline:
    """Stage tables of one dataflow under ``out_dir``."""

    spark: SparkSession
    data_dir: str
    out_dir: str
    fm_overrides: dict = field(default_factory=dict)
    timings: dict = field(default_factory=dict)
    done: set = field(default_factory=set)

    # -- paths -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"

    def _exists(self, name: str) -> bool:
        """Whether a write of this table (or the model) ran to its end; a stopped
        one leaves files, but no marker."""
        last = f"{name}/data" if name == "model" else name
        return files.exists(self.spark, self.path(f"{last}/_SUCCESS"))

    def _need(self, name: str) -> None:
        if not self._exists(name):
            raise FileNotFoundError(
                f"stage table {self.path(name)} is missing or half-written; run the earlier stages first"
            )

    def read(self, name: str) -> DataFrame:
        self._need(name)
        return self.spark.read.parquet(self.path(name))

    # -- inputs ------------------------------------------------------------
    def listings(self) -> DataFrame:
        """The catalogue under its declared all-nullable schema."""
        return self.spark.read.schema(tables.LISTING_SCHEMA).parquet(
            tables.table_path(self.data_dir, "listings")
        )

    def raw_bookings(self) -> DataFrame:
        return tables.bookings(self.spark, self.data_dir)

    def log(self) -> DataFrame:
        self._need("log")
        return files.read_log(self.spark, self.path("log"))

    # -- stages ------------------------------------------------------------
    def similarity(self) -> DataFrame:
        nb = similarity.top_k_similar(self.listings(), k=NEIGHBOURS_K)
        files.write_table(nb, self.path("neighbours"))
        return self.read("neighbours")

    def facets(self) -> DataFrame:
        files.write_table(catalogue.listing_facets(self.listings()), self.path("facets"))
        return self.read("facets")

    def booking_log(self) -> DataFrame:
        listings = self.listings()
        log = bookings.booking_log(self.raw_bookings(), listings)
        files.write_log(log, self.path("log"))
        stored = self.log()
        files.write_table(bookings.guest_activity(stored, 1), self.path("guest_counts"))
        guests = tables.guests(self.spark, self.data_dir)
        files.write_table(bookings.reconcile_booking_counts(guests, stored), self.path("reconcile"))
        return stored

    def examples(self) -> DataFrame:
        log, listings = self.log(), self.listings()
        training = examples.training_examples(log, listings, seed=SEED)
        files.write_table(training, self.path("training_examples"))
        scoring = examples.scoring_candidates(examples.latest_rfm(log), listings, seed=SEED)
        files.write_table(scoring, self.path("scoring_examples"))
        return self.read("training_examples")

    def cohorts(self) -> DataFrame:
        for s in SETS:
            ex = self.read(f"{s}_examples")
            files.write_table(cohorts.rfm_cohorts(ex, seed=SEED), self.path(f"{s}_cohorts"))
        return self.read("training_cohorts")

    def affinities(self) -> DataFrame:
        log, facets_ = self.log(), self.read("facets")
        gap = affinity.largest_gap(log)
        # The ranges serve both example sets.
        files.write_table(affinity.engagement_ranges(log, facets_, gap), self.path("engagement_ranges"))
        ranges = self.read("engagement_ranges")
        for s in SETS:
            coh = self.read(f"{s}_cohorts")
            snaps = affinity.snapshot_affinities(coh, log, facets_, gap, ranges=ranges)
            files.write_table(snaps, self.path(f"{s}_snapshot_affinities"))
            snaps = self.read(f"{s}_snapshot_affinities")
            files.write_table(
                affinity.example_affinities(coh, log, facets_, gap, snapshots=snaps), self.path(f"{s}_affinities")
            )
        return self.read("training_affinities")

    def features(self) -> DataFrame:
        facets_ = self.read("facets")
        for s in SETS:
            ex = self.read(f"{s}_cohorts")
            binned = features.rfm_bins(ex)
            long = features.stitch_features(
                features.rfm_features(binned, EXAMPLE_KEY),
                features.affinity_features(self.read(f"{s}_affinities"), EXAMPLE_KEY),
                features.listing_features(ex, facets_, EXAMPLE_KEY),
            )
            files.write_table(long, self.path(f"{s}_features"))
        dictionary = features.feature_dictionary(self.read("training_features"))
        files.write_dictionary(dictionary, self.path("dictionary"))
        return self.read("training_features")

    def dictionary(self) -> DataFrame:
        self._need("dictionary")
        return files.read_dictionary(self.spark, self.path("dictionary"))

    def libsvm(self) -> DataFrame:
        dictionary = self.dictionary().cache()
        d = dictionary.count()
        facets_ = self.read("facets")
        for s in SETS:
            # Same pairs as encoding the stitched table of stage 7, gathered
            # per snapshot, per listing and per band combination instead.
            rows = features.assembled_rows(
                self.read(f"{s}_cohorts"),
                self.read(f"{s}_snapshot_affinities"),
                facets_,
                dictionary,
                EXAMPLE_KEY,
            )
            rows = features.assign_row_ids(rows, EXAMPLE_KEY)
            rows = rows.select(
                *EXAMPLE_KEY,
                "row_id",
                "features",
                features.libsvm_line("row_id", "features", d).alias("libsvm_features"),
            )
            files.write_table(rows, self.path(f"{s}_rows"))
            stored = self.read(f"{s}_rows")
            files.export_libsvm(stored, self.path(f"{s}_libsvm"), self.path(f"{s}_keys"), key=EXAMPLE_KEY)
        return self.read("training_rows")

    def width(self) -> int:
        """Width of the loaded vectors: dictionary size + 1 (the trailing pair)."""
        return self.dictionary().count() + 1

    def labelled_vectors(self, s: str) -> DataFrame:
        self._need(f"{s}_libsvm")
        vecs = files.import_libsvm(self.spark, self.path(f"{s}_libsvm"), self.width())
        return vecs.join(self.read(f"{s}_keys"), "row_id")

    def train(self) -> DataFrame:
        # The solver makes one pass per iteration over these rows, so they are
        # kept in memory, spread over every core in parts that fit a task.
        parallelism = max(
            self.spark.sparkContext.defaultParallelism, self.read("training_keys").count() // ROWS_PER_TASK
        )
        rows = (
            self.labelled_vectors("training")
            .withColumn("split", examples.split_column(SEED, ["row_id"], TEST_FRACTION))
            .repartition(parallelism)
            .cache()
        )
        train = rows.where(F.col("split") == "train")
        test = rows.where(F.col("split") == "test")
        fitted = model.train_fm(train, **self.fm_overrides)
        self.fitted = fitted
        model.save_model(fitted, self.path("model"))
        scored = model.positive_probability(fitted, test)
        auc = model.pr_auc(model.pr_curve(scored, "y_prob", "label")).first()[0]
        counts = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).collect()
        by = {r["split"]: r for r in counts}
        n_train = by["train"]["n"] if "train" in by else 0
        n_test = by["test"]["n"] if "test" in by else 0
        rate = float(by["test"]["rate"]) if "test" in by else None
        report = self.spark.createDataFrame(
            [(int(n_train), int(n_test), rate, None if auc is None else float(auc))],
            "n_train bigint, n_test bigint, positive_rate double, pr_auc double",
        )
        files.write_table(report, self.path("evaluation"))
        rows.unpersist()
        return self.read("evaluation")

    def recommend(self) -> DataFrame:
        self._need("model")
        fitted = model.load_model(self.path("model"))
        scored = model.positive_probability(fitted, self.labelled_vectors("scoring"))
        recs = recommend.top_n_by_score(scored.select("user_id", "listing_id", "y_prob"))
        files.write_table(recs, self.path("recommendations"))
        return self.read("recommendations")

    def model_stage(self) -> DataFrame:
        self.train()
        return self.recommend()

    # -- runner ------------------------------------------------------------
    def stage(self, number: int) -> DataFrame:
        steps = [
            self.similarity,
            self.facets,
            self.booking_log,
            self.examples,
            self.cohorts,
            self.affinities,
            self.features,
            self.libsvm,
            self.model_stage,
        ]
        try:
            return steps[number - 1]()
        finally:
            # Stage outputs are read back from storage, so nothing cached
            # for computing them is needed any more.
            release_kept()

    def complete(self, number: int) -> None:
        """Run a stage and those it needs, unless this object has done so before."""
        if number not in self.done:
            for earlier in NEEDS.get(number, []):
                self.complete(earlier)
            self.stage(number)
            self.done.add(number)

    def run(self, start: int = 1, only: bool = False) -> DataFrame:
        """Run stages ``start``..9 (or only ``start``); stop at the first
        failure with a StageError naming it.  Per-stage seconds go to
        ``timings`` and, with status and rows written, to the table
        ``run_report`` beside the stage tables."""
        if not 1 <= start <= len(STAGES):
            raise ValueError(f"start must be in 1..{len(STAGES)}")
        last = start if only else len(STAGES)
        out, report = None, []
        try:
            for n in range(start, last + 1):
                t0 = time.perf_counter()
                try:
                    out = self.stage(n)
                except Exception as exc:
                    report.append((n, "failed", time.perf_counter() - t0, 0))
                    raise StageError(n, exc) from exc
                self.timings[STAGES[n - 1]] = seconds = time.perf_counter() - t0
                rows = sum(self.spark.read.parquet(self.path(name)).count() for name in RESULTS[n - 1])
                report.append((n, "ok", seconds, rows))
        finally:
            self._add_to_report(report)
        return out if (only and start < len(STAGES)) else self.read("recommendations")

    def _add_to_report(self, stages: list[tuple]) -> None:
        earlier = self.read("run_report").agg(F.max("run")).first()[0] if self._exists("run_report") else 0
        rows = self.spark.createDataFrame([(earlier + 1, *s) for s in stages], REPORT_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.path("run_report"))

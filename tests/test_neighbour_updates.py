"""Updating the table of similar listings equals building it anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgerank.operators import neighbour_updates as nu
from lodgerank.operators.similarity import top_k_similar
from lodgerank.sources import tables
from tests.compare import same_rows

K = 20


@pytest.fixture(scope="module")
def old(spark, data_root):
    return tables.listings(spark, f"{data_root}/sf0.01").cache()


@pytest.fixture(scope="module")
def stored(spark, old, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("neighbours") / "table")
    nu.store_neighbours(top_k_similar(old, K), path)
    return nu.read_neighbours(spark, path).cache()


def edited(spark, old, price: float = 80.0):
    """The catalogue with a few listings deleted, repriced, emptied and added."""
    ids = [r[0] for r in old.where("price between 40 and 200").orderBy(F.xxhash64("listing_id")).limit(9).collect()]
    gone, repriced, emptied = ids[:3], ids[3:6], ids[6:]
    new = old.where(~F.col("listing_id").isin(gone))
    new = new.withColumn("price", F.when(F.col("listing_id").isin(repriced), price).when(~F.col("listing_id").isin(emptied), F.col("price")))
    added = [(0, 1, "Riverside", 2, 90.0, 4.5), (10**9, 0, None, 3, 75.0, 4.0), (10**9 + 1, 0, "Old Town", None, 75.0, 4.0)]
    return new.union(spark.createDataFrame(added, old.schema)), len(ids) + len(added)


def test_few_changes_refresh_few_lists(spark, old, stored, tmp_path):
    new, n_changed = edited(spark, old)
    path = str(tmp_path / "table")
    nu.store_neighbours(stored, path)
    refresh = nu.update_neighbours(spark, path, old, new, K, str(tmp_path / "work"))
    want = top_k_similar(new, K).cache()
    got = nu.read_neighbours(spark, path)
    assert same_rows(got.select(want.columns).toPandas(), want.toPandas()) is None

    # Every list that differs was refreshed, and every refreshed one had a reason.
    differing = {r[0] for r in nu.neighbour_differences(stored, want).select("listing_id_x").distinct().collect()}
    replaced = {r[0] for r in refresh.replaced.collect()}
    changed = {r[0] for r in nu.changed_listings(old, new).collect()}
    unscored = {r[0] for r in new.where("accommodates is null or price is null or review_scores_rating is null").collect()}
    holding = {r[0] for r in stored.where(F.col("listing_id_y").isin(changed)).select("listing_id_x").collect()}
    assert len(changed) == n_changed and not refresh.rebuilt
    assert differing <= replaced <= differing | changed | unscored | holding
    assert len(replaced - unscored) < old.count() / 3

    again = nu.update_neighbours(spark, path, old, new, K, str(tmp_path / "again"))  # as after a stop
    assert not again.rebuilt and same_rows(nu.read_neighbours(spark, path).select(want.columns).toPandas(), want.toPandas()) is None


def test_no_change_refreshes_nothing(spark, old, stored, tmp_path):
    refresh = nu.refreshed_lists(stored, old, old, K, str(tmp_path))
    assert refresh.replaced.count() == refresh.lists.count() == 0
    assert nu.neighbour_differences(stored, stored).count() == 0


def test_a_moved_range_rebuilds_every_list(spark, old, stored, tmp_path):
    new, _ = edited(spark, old, price=1e6)
    refresh = nu.refreshed_lists(stored, old, new, K, str(tmp_path))
    assert refresh.rebuilt
    assert same_rows(refresh.lists.toPandas(), top_k_similar(new, K).toPandas()) is None


def test_a_rebuilt_table_is_written_without_a_copy(spark, old, stored, tmp_path):
    """No stored list is kept, so none is joined to the new ones and written twice."""
    new, _ = edited(spark, old, price=1e6)
    path, work = str(tmp_path / "table"), tmp_path / "work"
    nu.store_neighbours(stored, path)
    refresh = nu.update_neighbours(spark, path, old, new, K, str(work))
    assert refresh.rebuilt and sorted(p.name for p in work.iterdir()) == ["lists", "replaced"]
    assert same_rows(nu.read_neighbours(spark, path).select(refresh.lists.columns).toPandas(), refresh.lists.toPandas()) is None


def test_differences_name_both_sides(spark):
    schema = "listing_id_x bigint, similarity_rank int, listing_id_y bigint, listing_sim double"
    before = spark.createDataFrame([(1, 1, 2, 0.5), (1, 2, 3, 0.4), (4, 1, 1, None), (5, 1, 1, 0.1)], schema)
    after = spark.createDataFrame([(1, 1, 2, 0.5 + 1e-12), (1, 2, 7, 0.4), (4, 1, 1, 0.2), (6, 1, 1, 0.1)], schema)
    got = {tuple(r) for r in nu.neighbour_differences(before, after).collect()}
    assert got == {(1, 2, 3, 7, 0.4, 0.4), (4, 1, 1, 1, None, 0.2), (5, 1, 1, None, 0.1, None), (6, 1, None, 1, None, 0.1)}

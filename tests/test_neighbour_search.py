"""The tile search finds the lists of a full ranking, and expands them last."""

from __future__ import annotations

import random

import numpy as np

from lodgerank.operators import similarity


def _catalogue(spark, n: int):
    """Made-up listings: crowded and rare areas, ties, missing and outlying values."""
    rng = random.Random(7)
    rows = []
    for i in range(n):
        area = rng.choice(["Harbour"] * 60 + ["Hill"] * 30 + ["hill ", None])
        price = rng.choice([float(rng.randint(20, 300)), 99.5, 9000.0 if i % 50 == 0 else 80.0])
        rating = None if i % 40 == 0 else round(rng.uniform(3, 5), 1)
        rows.append((1000 + 7 * i, rng.choice([0, 1, 1, None]), area, rng.randint(1, 6), price, rating))
    columns = "listing_id long, host_is_superhost int, neighbourhood_group string, accommodates int, price double"
    return rows, spark.createDataFrame(rows, columns + ", review_scores_rating double")


def test_lists_equal_a_full_ranking(spark):
    rows, listings = _catalogue(spark, 2500)
    found = {}
    for r in similarity.top_k_similar(listings, k=12).collect():
        found.setdefault(r["listing_id_x"], {})[r["similarity_rank"]] = r["listing_id_y"]
    assert len(found) == len(rows) and all(sorted(places) == list(range(1, 13)) for places in found.values())

    scored = [r for r in rows if r[5] is not None]
    ids = np.array([r[0] for r in scored])
    numbers = [np.array([float(r[c]) for r in scored]) for c in (3, 4, 5)]
    spans = [np.ptp([float(r[c]) for r in rows if r[c] is not None]) for c in (3, 4, 5)]
    for i in range(0, len(scored), 17):
        x = scored[i]
        score = np.array([0.2 * (x[1] is not None and x[1] == y[1]) + 0.25 * (x[2] is not None and x[2] == y[2]) for y in scored])
        for weight, values, span in zip((0.1, 0.35, 0.1), numbers, spans):
            score = score + weight * (1.0 - np.abs(values[i] - values) / span)
        order = np.lexsort((ids, -np.round(score, 9)))
        assert [found[x[0]][place] for place in range(1, 13)] == [ids[j] for j in order if j != i][:12]


def test_expanded_lists_are_not_shuffled(spark):
    """Each list becomes k rows; moving those between machines needs many times the
    disk space of the lists."""
    _, listings = _catalogue(spark, 300)
    plan = similarity.top_k_similar(listings, k=5)._jdf.queryExecution().executedPlan().toString()
    above, found, _ = plan.partition("Generate posexplode")
    assert found and "Exchange" not in above and "Window" not in above


def test_lists_expand_where_they_are_found(spark):
    """A list is much larger than the listing it belongs to, so no join moves it."""
    _, listings = _catalogue(spark, 300)
    plan = similarity.top_k_similar(listings, k=5)._jdf.queryExecution().executedPlan().toString()
    between = plan.partition("Generate posexplode")[2].partition("MapInArrow")
    assert between[1] and "Exchange" not in between[0] and "Join" not in between[0]


def test_many_copies_of_a_listing_share_the_smallest_ids(spark):
    """Thirty copies of one made-up listing and, on the next price, of another."""
    rows = [(i, 1, "Hill", 2, 80.0 + i // 30, 4.5) for i in range(60)]
    listings = spark.createDataFrame(rows, _catalogue(spark, 1)[1].schema)
    found = {(r["listing_id_x"], r["similarity_rank"]): r["listing_id_y"] for r in similarity.top_k_similar(listings, k=3).collect()}
    for i, *_ in rows:
        first = i // 30 * 30
        assert [found[i, rank] for rank in (1, 2, 3)] == [y for y in range(first, first + 4) if y != i][:3]
    assert len(found) == 180

"""Overlap of guests: busy guests handled by classes give the same as all pairs."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from lodgerank.operators.co_booking import co_booked_listings


def plain(booked: set[tuple], n: int) -> set[tuple]:
    guests = defaultdict(set)
    for user_id, listing_id in booked:
        guests[listing_id].add(user_id)
    out = set()
    for x in guests:
        shared = [(-Fraction(len(guests[x] & guests[y]), len(guests[x] | guests[y])), y) for y in guests if y != x and guests[x] & guests[y]]
        out |= {(x, k, y, len(guests[x] & guests[y]), len(guests[x] | guests[y])) for k, (_, y) in enumerate(sorted(shared)[:n], 1)}
    return out


@pytest.mark.parametrize("busy", [0, 6, 25, 1000])
def test_busy_guests_change_nothing(spark, busy):
    rng = random.Random(busy)
    booked = [(u, rng.randrange(90)) for u in range(60) for _ in range(rng.choice([1, 2, 3, 10]))]
    booked += [(u, listing) for u in (100, 101, 102) for listing in rng.sample(range(200), 70)]
    booked += [(u, 5) for u in range(200, 260)]  # a listing that many guests book
    frame = spark.createDataFrame(booked + booked[:40], "user_id bigint, listing_id bigint").repartition(5)
    got = co_booked_listings(frame, 4, busy).collect()
    assert {tuple(r)[:5] for r in got} == plain(set(booked), 4)
    assert len(got) == len({(r.listing_id_x, r.overlap_rank) for r in got})
    assert all(r.overlap == r.guests_both / r.guests_either for r in got)


def test_candidates_of_a_listing_move_once(spark):
    found = co_booked_listings(spark.range(50).selectExpr("id % 7 as user_id", "id as listing_id"))
    ranked = found._jdf.queryExecution().executedPlan().toString().split("Union")[0]
    assert ranked.count("Exchange") == 1

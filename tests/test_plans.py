"""Physical plans stay on the JVM and never pair whole tables."""

from __future__ import annotations

import contextlib
import io

import pytest

from lodgerank.operators import affinity, bookings, catalogue, examples, recommend
from lodgerank.sources import tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def frames(spark, data_root):
    d = f"{data_root}/sf0.001"
    listings = tables.listings(spark, d)
    log = bookings.booking_log(tables.bookings(spark, d), listings)
    pos = examples.positive_examples(log)
    facets = catalogue.listing_facets(listings)
    return {
        "log": log,
        "negatives": examples.sample_negatives(pos, listings),
        "candidates": examples.scoring_candidates(examples.latest_rfm(log), listings),
        "engagement": affinity.facet_engagement(log, facets, pos),
        "popular": recommend.popular_listings_by_area(
            bookings.clean_bookings(tables.bookings(spark, d), listings, ["booking_id", "user_id", "listing_id"]),
            listings,
        ),
    }


@pytest.mark.parametrize("name", ["log", "negatives", "candidates", "engagement", "popular"])
def test_no_python_rows_and_no_products(frames, name):
    plan = _plan(frames[name])
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(frames):
    plan = _plan(frames["log"])
    assert "ReadSchema: struct<booking_id:bigint,user_id:bigint,listing_id:bigint,booked_at:timestamp>\n" in plan
    popular = _plan(frames["popular"])
    assert "ReadSchema: struct<booking_id:bigint,user_id:bigint,listing_id:bigint>\n" in popular
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(listing_id)]" in plan

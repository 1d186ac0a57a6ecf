"""Weighted attribute similarity between listings and exact top-k neighbours.

The score of listings x != y is Gower's coefficient with fixed weights::

    0.20 * superhost + 0.25 * area + 0.10 * capacity + 0.35 * price + 0.10 * rating

A categorical part is 1 when both values are present and equal, else 0.  A
numeric part is ``1 - |x - y| / range`` with the range taken over the whole
catalogue (1.0 when the range is zero); a missing numeric value makes the
part, and so the whole score, NULL.  Neighbours rank by the score rounded to
nine places (NULL last), then by the neighbour's id.

Scoring all N * (N - 1) pairs does not scale, so ``top_k_similar`` finds the
exact same rows with less work:

* **Clones.** Listings with identical attributes score identically against
  everybody, so only the k + 1 smallest ids of each identical group can ever
  be someone's neighbour, and its members share ranked lists (minus themselves).
  The search knows the members, so lists are expanded where they are found and
  never move between machines.
* **Search.** ``neighbour_search`` compares each group with the listings near it
  only.
* **Scores last.** Ranked lists carry their listings' attributes, so the parts of
  the score are worked out while the lists are written, without a further join.

Listings with a missing numeric value score NULL against everybody; their
neighbours are simply the k smallest other ids, and they follow every
scored neighbour in other listings' lists.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgerank.functions.sequencing import reliable_checkpoint
from lodgerank.operators.neighbour_search import nearest

# Attribute weights of the similarity score (they sum to 1).
CATEGORICAL_WEIGHTS = [("host_is_superhost", 0.20), ("neighbourhood_group", 0.25)]
NUMERIC_WEIGHTS = [("accommodates", 0.10), ("price", 0.35), ("review_scores_rating", 0.10)]
# Output names of the per-attribute parts, in the same order.
COMPONENT_NAMES = {
    "host_is_superhost": "superhost_sim",
    "neighbourhood_group": "neighbourhood_sim",
    "accommodates": "accommodates_sim",
    "price": "price_sim",
    "review_scores_rating": "rating_sim",
}
DIFF_NAMES = {
    "accommodates": "accommodates_diff",
    "price": "price_diff",
    "review_scores_rating": "rating_diff",
}
SCORE_DECIMALS = 9

# Grid levels: cell edge of level l is BASE_CELL * 2**l, in score units.
_BASE_CELL = 2.0**-24
_LEVELS = 26
_SLACK = 1e-8


@dataclass(frozen=True)
class SimilaritySpec:
    """Which columns are compared, with what weights and output names."""

    id_col: str = "listing_id"
    categorical: Sequence[tuple[str, float]] = field(default_factory=lambda: list(CATEGORICAL_WEIGHTS))
    numeric: Sequence[tuple[str, float]] = field(default_factory=lambda: list(NUMERIC_WEIGHTS))
    names: dict = field(default_factory=lambda: dict(COMPONENT_NAMES))

    @property
    def attributes(self) -> list[str]:
        return [c for c, _ in self.categorical] + [c for c, _ in self.numeric]


DEFAULT_SPEC = SimilaritySpec()


def numeric_ranges(items: DataFrame, spec: SimilaritySpec = DEFAULT_SPEC) -> dict[str, tuple]:
    """(min, max) of each numeric attribute over non-null values, on the driver.

    One aggregate over the catalogue; the result is a handful of scalars.
    """
    row = items.agg(
        *[F.min(F.col(c).cast("double")).alias(f"mn_{c}") for c, _ in spec.numeric],
        *[F.max(F.col(c).cast("double")).alias(f"mx_{c}") for c, _ in spec.numeric],
    ).first()
    return {c: (row[f"mn_{c}"], row[f"mx_{c}"]) for c, _ in spec.numeric}


def _component_columns(
    spec: SimilaritySpec, ranges: dict, x: str, y: str, same: Column | None = None
) -> list[Column]:
    """Per-attribute parts named by ``spec.names`` plus ``listing_sim``.  Bit i of
    ``same``, where given, tells whether categorical attribute i is equal."""
    parts = []
    weighted = []
    for i, (c, w) in enumerate(spec.categorical):
        if same is None:
            a, b = F.col(f"{x}{c}"), F.col(f"{y}{c}")
            equal = a.isNotNull() & b.isNotNull() & (a == b)
        else:
            equal = same.bitwiseAND(F.lit(1 << i)) != 0
        part = F.when(equal, F.lit(1)).otherwise(F.lit(0))
        parts.append(part.alias(spec.names[c]))
        weighted.append(F.lit(w) * part)
    for c, w in spec.numeric:
        lo, hi = ranges[c]
        diff = F.abs(F.col(f"{x}{c}").cast("double") - F.col(f"{y}{c}").cast("double"))
        if lo is None:
            part = F.lit(None).cast("double")
        elif hi - lo == 0:
            part = F.when(diff.isNotNull(), F.lit(1.0))
        else:
            part = F.lit(1.0) - diff / F.lit(float(hi - lo))
        parts.append(part.alias(spec.names[c]))
        weighted.append(F.lit(w) * part)
    total = weighted[0]
    for t in weighted[1:]:
        total = total + t
    return [total.alias("listing_sim")] + parts


def score_pairs(
    pairs: DataFrame,
    items: DataFrame,
    ranges: dict,
    spec: SimilaritySpec = DEFAULT_SPEC,
    with_diffs: bool = False,
) -> DataFrame:
    """Score (listing_id_x, listing_id_y, ...) pairs against the catalogue.

    Keeps every column of ``pairs`` and adds listing_sim and the parts.
    """
    idc = spec.id_col
    attrs = spec.attributes
    xs = items.select(F.col(idc).alias("listing_id_x"), *[F.col(c).alias(f"x_{c}") for c in attrs])
    ys = items.select(F.col(idc).alias("listing_id_y"), *[F.col(c).alias(f"y_{c}") for c in attrs])
    joined = pairs.join(xs, "listing_id_x").join(ys, "listing_id_y")
    cols = [F.col(c) for c in pairs.columns] + _component_columns(spec, ranges, "x_", "y_")
    if with_diffs:
        for c, _ in spec.numeric:
            d = F.abs(F.col(f"x_{c}") - F.col(f"y_{c}"))
            cols.append(d.alias(DIFF_NAMES.get(c, f"{c}_diff")))
    return joined.select(*cols)


def _scaled(spec: SimilaritySpec, ranges: dict) -> list[Column]:
    """Each numeric attribute as weight * (value - min) / range (0 if no range)."""
    out = []
    for c, w in spec.numeric:
        lo, hi = ranges[c]
        if lo is None or hi - lo == 0:
            out.append(F.lit(0.0).alias(f"u_{c}"))
        else:
            out.append((F.lit(w) * (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)).alias(f"u_{c}"))
    return out


def _cells(spec: SimilaritySpec, level: Column) -> list[Column]:
    size = F.lit(_BASE_CELL) * F.pow(F.lit(2.0), level.cast("double"))
    return [F.floor(F.col(f"u_{c}") / size).cast("long").alias(f"cell_{c}") for c, _ in spec.numeric]


def top_k_similar(
    items: DataFrame,
    k: int = 100,
    spec: SimilaritySpec = DEFAULT_SPEC,
    ranges: dict | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Each listing's k most similar other listings, exactly as a full ranking.

    Returns listing_id_x, listing_id_y, listing_sim, the per-attribute parts
    and similarity_rank 1..min(k, N - 1).  ``only`` (listing_id) limits the
    result to the lists of these listings; all others still compete in them.
    """
    idc = spec.id_col
    cats = [c for c, _ in spec.categorical]
    nums = [c for c, _ in spec.numeric]
    attrs = cats + nums
    base = items.select(F.col(idc).alias("id"), *attrs)
    if ranges is None:
        ranges = numeric_ranges(base, spec)

    complete = F.lit(True)
    for c in nums:
        complete = complete & F.col(c).isNotNull()
    scored_items = base.where(complete)
    unscored_items = base.where(~complete)

    def asked(ids: DataFrame) -> DataFrame:
        return ids if only is None else ids.join(only.select(F.col(idc).alias("id")), "id", "left_semi")

    # --- only the first k + 1 of identical listings compete ------------------
    w_first = Window.partitionBy(*attrs).orderBy("id")
    first = scored_items.withColumn("_r", F.row_number().over(w_first)).where(F.col("_r") <= k + 1)
    large = first.groupBy(*[F.col(c).alias(f"of_{c}") for c in attrs]).agg(F.max("id").alias("last"), F.count("id").alias("n"))
    same_group = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in attrs]
    points = scored_items.join(large.where(F.col("n") == k + 1), same_group, "left").select(
        "id", *attrs, (F.col("last").isNull() | (F.col("id") <= F.col("last"))).alias("competes")
    )
    if only is None:
        points = points.withColumn("asked", F.lit(True))
    else:
        wanted = only.select(F.col(idc).alias("id"), F.lit(True).alias("asked")).distinct()
        points = points.join(wanted, "id", "left").withColumn("asked", F.col("asked").isNotNull())
    points = reliable_checkpoint(points.where("competes or asked"))
    lists = nearest(points, list(spec.categorical), list(spec.numeric), ranges, k + 1, SCORE_DECIMALS)

    # --- expand lists to the listings that share them, dropping self ---------
    # A listing that is on its own list moves those behind it up by one.
    own = F.array_position("yid", F.col("id"))
    ranked = lists.select("*", F.explode("ids").alias("id")).select(
        F.col("id").alias("listing_id_x"),
        *[F.col(f"x_{c}") for c in nums],
        own.alias("own"),
        F.posexplode(F.arrays_zip("yid", "same", *nums)).alias("place", "y"),
    )
    rank = F.col("place") + F.when((F.col("own") > 0) & (F.col("own") <= F.col("place")), 0).otherwise(1)
    scored_lists = ranked.where((F.col("place") + 1 != F.col("own")) & (rank <= k)).select(
        "listing_id_x",
        F.col("y.yid").alias("listing_id_y"),
        rank.alias("similarity_rank"),
        F.col("y.same").alias("same"),
        *[f"x_{c}" for c in nums],
        *[F.col(f"y.{c}").alias(f"y_{c}") for c in nums],
    )

    def finished(pairs: DataFrame, same: Column | None = None) -> DataFrame:
        return pairs.select(
            F.col("listing_id_x").cast("long"),
            F.col("listing_id_y").cast("long"),
            *_component_columns(spec, ranges, "x_", "y_", same),
            F.col("similarity_rank").cast("int"),
        )

    # --- NULL scores: fill with the smallest ids, after every scored one ----
    # At most k + 1 ids are ever needed, so the fill list has a fixed bound.
    def filled(lists_of: DataFrame, smallest_of: DataFrame, before: int) -> DataFrame:
        xs = lists_of.select(F.col("id").alias("listing_id_x"), *[F.col(c).alias(f"x_{c}") for c in attrs])
        ys = smallest_of.orderBy("id").limit(k + 1)
        ys = ys.withColumn("place", F.row_number().over(Window.orderBy("id")))
        ys = ys.select(F.col("id").alias("listing_id_y"), "place", *[F.col(c).alias(f"y_{c}") for c in attrs])
        # A listing among the smallest has those behind it moved up by one.
        smallest = ys.select(F.col("listing_id_y").alias("listing_id_x"), F.col("place").alias("own"))
        pairs = xs.join(F.broadcast(smallest), "listing_id_x", "left").join(F.broadcast(ys), F.lit(True))
        passed = F.when(F.col("own") < F.col("place"), 1).otherwise(0)
        pairs = pairs.withColumn("similarity_rank", F.lit(before) + F.col("place") - passed)
        return finished(pairs.where((F.col("listing_id_x") != F.col("listing_id_y")) & (F.col("similarity_rank") <= k)))

    out = finished(scored_lists, F.col("same")).unionByName(filled(asked(unscored_items), base, 0))
    n_scored = scored_items.count()
    if n_scored - 1 < k:
        # A tiny catalogue: each scored listing has all n_scored - 1 others
        # ranked, then the unscored ones follow in id order.
        out = out.unionByName(filled(asked(scored_items), unscored_items, n_scored - 1))
    return out


def _patterns(spec: SimilaritySpec) -> list[tuple[int, float]]:
    """(bitmask, penalty) of every categorical match pattern, least penalty
    first; bit i set means categorical attribute i is present and equal."""
    out = []
    for m in range(2 ** len(spec.categorical)):
        penalty = sum(w for i, (_, w) in enumerate(spec.categorical) if not (m >> i) & 1)
        out.append((m, float(penalty)))
    return sorted(out, key=lambda t: (t[1], -t[0]))


def lists_in_reach(
    lists: DataFrame, newcomers: DataFrame, ranges: dict, spec: SimilaritySpec = DEFAULT_SPEC
) -> DataFrame:
    """(listing_id_x, listing_id_y) for every list that a newcomer may enter.

    ``lists`` has each listing's id, attributes and ``last_sim``, the score of its
    last neighbour; one minus that is the distance within which a newcomer must
    lie.  Per match pattern, a list takes one grid cell, at a level whose cells
    are no smaller than what the pattern leaves of the distance.  A newcomer looks
    into its own cell and those around it, at the levels in use.  So the work
    grows with the lists and with the newcomers, not with their product.
    """
    idc, cats, nums = spec.id_col, [c for c, _ in spec.categorical], [c for c, _ in spec.numeric]
    patterns = F.explode(F.array(*[F.struct(F.lit(m).alias("mode"), F.lit(p).alias("penalty")) for m, p in _patterns(spec)]))
    in_pattern = {c: F.col("mode").bitwiseAND(F.lit(1 << i)) != 0 for i, c in enumerate(cats)}
    known = F.lit(True)
    for c in cats:
        known = known & (~in_pattern[c] | F.col(c).isNotNull())
    mkey = F.xxhash64("mode", *[F.when(in_pattern[c], F.col(c)) for c in cats]).alias("mkey")
    cells = [f"cell_{c}" for c in nums]

    slack = F.lit(1.0) - F.round("last_sim", SCORE_DECIMALS) + F.lit(_SLACK) - F.col("p.penalty")
    level = F.least(F.lit(_LEVELS - 1), F.greatest(F.lit(0), F.ceil(F.log2(F.col("slack") / F.lit(_BASE_CELL))))).cast("int")
    x = lists.select(idc, *cats, *_scaled(spec, ranges), "last_sim", patterns.alias("p"))
    x = x.select("*", F.col("p.mode").alias("mode"), slack.alias("slack")).where((F.col("slack") >= 0) & known)
    x = x.withColumn("level", level).select(
        F.col(idc).alias("listing_id_x"), *[F.col(c).alias(f"x_{c}") for c in cats], "mode", "level", mkey, *_cells(spec, F.col("level"))
    )
    used = [F.struct(F.lit(m).alias("mode"), F.lit(lv).alias("level")) for m, lv in x.select("mode", "level").distinct().collect()]
    if not used:
        return x.select("listing_id_x", F.col("listing_id_x").alias("listing_id_y"))
    y = newcomers.select(idc, *cats, *_scaled(spec, ranges), F.explode(F.array(*used)).alias("u"))
    y = y.select("*", "u.mode", "u.level").where(known).select("*", mkey, *_cells(spec, F.col("level")))
    for c in cells:
        y = y.withColumn(c, F.explode(F.array(*[F.col(c) + d for d in (-1, 0, 1)])))
    y = y.select(F.col(idc).alias("listing_id_y"), *[F.col(c).alias(f"y_{c}") for c in cats], "mode", "level", "mkey", *cells)
    actual = sum(F.when(F.col(f"x_{c}") == F.col(f"y_{c}"), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cats))
    met = x.join(y, ["mode", "level", "mkey", *cells]).where((actual == F.col("mode")) & (F.col("listing_id_x") != F.col("listing_id_y")))
    return met.select("listing_id_x", "listing_id_y")

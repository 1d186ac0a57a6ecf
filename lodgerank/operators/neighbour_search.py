"""Exact nearest listings, found tile by tile.

One minus the similarity score is an L1 distance: a penalty for each category
that differs plus the weighted, scaled numeric differences.  So near listings lie
in few places, and the search compares only those:

* **Tiles.** Spark sorts the listings by category and position and cuts them into
  tiles of a few hundred neighbours.  A tile is one row with its bounds and its
  listings packed as arrays.
* **Reach.** Within a tile, each listing's (limit)-th best score bounds how far away a
  listing of its final list can be.  Where a tile is too small or too sparse for a
  good bound, the listings counted in other tiles give one.
* **Search.** A join of the bounds finds the tiles within reach of each tile; their
  listings are sent there, the nearest tile first, and compared as matrices.

What is shuffled is each tile once for every tile near it, not one row for each pair
of listings.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgerank.functions.sequencing import reliable_checkpoint

#: Most listings of a tile; of a tile of rare categories, whose bounds should be narrow.
_TILE, _RARE_TILE = 512, 16
#: Listings that one task cuts into tiles, and tiles that one task searches, about.
_CUT_ROWS, _SEARCH_ROWS = 16_384, 4_096
#: Distances are compared with this much to spare, for rounding.
_SLACK = 1e-8
#: Steps of distance by which listings of other tiles are counted.
_STEP = 2.0**-12


def _scores(x: np.ndarray, y: np.ndarray, same: float, numeric: list[tuple[float, float]]) -> np.ndarray:
    """Scores of all x against all y (one row per attribute); ``same`` is the part of
    the categories.  The order of the sum is that of the SQL expression."""
    total = np.full((x.shape[1], y.shape[1]), same)
    for (weight, span), a, b in zip(numeric, x, y):
        apart = np.abs(a[:, None] - b[None, :])
        total += weight * (1.0 - apart / span if span else np.ones_like(apart))
    return total


def _rounded(scores: np.ndarray, decimals: int) -> np.ndarray:
    """Scores as whole units of the last decimal, rounded half up like SQL's round."""
    scaled = scores * 10.0**decimals
    units = np.floor(scaled + 0.5)
    for i in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-5):
        units[i] = int(Decimal(repr(float(scores[i]))).scaleb(decimals).quantize(Decimal(1), ROUND_HALF_UP))
    return units


def _halved(points: np.ndarray, rows: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """``rows`` in parts of at most ``most``, halved along their widest side."""
    if len(rows) <= most:
        yield rows
        return
    near = points[:, rows]
    order = np.argsort(near[np.ptp(near, axis=1).argmax()], kind="stable")
    for half in np.array_split(order, 2):
        yield from _halved(points, rows[half], most)


class _Lists:
    """The best ``limit`` listings met so far for each asked listing of a tile."""

    def __init__(self, x: np.ndarray, limit: int, numeric: list, decimals: int):
        self.x, self.limit, self.numeric, self.decimals = x, limit, numeric, decimals
        # A score below this cannot enter the list.
        self.least = np.full(x.shape[1], -np.inf)
        self.kept, self.waiting = [], 0

    def add(self, ids: np.ndarray, y: np.ndarray, same: float, pattern: int) -> None:
        best = np.full(self.x.shape[1], same)
        for (weight, span), a, b in zip(self.numeric, self.x, y):
            away = np.maximum(0.0, np.maximum(b.min() - a, a - b.max()))
            best += weight * (1.0 - (away / span if span else 0.0))
        rows = np.flatnonzero(best >= self.least - _SLACK)
        if not len(rows):
            return
        scores = _scores(self.x[:, rows], y, same, self.numeric)
        if len(ids) >= self.limit and np.isinf(self.least[rows]).any():
            last = np.partition(scores, len(ids) - self.limit, axis=1)[:, len(ids) - self.limit]
            self.least[rows] = np.maximum(self.least[rows], last - _SLACK)
        r, c = np.nonzero(scores >= self.least[rows, None])
        if len(r):
            units = _rounded(scores[r, c], self.decimals)
            self.kept.append((rows[r], units, ids[c], np.full(len(r), pattern, np.int32), *y[:, c]))
            self.waiting += len(r)
            if self.waiting > self.limit * len(self.least):
                self.shrink()

    def shrink(self) -> None:
        found = [np.concatenate(part) for part in zip(*self.kept)]
        order = np.lexsort((found[2], -found[1], found[0]))
        row = found[0][order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        order = order[place < self.limit]
        found = [part[order] for part in found]
        full = place[place < self.limit] == self.limit - 1
        self.least[found[0][full]] = found[1][full] / 10.0**self.decimals - _SLACK
        self.kept, self.waiting = [tuple(found)], 0


def nearest(
    points: DataFrame,
    categorical: list[tuple[str, float]],
    numeric: list[tuple[str, float]],
    ranges: dict[str, tuple],
    limit: int,
    decimals: int,
) -> DataFrame:
    """The ``limit`` best of the ``points`` that compete, for each that is ``asked``, by
    score rounded to ``decimals``, then by id.  A point may be on its own list.

    ``points`` has a unique id, the attributes (numeric ones without nulls), ``asked``
    and ``competes``; one that does not compete has ``limit`` competitors with its very
    attributes.  Returns one row for each list: ids, the points that share it, their
    numeric attributes (``x_`` and the name), and as arrays in order of rank: yid,
    ``same`` (bit i is set where categorical attribute i is equal) and each numeric
    attribute.
    """
    cats, nums = [c for c, _ in categorical], [c for c, _ in numeric]
    scales = [(w, float(ranges[c][1] - ranges[c][0]) if ranges[c][0] is not None else 0.0) for c, w in numeric]
    n_points = points.count()
    schema = points.select(*cats).schema
    tiles = reliable_checkpoint(
        _sorted_by_place(points, cats, nums, scales, ranges, n_points).mapInArrow(
            _cutter(cats, nums, scales, categorical, limit),
            ", ".join(
                ["tile long", *[f"{f.name} {f.dataType.simpleString()}" for f in schema], "n int", "reach double"]
                + ["lo array<double>", "hi array<double>", "ids binary", "asked binary", "numbers binary"]
            ),
        )
    )

    bounds = tiles.select("tile", *cats, "n", "reach", "lo", "hi")
    near = _tiles_in_reach(bounds, categorical, len(nums), limit)
    payload = tiles.select("tile", "ids", "asked", "numbers")
    sent = near.join(payload, "tile").repartition(max(1, n_points // _SEARCH_ROWS), "for_tile")
    lists = sent.sortWithinPartitions("for_tile", "gap", "tile").select("for_tile", "same", "ids", "asked", "numbers")
    arrays = ", ".join(f"{c} array<double>" for c in nums)
    return lists.mapInArrow(
        _searcher(nums, scales, categorical, limit, decimals),
        ", ".join(["ids array<long>", *[f"x_{c} double" for c in nums], "yid array<long>", "same array<int>", arrays]),
    )


def _sorted_by_place(points: DataFrame, cats: list, nums: list, scales: list, ranges: dict, n_points: int) -> DataFrame:
    """Points in partitions of similar ones: by category, then along a Z-order curve."""
    bits = min(20, 62 // max(1, len(nums)))
    place = F.lit(0).cast("long")
    for i, (c, (weight, span)) in enumerate(zip(nums, scales)):
        if span:
            unit = F.floor(F.lit(weight * 2.0**bits / span) * (F.col(c).cast("double") - F.lit(float(ranges[c][0]))))
            unit = F.greatest(F.lit(0), F.least(F.lit(2**bits - 1), unit)).cast("long")
            for b in range(bits):
                bit = F.shiftright(unit, b).bitwiseAND(F.lit(1).cast("long"))
                place = place.bitwiseOR(F.shiftleft(bit, b * len(nums) + i))
    parts = max(1, n_points // _CUT_ROWS)
    placed = points.select("id", "asked", "competes", *cats, *[F.col(c).cast("double") for c in nums], place.alias("_place"))
    return placed.repartitionByRange(parts, *cats, "_place", "id").drop("_place")


def _cutter(cats: list, nums: list, scales: list, categorical: list, limit: int):
    """Cuts the points of a partition into tiles, each of one category.  Points that do
    not compete have tiles of their own, with an ``n`` of 0."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(len(b) for b in batches):
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        ids, asked = rows["id"].to_numpy(), rows["asked"].to_numpy()
        numbers = np.stack([rows[c].to_numpy() for c in nums])
        scaled = np.stack([w * v / span if span else 0.0 * v for (w, span), v in zip(scales, numbers)])
        codes = [rows[c].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() for c in cats]
        competes = rows["competes"].to_numpy()
        kind = np.unique(np.stack([*codes, competes]), axis=1, return_inverse=True)[1].ravel()
        first = TaskContext.get().partitionId() << 32
        order = np.argsort(kind, kind="stable")
        out = []
        for group in np.split(order, np.flatnonzero(np.diff(kind[order])) + 1):
            values = [rows[c][int(group[0])].as_py() for c in cats]
            same = 0.0
            for (_, weight), value in zip(categorical, values):
                same += weight * (value is not None)
            for part in _halved(scaled, group, _TILE if len(group) >= limit else _RARE_TILE):
                reach, own = None, part[asked[part]]
                if not competes[part[0]]:
                    reach = 1.0 - same - sum(weight for weight, _ in scales)
                elif len(own) and len(part) >= limit:
                    scores = _scores(numbers[:, own], numbers[:, part], same, scales)
                    reach = 1.0 - float(np.partition(scores, len(part) - limit, axis=1)[:, len(part) - limit].min())
                elif len(own):
                    reach = float("inf")
                lo, hi = scaled[:, part].min(axis=1), scaled[:, part].max(axis=1)
                packed = [ids[part].tobytes(), asked[part].tobytes(), numbers[:, part].tobytes()]
                n = len(part) if competes[part[0]] else 0
                out.append([first + len(out), *values, n, reach, lo.tolist(), hi.tolist(), *packed])
        fields = [("tile", pa.int64()), *[(c, rows[c].type) for c in cats], ("n", pa.int32()), ("reach", pa.float64())]
        fields += [("lo", pa.list_(pa.float64())), ("hi", pa.list_(pa.float64()))]
        fields += [(c, pa.binary()) for c in ("ids", "asked", "numbers")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, t) for column, (_, t) in zip(zip(*out), fields)], names=[name for name, _ in fields]
        )

    return cut


def _tiles_in_reach(bounds: DataFrame, categorical: list, n_numeric: int, limit: int) -> DataFrame:
    """(for_tile, tile, gap, same) for every tile that may hold a listing of a list
    asked for in ``for_tile``; the tile itself comes first, with a negative gap, and
    without ``same`` if its points do not compete."""
    here = bounds.where("reach is not null").select(*[F.col(c).alias(f"x_{c}") for c in bounds.columns])
    penalty, same = F.lit(0.0), F.lit(0)
    for i, (c, weight) in enumerate(categorical):
        equal = F.coalesce(F.col(f"x_{c}") == F.col(c), F.lit(False))
        penalty = penalty + F.when(equal, 0.0).otherwise(weight)
        same = same + F.when(equal, 1 << i).otherwise(0)
    least = most = penalty
    for i in range(n_numeric):
        lo, hi, x_lo, x_hi = (F.col(c)[i] for c in ("lo", "hi", "x_lo", "x_hi"))
        least = least + F.greatest(F.lit(0.0), lo - x_hi, x_lo - hi)
        most = most + F.greatest(hi - x_lo, x_hi - lo)

    # Tiles whose lists take in other categories: the distance within which the
    # tiles around them hold enough listings.
    smallest = min([w for _, w in categorical], default=0.0)
    sparse = here.where(F.col("x_reach") >= smallest)
    steps = sparse.join(F.broadcast(bounds), F.lit(True)).select("x_tile", F.ceil(most / _STEP).alias("step"), "n")
    steps = steps.groupBy("x_tile", "step").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("x_tile").orderBy("step"))
    counted = steps.withColumn("upto", upto).where(F.col("upto") >= limit).groupBy("x_tile")
    counted = counted.agg((F.min("step") * _STEP).alias("counted"))
    reach = F.least("x_reach", "counted") + F.lit(_SLACK)  # least() passes over a missing count
    here = here.join(counted, "x_tile", "left").withColumn("x_reach", reach)

    own = F.col("x_tile") == F.col("tile")
    near = own | ((F.col("n") > 0) & (least <= F.col("x_reach")))
    return here.join(F.broadcast(bounds), near).select(
        F.col("x_tile").alias("for_tile"),
        "tile",
        F.when(own, -1.0).otherwise(least).alias("gap"),
        F.when(F.col("n") > 0, same).alias("same"),
    )


def _searcher(nums: list, scales: list, categorical: list, limit: int, decimals: int):
    """Compares the asked listings of each tile with the tiles sent to it."""

    def lists_of(groups: list[np.ndarray], lists: _Lists) -> pa.RecordBatch:
        lists.shrink()
        row, _, yid, same, *numbers = lists.kept[0]
        starts = pa.array(np.searchsorted(row, np.arange(len(groups) + 1)), pa.int32())
        columns = [pa.ListArray.from_arrays(starts, pa.array(values)) for values in (yid, same, *numbers)]
        columns = [pa.array(groups, pa.list_(pa.int64())), *[pa.array(x) for x in lists.x], *columns]
        return pa.RecordBatch.from_arrays(columns, names=["ids", *[f"x_{c}" for c in nums], "yid", "same", *nums])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, groups, lists = None, None, None
        for batch in batches:
            for i in range(len(batch)):
                for_tile, pattern, ids, asked, numbers = (batch.column(c)[i].as_py() for c in range(5))
                ids = np.frombuffer(ids, np.int64)
                numbers = np.frombuffer(numbers, np.float64).reshape(len(nums), -1)
                if for_tile != tile:
                    if lists:
                        yield lists_of(groups, lists)
                    own = np.frombuffer(asked, bool)
                    x, group = np.unique(numbers[:, own], axis=1, return_inverse=True)
                    order = np.argsort(group.ravel(), kind="stable")
                    groups = np.split(ids[own][order], np.cumsum(np.bincount(group.ravel()))[:-1])
                    tile, lists = for_tile, _Lists(x, limit, scales, decimals)
                if pattern is None:
                    continue
                same = 0.0
                for bit, (_, weight) in enumerate(categorical):
                    same += weight * (pattern >> bit & 1)
                lists.add(ids, numbers, same, pattern)
        if lists:
            yield lists_of(groups, lists)

    return search

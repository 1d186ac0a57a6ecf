"""Bin specifications turned into one ``CASE WHEN`` expression.

Each bin is (low, high, label, closed); ``closed`` says which ends belong to it.
Anything that falls through every bin gets ``otherwise``; a NULL input gets
``null_label``.  The expression stays JVM-side and inside code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Bin = tuple[float | None, float | None, str, str]


def bin_column(
    value: Column,
    bins: Sequence[Bin],
    *,
    otherwise: str,
    null_label: str = "null",
) -> Column:
    """Label ``value`` by the first bin (low, high, label, closed) that holds it.

    ``closed`` is ``"both"`` (low <= v <= high), ``"right"`` (low < v <= high)
    or ``"left"`` (low <= v < high).  A ``None`` bound is open.
    """
    v = value.cast("double")
    expr = F.when(v.isNull(), F.lit(null_label))
    for low, high, label, closed in bins:
        conds = []
        if low is not None:
            lo = F.lit(float(low))
            conds.append(v >= lo if closed in ("both", "left") else v > lo)
        if high is not None:
            hi = F.lit(float(high))
            conds.append(v <= hi if closed in ("both", "right") else v < hi)
        cond = conds[0]
        for c in conds[1:]:
            cond = cond & c
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def fraction_bands(
    value: Column,
    maximum: Column,
    cuts: Sequence[tuple[float, str]],
    top_label: str,
    *,
    null_label: str = "null",
    negative_label: str = "out_of_range",
) -> Column:
    """Left-closed bands at fractions of a column maximum.

    ``cuts`` is [(fraction, label), ...] ascending: the value gets the label
    of the first cut with ``value < fraction * maximum``, else ``top_label``.
    """
    v = value.cast("double")
    expr = F.when(v.isNull(), F.lit(null_label)).when(v < 0, F.lit(negative_label))
    for frac, label in cuts:
        expr = expr.when(v < F.lit(float(frac)) * maximum, F.lit(label))
    return expr.otherwise(F.lit(top_label))

"""Repeatable per-row randomness.

``rand(seed)`` depends on how rows are spread over partitions, so a retried
task or a different partition count draws different numbers.  These helpers
derive every draw from a seed, a per-operator salt and the row's own key
columns, so the same key always gets the same draw on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def keyed_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) determined by (seed, salt, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def keyed_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """A 64-bit hash of (seed, salt, keys), for shuffling rows repeatably."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)

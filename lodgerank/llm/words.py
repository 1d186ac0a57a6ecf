"""Words of Arrow text columns as dictionary codes.

A word is a run of characters outside ``[\\x20\\x09-\\x0D]``.  Working on the
distinct words of a batch instead of every occurrence keeps Python tasks
vectorised: texts become integer arrays, and only each new word is looked at.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer single text forms its own slice.
SLICE_BYTES = 4 << 20


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def returns_memory(task: Task) -> Task:
    """A function for ``mapInArrow`` that hands its freed memory back to the system
    at the end; Spark keeps idle Python workers, and they would hold on to it."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # the GNU C library has it
            trim(0)

    return run


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` are the words of text ``i``."""

    codes: np.ndarray
    starts: np.ndarray
    values: pa.StringArray


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batch in slices of about ``SLICE_BYTES``, each with its texts; a null
    text becomes an empty one."""
    text = pc.fill_null(batch.column(column).cast(pa.string()), "")
    ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(text):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(at, to - at), text.slice(at, to - at)
        at = to


def split_words(text: pa.Array, lower: bool = False) -> Words:
    """The words of each text; ``lower`` turns A-Z into a-z first."""
    if lower:
        text = pc.ascii_lower(text)
    lists = pc.ascii_split_whitespace(text)
    starts = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.values.slice(starts[0], starts[-1] - starts[0])
    starts = starts - starts[0]
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    if not filled.all():  # white space at either end of a text leaves empty strings
        starts = np.concatenate([[0], np.cumsum(filled)])[starts]
        flat = flat.filter(pa.array(filled))
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), starts, coded.dictionary)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    out = np.repeat((starts - (ends - lengths)).astype(np.int32), lengths)  # arrays in a task stay below 2**31
    out += np.arange(total, dtype=np.int32)
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(values: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64, len(values))

"""Texts as bags of hashed words and character n-grams, and the labelled
samples that small text models are fitted on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.llm.words import Words, mixed, ranges, returns_memory, split_words, word_hashes

GRAM_BYTES = (3, 4, 5)
LEAST_TEXTS = 8
WORDS_AT_ONCE = 20_000


def subwords(values: pa.StringArray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each distinct word, and where each word's begin: one for
    the word itself and one for every run of 3 to 5 bytes of ``<word>``, so a
    misspelling keeps most buckets of the word it stands for."""
    if len(values) > WORDS_AT_ONCE:  # keeps what is made on the way small
        parts = [subwords(values.slice(at, WORDS_AT_ONCE), buckets) for at in range(0, len(values), WORDS_AT_ONCE)]
        sizes = np.concatenate([np.diff(starts) for _, starts in parts])
        return np.concatenate([found for found, _ in parts]), np.append(0, np.cumsum(sizes))
    padded = pc.binary_join_element_wise("<", values, ">", "")
    size = pc.binary_length(padded).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(padded.to_pylist()).encode(), np.uint8).astype(np.uint64)
    left = np.repeat(np.cumsum(size), size) - np.arange(len(data))
    word = np.repeat(np.arange(len(size)), size)
    owners, hashes = [np.arange(len(size))], [word_hashes(values)]
    rolled = np.zeros(len(data), np.uint64)
    for k in range(max(GRAM_BYTES)):
        rolled = rolled * np.uint64(0x100000001B3) + np.append(data[k:], np.zeros(min(k, len(data)), np.uint64)) + np.uint64(k)
        if k + 1 in GRAM_BYTES:
            whole = left > k
            owners.append(word[whole])
            hashes.append(mixed(rolled[whole]))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    found = (np.concatenate(hashes) % np.uint64(buckets)).astype(np.int32)[order]
    return found, np.searchsorted(owner[order], np.arange(len(size) + 1))


def mean_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """For each text the mean weight of its subwords that have one, else 0."""
    found, starts = subwords(words.values, len(weights))
    owner = np.repeat(np.arange(len(words.values)), np.diff(starts))
    each = weights[found]
    sums, sizes = (np.bincount(owner, x, len(words.values))[words.codes] for x in (each, each != 0))
    text = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    sums, sizes = (np.bincount(text, x, len(words.starts) - 1) for x in (sums, sizes))
    return sums / np.maximum(sizes, 1)


class Batch(NamedTuple):
    """Some labelled texts: their distinct words' features, and which of those
    words stand where."""

    features: np.ndarray
    word_starts: np.ndarray
    word_sizes: np.ndarray
    words: np.ndarray
    text_starts: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray


class LabelledTexts:
    """A fitting sample in memory, dealt into batches.

    Buckets found in ``LEAST_TEXTS`` texts or more are numbered from 1 as
    features; rarer ones would only be learnt by heart.  Every word also has
    feature 0, which stands for nothing.
    """

    def __init__(self, texts: list[str | None], labels: np.ndarray, buckets: int, lower: bool) -> None:
        self.words = split_words(pc.fill_null(pa.array(texts, pa.string()), ""), lower)
        self.labels = np.asarray(labels, np.float32)
        self.filled = np.flatnonzero(np.diff(self.words.starts))  # texts without words teach nothing
        found, first = subwords(self.words.values, buckets)
        size, spread = np.diff(first), np.zeros(buckets, np.int32)
        for a, b in zip(self.words.starts, self.words.starts[1:]):
            distinct = np.unique(self.words.codes[a:b])
            spread[np.unique(found[ranges(first[distinct], size[distinct])])] += 1
        self.buckets = np.flatnonzero(spread >= LEAST_TEXTS)
        number = np.zeros(buckets, np.int32)
        number[self.buckets] = np.arange(len(self.buckets)) + 1
        features = np.insert(number[found], first[:-1], 0)
        owner = np.repeat(np.arange(len(size), dtype=np.int32), size + 1)
        kept = features > 0
        kept[first[:-1] + np.arange(len(size))] = True
        self.found, self.first = features[kept], np.searchsorted(owner[kept], np.arange(len(size) + 1))

    def weights(self, features: np.ndarray, buckets: int) -> np.ndarray:
        """What was learnt for each feature, by bucket."""
        out = np.zeros(buckets, np.float32)
        out[self.buckets] = features[1:]
        return out

    def energy(self) -> np.ndarray:
        """For each feature the sum of its squared shares of the texts."""
        out = np.zeros(len(self.buckets) + 1)
        for b in self.batches(self.filled, 1, np.random.default_rng(0)):
            times = np.bincount(b.words, minlength=len(b.word_sizes))
            out += (np.bincount(b.features, np.repeat(times, b.word_sizes), len(out)) / b.sizes[0]) ** 2
        return out

    def batches(self, rows: np.ndarray, size: int, rng: np.random.Generator) -> Iterator[Batch]:
        rows = rng.permutation(np.intersect1d(rows, self.filled))
        starts, counts = self.words.starts, np.diff(self.first)
        for at in range(0, len(rows), size):
            some = rows[at : at + size]
            lengths = starts[some + 1] - starts[some]
            distinct, words = np.unique(self.words.codes[ranges(starts[some], lengths)], return_inverse=True)
            each = counts[distinct]
            text_starts = np.cumsum(lengths) - lengths
            yield Batch(
                self.found[ranges(self.first[distinct], each)],
                np.cumsum(each) - each,
                each,
                words,
                text_starts,
                np.maximum(np.add.reduceat(each[words] - 1, text_starts), 1).astype(np.float32),
                self.labels[some],
            )


def fit_on_sample(
    docs: DataFrame, labels: DataFrame, label: str, allowed: Column, most: int,
    fit: Callable[[list, np.ndarray, float], tuple[np.ndarray, list[float]]],
) -> tuple[np.ndarray, list[float]]:
    """The weights and numbers that ``fit(texts, 0/1 labels, share)`` learns.

    It sees at most ``most`` documents, half of each label where there are
    enough, picked by a hash of doc_id, and the share of label 1 among all
    ``allowed`` labels.  Null labels are left out.  Fitting is one task on an
    executor; the driver only passes the weights on.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")).where(F.col("y").isin(0, 1)).where(allowed)
    known = known.dropDuplicates(["doc_id"])
    share = float(known.agg(F.avg("y")).first()[0] or 0)
    order = F.xxhash64(F.lit("sample"), "doc_id")
    picked = [known.where(F.col("y") == y).orderBy(order, "doc_id").limit(most // 2) for y in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")  # ``most`` rows

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted(((r["doc_id"], r["text"] or "", r["y"]) for b in batches for r in b.to_pylist()))
        weights, numbers = fit([t for _, t, _ in found], np.array([y for *_, y in found]), share)
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights.astype("<f4").tobytes()], pa.binary()), pa.array([numbers], pa.list_(pa.float64()))],
            names=["weights", "numbers"],
        )

    model = rows.repartition(1).mapInArrow(run, "weights binary, numbers array<double>").collect()
    if not model:
        weights, numbers = fit([], np.zeros(0), share)
        return weights.astype(np.float32), numbers
    return np.frombuffer(model[0]["weights"], "<f4"), model[0]["numbers"]


def log_odds(p: float) -> float:
    p = min(max(p, 1e-6), 1 - 1e-6)
    return float(np.log(p / (1 - p)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

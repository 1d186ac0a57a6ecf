"""Quality verdicts: plain counts, then a calibrated text classifier.

The classifier is a logistic regression on hashed words and character n-grams,
fitted on labelled rows; its log-odds are calibrated on labelled rows that it
has not seen, and probabilities meet fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.llm.subwords import LabelledTexts, fit_on_sample, log_odds, mean_scores, sigmoid
from lodgerank.llm.words import Words, mixed, split_words, text_slices

BUCKETS = 1 << 21
#: Labelled documents that the model is fitted and calibrated on at most.
MOST_LABELLED = 4000
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_PROBABILITY = 0.5


def fit_logistic(sample: LabelledTexts, rows: np.ndarray, epochs: int = 6, rate: float = 0.5) -> np.ndarray:
    """The log-odds that each bucket adds to a text's mean."""
    n = len(sample.buckets) + 1
    rng, weights, seen = np.random.default_rng(0), np.zeros(n), np.full(n, 1e-12)
    for _ in range(epochs):
        for b in sample.batches(rows, 64, rng):
            word = np.add.reduceat(weights[b.features], b.word_starts)
            error = sigmoid(np.add.reduceat(word[b.words], b.text_starts) / b.sizes) - b.labels
            spans = np.diff(np.append(b.text_starts, len(b.words)))
            per_word = np.bincount(b.words, np.repeat(error / b.sizes, spans), len(b.word_sizes))
            slope = np.bincount(b.features, np.repeat(per_word, b.word_sizes), n)
            seen += slope**2
            weights -= rate * slope / np.sqrt(seen)
            weights[0] = 0
    return sample.weights(weights, BUCKETS)


def calibrate(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn log-odds into probabilities (Platt scaling):
    logistic regression on one input with softened labels, by Newton steps."""
    up, n = labels.sum(), len(labels)
    goal = np.where(labels > 0, (up + 1) / (up + 2), 1 / (n - up + 2))
    x, theta = np.stack([odds, np.ones(n)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ theta)
        theta = theta - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2), x.T @ (p - goal) + 1e-6 * theta)
    return float(theta[0]), float(theta[1])


def repeated_words(words: Words) -> np.ndarray:
    """For each text the words inside windows of ``WINDOW`` words found twice or more."""
    codes, starts = words.codes.astype(np.uint64), words.starts
    counts = np.diff(starts)
    text = np.repeat(np.arange(len(counts)), counts)
    full = np.flatnonzero(np.repeat(starts[1:], counts) - np.arange(len(codes)) >= WINDOW)
    key = mixed(text[full].astype(np.uint64))
    for k in range(WINDOW):
        key = mixed(key + codes[full + k] + np.uint64(0x9E3779B97F4A7C15))
    _, same, times = np.unique(key, return_inverse=True, return_counts=True)
    again = full[times[same] > 1]
    edges = np.bincount(again, minlength=len(codes) + WINDOW) - np.bincount(again + WINDOW, minlength=len(codes) + WINDOW)
    return np.bincount(text, np.cumsum(edges)[: len(codes)] > 0, len(counts)).astype(np.int64)


def repeated_lines(text: pa.Array) -> np.ndarray:
    """For each text the lines with a word that equal an earlier line."""
    lines = pc.split_pattern(text, "\n")
    starts = lines.offsets.to_numpy().astype(np.int64)
    flat = lines.values.slice(starts[0], starts[-1] - starts[0])
    owner = np.repeat(np.arange(len(text)), np.diff(starts))
    filled = pc.match_substring_regex(flat, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)[filled].astype(np.int64)
    distinct = np.unique(owner[filled] * (len(coded.dictionary) + 1) + codes)
    return np.bincount(owner[filled], minlength=len(text)) - np.bincount(
        distinct // (len(coded.dictionary) + 1), minlength=len(text)
    )


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every text of ``docs`` (doc_id, text); ``labels`` (doc_id, quality)
    mark some as good (1) or bad (0).

    One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too few words, or too many in repeated
    passages), probability (of good quality) and kept.  Null texts are empty and
    fail.  Without labels of both kinds the counts alone decide.
    """

    def fit(texts: list[str], y: np.ndarray, share: float) -> tuple[np.ndarray, list[float]]:
        if min(sum(y), len(y) - sum(y)) < 2:
            return np.zeros(BUCKETS), [0.0, 30.0]
        sample, rows = LabelledTexts(texts, y, BUCKETS, lower=False), np.arange(len(y))
        held = mixed(rows.astype(np.uint64)) % np.uint64(4) == 0
        weights = fit_logistic(sample, rows[~held])
        slope, shift = calibrate(mean_scores(sample.words, weights)[held], y[held])
        # The sample has more bad texts than the corpus.
        return weights, [slope, shift + log_odds(share) - log_odds(float(np.mean(y)))]

    weights, (slope, shift) = fit_on_sample(docs, labels, "quality", F.lit(True), MOST_LABELLED, fit)
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in text_slices(batch):
                words = split_words(text)
                n = np.diff(words.starts)
                owner = np.repeat(np.arange(len(n)), n)
                total = lambda of: np.bincount(owner, of.to_numpy(zero_copy_only=False)[words.codes], len(n)).astype(np.int64)
                again = repeated_words(words)
                failed = (n < LEAST_WORDS) | (100 * again > MOST_REPEATED_PERCENT * n)
                p = sigmoid(slope * mean_scores(words, model.value) + shift)
                columns = [
                    n,
                    total(pc.utf8_length(words.values)),
                    total(pc.count_substring_regex(words.values, r"[#*$%&|<>]")),
                    repeated_lines(text),
                    again,
                    failed,
                    p,
                    ~failed & (p >= LEAST_PROBABILITY),
                ]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, columns)], names=names)

    schema = (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, probability double, kept boolean"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(judge, schema)

"""Toxic texts by subword embeddings averaged into a linear softmax.

Words and their character n-grams share hashed vectors, which are learnt
together with the classifier, so a misspelling unseen in the labels still
carries most of what its n-grams mean.  A text's score is linear in the mean
vector; after fitting, each bucket therefore needs a single number, and scoring
whole corpora is one pass over their distinct words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgerank.llm.subwords import LabelledTexts, fit_on_sample, log_odds, mean_scores, sigmoid
from lodgerank.llm.words import returns_memory, split_words, text_slices

BUCKETS = 1 << 21
DIMENSIONS = 4
#: Labelled documents that the model is fitted on at most.
MOST_LABELLED = 4000
THRESHOLD = 0.5


def fit_softmax(texts: list[str | None], labels: np.ndarray, epochs: int = 6, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """The log-odds that each bucket adds to a text's mean, and the bias.

    A vector's step is divided by how much of the texts its subword makes up,
    plus twenty times the mean of that: rare subwords, whose labels are mostly
    chance, move little.
    """
    rng = np.random.default_rng(0)
    sample = LabelledTexts(texts, labels, BUCKETS, lower=True)
    n = len(sample.buckets) + 1
    pace = sample.energy()
    pace += 20 * pace[1:].mean() if n > 1 else 1
    vectors = (rng.uniform(-0.1, 0.1, (n, DIMENSIONS)) / DIMENSIONS).astype(np.float32)
    out = (rng.uniform(0.5, 1, (DIMENSIONS, 1)) * [[-1, 1]]).astype(np.float32)
    bias, seen = np.zeros(2, np.float32), np.full(out.shape, 1e-6, np.float32)
    for _ in range(epochs):
        for b in sample.batches(np.arange(len(texts)), 64, rng):
            word = np.add.reduceat(vectors[b.features], b.word_starts)
            mean = np.add.reduceat(word[b.words], b.text_starts) / b.sizes[:, None]
            odds = mean @ out + bias
            chance = np.exp(odds - odds.max(1, keepdims=True))
            error = chance / chance.sum(1, keepdims=True) - np.stack([1 - b.labels, b.labels], 1)
            back = (error @ out.T) / b.sizes[:, None]
            text = np.repeat(np.arange(len(b.sizes)), np.diff(np.append(b.text_starts, len(b.words))))
            for d in range(DIMENSIONS):
                of_word = np.bincount(b.words, back[text, d], len(b.word_sizes))
                vectors[:, d] -= rate * np.bincount(b.features, np.repeat(of_word, b.word_sizes), n) / pace
            vectors[0] = 0
            slope = mean.T @ error
            seen += slope**2
            out -= 0.1 * slope / np.sqrt(seen)
            bias -= 0.05 * error.mean(0)
    return sample.weights(vectors @ (out[:, 1] - out[:, 0]), BUCKETS), float(bias[1] - bias[0])


def _scorer(docs: DataFrame, labels: DataFrame, allowed: Column | None) -> Callable[[pa.Array], np.ndarray]:
    """A function that executors can call for the scores of texts."""

    def fit(texts: list[str], y: np.ndarray, share: float) -> tuple[np.ndarray, list[float]]:
        prior = log_odds(share)
        if not 0 < sum(y) < len(y):
            return np.zeros(BUCKETS), [prior, prior]
        weights, bias = fit_softmax(texts, y)
        # The sample has more toxic texts than the corpus.
        return weights, [prior, bias + prior - log_odds(float(np.mean(y)))]

    allowed = F.lit(True) if allowed is None else allowed
    weights, (prior, bias) = fit_on_sample(docs, labels, "toxic", allowed, MOST_LABELLED, fit)
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(text: pa.Array) -> np.ndarray:
        words = split_words(text, lower=True)
        return sigmoid(mean_scores(words, model.value) + np.where(np.diff(words.starts) > 0, bias, prior))

    return score


def score_toxicity(
    docs: DataFrame, labels: DataFrame, allowed: Column | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by what ``labels`` (doc_id,
    toxic) call toxic, learning only from labels where ``allowed`` holds.

    One row per document: doc_id, score (0 to 1, higher is likelier toxic),
    predicted (1 from ``threshold`` on).  Only the text counts.  Texts without
    words and null texts get the share of toxic labels as their score; so does
    every text when there are no labels of both kinds.  No rows give no rows.
    """
    score = _scorer(docs, labels, allowed)

    @returns_memory
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in text_slices(batch):
                p = score(text)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                    names=["doc_id", "score", "predicted"],
                )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(add, "doc_id bigint, score double, predicted int")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs``, with all its columns, less the rows that score ``threshold`` or more."""
    score = _scorer(docs, labels, None)

    @returns_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text in text_slices(batch):
                yield rows.filter(pa.array(score(text) < threshold))

    return docs.mapInArrow(keep, docs.schema)

"""A quality classifier: logistic regression on hashed word n-grams, fitted by FTRL-Proximal (McMahan et al. 2013).

Training uses iterative parameter mixing (McDonald et al. 2010). Examples are hash-partitioned into shards, each shard
runs follow-the-regularised-leader updates from the shared state, and Spark averages the deltas. Sharding depends only
on the ids, so the model is reproducible on any cluster. Scoring is a sparse dot product and needs no shuffle.
"""

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from repeatlens.llm.support.batches import (
    lengths_to_offsets,
    group_consecutive_rows,
    slice_by_bytes,
    task_udf,
)
from repeatlens.llm.support.documents import text_or_empty
from repeatlens.llm.support.words import byte_table, split_at_boundaries, raw_bytes
from repeatlens.sources.scratch import materialize

DEFAULT_QUALITY_THRESHOLD = 0.7

_WORD, _SPACE, _SIGN = range(3)
_BYTE_KINDS = byte_table({_SPACE: string.whitespace, _SIGN: string.punctuation})
# Sentinel for a word that repeats the previous word. Real word hashes are 32-bit, so they cannot collide with it.
_REPEAT_MARKER = 1 << 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Added to the squared L2 norm, so that very short texts carry less weight than full pages.
_DAMPING = 25.0
_FEATURE_SLICE_BYTES = 4 << 20
_MAX_PASSES = 50


@dataclass(frozen=True)
class QualitySettings:
    """Classifier hyperparameters. ``max_examples`` caps the training set, which is sampled by a hash of the id.

    ``alpha``, ``beta``, ``l1`` and ``l2`` are FTRL's learning rate, smoothing term and regularisation strengths.
    Training runs ``mixings`` rounds of parameter mixing over shards of about ``shard_examples`` examples. Smaller
    training sets get several passes per round.
    """

    ngram_words: int = 2
    feature_bits: int = 18
    max_examples: int = 50_000
    shard_examples: int = 8_192
    mixings: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001

    def __post_init__(self) -> None:
        if (
            min(self.ngram_words, self.max_examples, self.shard_examples, self.mixings)
            < 1
        ):
            raise ValueError(
                "the numbers of words, examples and mixings must be positive"
            )
        if not 1 <= self.feature_bits <= 24:
            raise ValueError(
                "the model is sent to every task, so feature_bits must be between 1 and 24"
            )


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Logistic model of text quality. The log-odds are ``intercept``, the class prior, plus a dot product."""

    weights: np.ndarray
    intercept: float
    settings: QualitySettings

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is high quality. The text must not be null."""
        return task_udf(lambda: self._probabilities, "double")(text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        dot_products = []
        for chunk in slice_by_bytes(texts, _FEATURE_SLICE_BYTES):
            rows, features, values = hashed_ngrams(chunk, self.settings)
            dot_products.append(
                np.bincount(rows, self.weights[features] * values, minlength=len(chunk))
            )
        return pa.array(_sigmoid(self.intercept + np.concatenate(dot_products)))


def with_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Add or overwrite the columns ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    Each row is scored on its full ``text`` alone, so duplicate rows are kept and other columns may be null. A null or
    empty text has no features, so its score is the positive class prior.
    """
    scored = documents.withColumn("score", model.score(text_or_empty()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows that :func:`with_quality` classifies as high quality, leaving their columns unchanged."""
    return documents.filter(model.score(text_or_empty()) >= threshold)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` (1 for high, 0 for low) from document text, joined on ``doc_id``.

    Labels with a null id or any other value are ignored, as are extra columns. Each id yields one example: its labels
    are averaged, and its last text in byte order is used. With no examples, every text scores 0.75.
    """
    examples = _sample_training_examples(documents, labels, settings.max_examples)
    n_examples, n_positive = examples.agg(
        count("*"), coalesce(F.sum("label"), lit(0.0))
    ).first()
    # Smooth the prior with 3 positive and 1 negative pseudo-counts, so a model that saw no negatives rejects nothing.
    intercept = math.log((n_positive + 3) / (n_examples - n_positive + 1))
    state = np.zeros((2, 1 << settings.feature_bits))
    if n_examples:
        n_shards = math.ceil(n_examples / settings.shard_examples)
        passes = min(_MAX_PASSES, max(1, settings.shard_examples // n_examples))
        sharded = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
        partitioned = (
            sharded.repartitionById(n_shards, "shard")
            .sortWithinPartitions("shard", xxhash64("doc_id"))
            .persist()
        )
        try:
            for _ in range(settings.mixings):
                train = partial(
                    _train_shards,
                    state=state,
                    intercept=intercept,
                    passes=passes,
                    settings=settings,
                )
                deltas = partitioned.mapInArrow(
                    train, "feature long, z double, n double"
                )
                delta_sums = (
                    deltas.groupBy("feature")
                    .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
                    .toArrow()
                )
                state[:, delta_sums["feature"].to_numpy()] += (
                    np.array([delta_sums["z"], delta_sums["n"]]) / n_shards
                )
        finally:
            partitioned.unpersist()
    return QualityModel(ftrl_weights(*state, settings), intercept, settings)


def hashed_ngrams(texts: pa.Array, settings: QualitySettings) -> SparseRows:
    """Return the hashed n-gram counts of each text, scaled to an L2 norm of just under 1.

    A token is a lowercased run of letters and digits, or a run of ASCII punctuation. Any word that repeats the previous
    word maps to one shared sentinel, so repetition is detected even for words not seen in training.
    """
    data, offsets = raw_bytes(texts)
    kinds = _BYTE_KINDS[data]
    segments, offsets = split_at_boundaries(data, offsets, kinds[1:] != kinds[:-1])
    kinds = kinds[raw_bytes(segments)[1][:-1]]
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))[kinds != _SPACE]
    tokens = segments.filter(kinds != _SPACE).dictionary_encode()
    vocabulary = pc.utf8_lower(tokens.dictionary).cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(zlib.crc32, vocabulary), np.uint64, len(vocabulary))[
        tokens.indices.to_numpy()
    ]

    word_indices = np.flatnonzero(kinds[kinds != _SPACE] == _WORD)
    previous = word_indices[:-1]
    current = word_indices[1:]
    hashes[
        current[
            (hashes[current] == hashes[previous]) & (rows[current] == rows[previous])
        ]
    ] = _REPEAT_MARKER

    flat_indices = []
    ngram_hashes = np.ones(len(hashes) + 1, np.uint64)
    for shift in range(settings.ngram_words):
        ngram_hashes = (ngram_hashes[:-1] + hashes[shift:]) * _HASH_MULTIPLIER
        features = (ngram_hashes >> (64 - settings.feature_bits)).astype(np.int64)
        flat_indices.append(
            (rows[shift:] << settings.feature_bits | features)[
                rows[shift:] == rows[: len(ngram_hashes)]
            ]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = flat_indices >> settings.feature_bits
    norms = np.sqrt(_DAMPING + np.bincount(rows, counts.astype(float) ** 2))
    return SparseRows(
        rows, flat_indices & ((1 << settings.feature_bits) - 1), counts / norms[rows]
    )


def ftrl_weights(z: np.ndarray, n: np.ndarray, settings: QualitySettings) -> np.ndarray:
    """Return the weights that minimise the cumulative regularised loss. They are exactly zero where ``|z| <= l1``."""
    soft_thresholded = np.clip(z, -settings.l1, settings.l1) - z
    return soft_thresholded / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    sample = mean_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return materialize(
        labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )


def _train_shards(
    batches: Iterator[pa.RecordBatch],
    state: np.ndarray,
    intercept: float,
    passes: int,
    settings: QualitySettings,
) -> Iterator[pa.RecordBatch]:
    """Train each shard and yield its deltas to ``z`` (adjusted gradient sums) and ``n`` (squared gradient sums)."""
    for _, shard in group_consecutive_rows(batches, ["shard"]):
        z, n = local_state = state.copy()
        examples = (
            example for batch in shard for example in _sparse_examples(batch, settings)
        )
        for features, values, label in (
            list(examples) * passes if passes > 1 else examples
        ):
            z_before, n_before = z[features], n[features]
            weights = ftrl_weights(z_before, n_before, settings)
            gradient = (_sigmoid(intercept + weights @ values) - label) * values
            n[features] = n_after = n_before + gradient**2
            z[features] = (
                z_before
                + gradient
                - (np.sqrt(n_after) - np.sqrt(n_before)) / settings.alpha * weights
            )
        delta = local_state - state
        updated = np.flatnonzero(delta.any(axis=0))
        yield pa.record_batch(
            {"feature": updated, "z": delta[0, updated], "n": delta[1, updated]}
        )


def _sparse_examples(
    batch: pa.RecordBatch, settings: QualitySettings
) -> Iterator[tuple]:
    """Yield the feature indices, feature values and label of each row."""
    for chunk in slice_by_bytes(batch, _FEATURE_SLICE_BYTES):
        rows, features, values = hashed_ngrams(chunk["text"], settings)
        row_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(chunk)))
        for (start, end), label in zip(
            pairwise(row_offsets), chunk["label"].to_pylist()
        ):
            yield features[start:end], values[start:end], label


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

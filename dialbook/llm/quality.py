"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal."""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.llm.batches import map_text_batches
from dialbook.workspace import materialize, stage

_FEATURE_BITS = 18
# Feature layout: hashed n-grams, then the bias, then a one-hot log2 bucket of the word count.
_BIAS_INDEX = 2**_FEATURE_BITS
NUM_FEATURES = _BIAS_INDEX + 34
_EXAMPLES_PER_LEARNER = 2_500

# Odd multipliers for hashing the n-grams of each token view, and a prime for hashing bigrams.
_HASH_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32)
_ROLLING_HASH_PRIME = np.uint32(0x01000193)
_CHAR_SHAPE_TABLE = bytes.maketrans(
    bytes(range(128, 256)) + (string.ascii_letters + string.digits).encode(),
    b"a" * (128 + 26) + b"A" * 26 + b"0" * 10,
)
_NEW, _SEEN, _REPEATED = 1, 2, 3


class Ftrl(NamedTuple):
    """FTRL-Proximal optimizer with per-feature learning rates (McMahan et al., 2013).

    The state has two rows: each feature's adjusted gradient sum and its sum of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights minimizing the regularized loss so far. L1 zeroes weak features."""
        grad_sums, sq_grad_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one sparse example."""
        grad_sums, sq_grad_sums = active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_sq_grad_sums = sq_grad_sums + gradient**2
        sigma = (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)) / self.alpha
        state[:, indices] = grad_sums + gradient - sigma * weights, new_sq_grad_sums


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the sparse feature vector for the full text.

    Unigrams and bigrams are hashed in three token views: the lowercased word, its shape (``Aa,``),
    and whether it is new, seen before or an immediate repeat. The last two detect all-caps text,
    symbols and keyword stuffing even in out-of-vocabulary words. Each value is the square root of
    the n-gram's relative frequency, so the vector norm does not depend on text length.
    """
    words = np.fromiter(map(crc32, text.lower().split()), np.uint32)
    char_classes = np.frombuffer(text.translate(_CHAR_SHAPE_TABLE) + b" ", np.uint8)
    collapsed_classes = char_classes[:-1][
        char_classes[:-1] != char_classes[1:]
    ].tobytes()
    shapes = np.fromiter(map(crc32, collapsed_classes.split()), np.uint32)
    novelty = np.full(len(words), _SEEN, np.uint32)
    novelty[np.unique(words, return_index=True)[1]] = _NEW
    novelty[1:][words[1:] == words[:-1]] = _REPEATED

    views = np.stack([words, shapes, novelty])
    ngrams = np.hstack([views, views[:, :-1] * _ROLLING_HASH_PRIME + views[:, 1:]])
    indices, counts = np.unique(
        (ngrams * _HASH_MULTIPLIERS) >> (32 - _FEATURE_BITS), return_counts=True
    )
    return (
        np.append(
            indices, [_BIAS_INDEX, _BIAS_INDEX + 1 + len(words).bit_length()]
        ).astype(np.int32),
        np.append(np.sqrt(counts / ngrams.shape[1]), [1, 1]).astype(np.float32),
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 4,
    optimizer: Ftrl = Ftrl(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> np.ndarray:
    """Train a binary classifier on 0/1 labels and return its weights.

    Examples are partitioned and ordered deterministically by id. In each epoch, every task trains
    on its own partition and the resulting states are averaged (McDonald, Hall and Mann, 2010).

    Null ids, labels other than 0 and 1, and labels with no matching document are ignored. Examples
    are deduplicated by id and label, keeping the lexicographically smallest text. Null text is
    treated as empty. With no examples, all weights are 0 and every score is 0.5.

    :param max_examples: maximum number of labels to train on, sampled by a hash of the id.
    """
    id_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    )
    valid_labels = id_labels.filter("id IS NOT NULL AND label IN (0, 1)").distinct()
    hashed_labels = valid_labels.withColumn("draw", F.xxhash64("id"))
    sampled_labels = stage(hashed_labels.orderBy("draw", "label").limit(max_examples))
    n_partitions = max(1, math.ceil(sampled_labels.count() / _EXAMPLES_PER_LEARNER))

    vector_type = "struct<indices array<int>, values array<float>>"
    vector = map_text_batches(
        lambda texts: [*map(features, texts)], "text", vector_type
    )
    examples = materialize(
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
        .repartitionById(n_partitions, F.pmod("draw", F.lit(n_partitions)).cast("int"))
        .sortWithinPartitions("draw", "label")
        .select(F.col("label").cast("int"), vector.alias("vector"))
    )
    state = np.zeros((2, NUM_FEATURES))
    for _ in range(epochs):
        state += _sum_partition_updates(examples, state, optimizer) / n_partitions
    return optimizer.weights(state)


def with_quality(
    documents: DataFrame, weights: np.ndarray, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, using a sparse dot product over the full text.

    Null text is scored as empty, and identical texts get the same score. The weights are broadcast
    (a fixed 2 MB), so no shuffle is needed.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(weights)

    def score_batch(texts: list[bytes]) -> list[float]:
        vectors = map(features, texts)
        return [
            _sigmoid(broadcast_weights.value[indices] @ values)
            for indices, values in vectors
        ]

    return documents.withColumn(
        "score", map_text_batches(score_batch, text_column, "double")
    )


def _sum_partition_updates(
    examples: DataFrame, state: np.ndarray, optimizer: Ftrl
) -> np.ndarray:
    """Train for one epoch on each partition of ``examples`` and sum the deltas to ``state``."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        for batch in batches:
            for label, vector in zip(batch["label"].to_pylist(), batch["vector"]):
                indices, values = (field.values.to_numpy() for field in vector.values())
                optimizer.learn(local_state, indices, values, label)
        deltas = local_state - broadcast_state.value
        updated = np.flatnonzero(deltas.any(axis=0))
        yield pa.record_batch(
            [updated, *deltas[:, updated]], ["feature", "sum", "square"]
        )

    totals = (
        examples.mapInArrow(
            train_partition, "feature bigint, sum double, square double"
        )
        .groupBy("feature")
        .sum("sum", "square")
        .toArrow()
    )
    broadcast_state.unpersist()
    feature_indices, *delta_sums = (column.to_numpy() for column in totals.columns)
    total_delta = np.zeros_like(state)
    total_delta[:, feature_indices] = delta_sums
    return total_delta


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)

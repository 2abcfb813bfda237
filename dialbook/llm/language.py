"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialbook.llm.batches import map_text_batches, iter_slices, utf8_bytes
from dialbook.llm.rows import with_struct_fields

UNDETERMINED = "und"
# At this limit, the model matrix takes 128 MB to collect and broadcast.
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
# Odd multipliers for hashing n-grams of one to four characters into buckets.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)
_ROLLING_HASH_PRIME = np.uint32(0x01000193)
_CONTEXT_CHARS = len(_HASH_MULTIPLIERS) - 1
# N-grams with no letters hash to this bucket, which does not contribute to any language's score.
_IGNORED_BUCKET = 0
_CHUNK_CHARS = 2**16


class LanguageModel(NamedTuple):
    """Language labels, each with a log prior (from document counts) and a log-probability row.

    The last prior and row form a background class for unknown languages, with n-grams distributed
    uniformly over the buckets.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


class _NGrams(NamedTuple):
    """A sparse matrix of n-gram counts, with one row per text chunk.

    :param texts: index of each chunk's source text.
    :param starts: each chunk's starting column in ``buckets``.
    :param buckets: hash bucket of each n-gram, indexed by n-gram length and end position.
    :param has_letter: whether each chunk contains a letter.
    """

    texts: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray
    has_letter: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of n-gram weights for each chunk."""
        return np.add.reduceat(
            weights.take(self.buckets).sum(axis=0), self.starts, dtype=float
        )


def fit_language_model(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model from per-language n-gram counts over full texts, pre-aggregated in each task.

    Rows with a null label or text are ignored, and duplicate rows are counted each time. Empty
    input produces a model with no languages.

    :param smoothing: pseudocount added to every bucket observed in at least one language.
    :raises ValueError: if there are more than ``MAX_LANGUAGES`` labels.
    """
    rows = labelled.filter(F.isnotnull(label_column) & F.isnotnull(text_column)).select(
        F.col(label_column).cast("string").alias("label"),
        utf8_bytes(text_column).alias("text"),
    )
    partial_counts = rows.mapInArrow(
        _count_ngrams, "label string, bucket int, count bigint"
    )
    totals = partial_counts.groupBy("label", "bucket").agg(
        F.sum("count").alias("count")
    )
    per_label = totals.groupBy("label").agg(F.collect_list(F.array("bucket", "count")))
    collected = per_label.orderBy("label").limit(MAX_LANGUAGES + 1).toArrow()
    _check_label_count(collected.num_rows)

    counts = np.zeros((collected.num_rows, _NUM_BUCKETS), np.float32)
    for row, pairs in zip(counts, collected.column(1)):
        buckets, bucket_counts = pairs.values.flatten().to_numpy().reshape(-1, 2).T
        row[buckets] = bucket_counts
    doc_counts = counts[:, _IGNORED_BUCKET].copy()
    counts[:, _IGNORED_BUCKET] = 0

    # Skip buckets unseen in training, which would otherwise favour the language with the least text.
    observed = counts.any(axis=0)
    smoothed = counts[:, observed] + smoothing
    row_sums = smoothed.sum(axis=1, keepdims=True)
    counts[:, observed] = np.log(smoothed / row_sums)
    background = _build_background_row(
        observed, unseen=smoothing / max(min(row_sums.flat, default=0), 1)
    )
    doc_counts = np.append(doc_counts, 1)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        collected["label"].to_pylist(), log_priors, np.vstack([counts, background])
    )


def with_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the full text's most likely language, and ``score``, its probability.

    Probabilities include a background class for unknown languages, so text in a script unseen
    during training scores near 0 regardless of which language is predicted.

    Case is ignored and non-letters are treated as spaces. Null texts and texts without letters get
    ``und`` and 0, as do all texts if the model has no languages. Ties are broken alphabetically.
    No shuffle is required, and long texts are scored in chunks.
    """
    languages = model.languages
    log_priors = model.log_priors
    broadcast_matrix = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict(texts: list[bytes]) -> list[tuple[str, float]]:
        if not languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        log_scores = np.tile(log_priors.astype(float), (len(texts), 1))
        has_letter = np.zeros(len(texts), bool)
        for ngrams in _iter_ngram_batches(texts):
            np.add.at(
                log_scores,
                ngrams.texts,
                np.column_stack([*map(ngrams.dot, broadcast_matrix.value)]),
            )
            has_letter[ngrams.texts[ngrams.has_letter]] = True
        odds = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        scores = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        return [
            (languages[best], score) if is_scorable else (UNDETERMINED, 0.0)
            for best, score, is_scorable in zip(
                log_scores[:, :-1].argmax(axis=1), scores, has_letter
            )
        ]

    predictions = map_text_batches(
        predict, text_column, "struct<lang_pred string, score double>"
    )
    return with_struct_fields(documents, predictions)


def _build_background_row(observed: np.ndarray, unseen: float) -> np.ndarray:
    """Build the log-probability row for the background (unknown language) class.

    Language rows are 0 outside the ``observed`` buckets, so for those buckets this row stores the
    log-likelihood ratio of the background class to the languages.

    :param unseen: the highest probability that any language assigns to an unseen n-gram.
    """
    row = np.log(np.where(observed, 1, 1 / unseen) / _NUM_BUCKETS).astype(np.float32)
    row[_IGNORED_BUCKET] = 0
    return row


def _check_label_count(num_labels: int) -> None:
    if num_labels > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels.")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by label and bucket. The ignored bucket holds document counts."""
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    doc_counts = defaultdict(int)
    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            doc_counts[label] += len(texts)
            _check_label_count(len(doc_counts))
            for text_batch in iter_slices(texts):
                for ngrams in _iter_ngram_batches(text_batch.to_pylist()):
                    counts[label] += np.bincount(
                        ngrams.buckets.ravel(), minlength=_NUM_BUCKETS
                    )
    for label, row in counts.items():
        row[_IGNORED_BUCKET] = doc_counts[label]
        observed = np.flatnonzero(row).astype(np.int32)
        yield pa.record_batch(
            {
                "label": [label] * len(observed),
                "bucket": observed,
                "count": row[observed],
            }
        )


def _iter_ngram_batches(texts: Sequence[bytes]) -> Iterator[_NGrams]:
    """Yield all n-grams of ``texts`` in batches small enough to fit in the CPU cache."""
    text_indices, chunks, size = [], [], 0
    for text_index, raw in enumerate(texts):
        text = f"{' ' * _CONTEXT_CHARS}{raw.decode(errors='replace')} "
        for start in range(_CONTEXT_CHARS, len(text), _CHUNK_CHARS):
            text_indices.append(text_index)
            chunks.append(text[start - _CONTEXT_CHARS : start + _CHUNK_CHARS])
            size += len(chunks[-1])
            if size >= _CHUNK_CHARS:
                yield _hash_ngrams(text_indices, chunks)
                text_indices, chunks, size = [], [], 0
    if chunks:
        yield _hash_ngrams(text_indices, chunks)


def _hash_ngrams(text_indices: Sequence[int], chunks: Sequence[str]) -> _NGrams:
    """Hash the n-grams of chunks that each start with ``_CONTEXT_CHARS`` of preceding context."""
    letters = _normalize_code_points(
        np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
    )
    starts = np.cumsum([0, *map(len, chunks[:-1])])
    buckets = np.empty((len(_HASH_MULTIPLIERS), len(letters)), np.intp)
    rolling_hash = np.zeros_like(letters)
    for row, multiplier in zip(buckets, _HASH_MULTIPLIERS):
        rolling_hash = np.roll(rolling_hash, 1) * _ROLLING_HASH_PRIME + letters
        row[:] = (rolling_hash * multiplier) >> (32 - _BUCKET_BITS)
    buckets[:, starts[:, None] + np.arange(_CONTEXT_CHARS)] = _IGNORED_BUCKET
    return _NGrams(
        np.array(text_indices),
        starts,
        buckets,
        np.maximum.reduceat(letters, starts) > 0,
    )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters and map all other code points to zero."""
    indices = code_points.astype(np.intp)
    lookup = np.bincount(indices).astype(np.uint32)
    present = np.flatnonzero(lookup)
    lookup[present] = [
        ord(char.lower()[0]) * char.isalpha() for char in map(chr, present)
    ]
    return lookup.take(indices)

"""Encode vectors as binary codes using iterative quantization (ITQ; Gong and Lazebnik, 2011)."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CODE_BITS = 128

_BITS_PER_ROTATION = 64
_ROTATION_PASSES = 30
_VECTORS_PER_BIT = 16
_MOST_BLOCK_BITS, _MOST_TABLES = 31, 256
_CALIBRATION_PAIRS = 4096
# This many near-duplicates in a sample indicate a dense group in the full table.
_MIN_DENSE_GROUP_SIZE = 4


class BinaryCoder(NamedTuple):
    """Hyperplanes that hash vectors to bits, and the parameters for searching the resulting codes.

    :param block_bits: key length in bits; each hash table is keyed by a separate block.
    :param radius: maximum Hamming distance of a matching pair over the first ``CODE_BITS`` bits.
    :param centres: unit centroids of the dense groups of near-duplicates.
    :param crowd_cosine: cosine similarity to a centroid above which vectors join its group. By
        the triangle inequality, all vectors in a group match each other.
    """

    mean: np.ndarray
    planes: np.ndarray
    block_bits: int
    tables: int
    radius: int
    centres: np.ndarray
    crowd_cosine: float

    def encode(
        self, vectors: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's code (64-bit words), hash table keys and dense group id (or 0)."""
        unit_vectors = to_unit_vectors(vectors, len(self.mean))
        in_group = unit_vectors @ self.centres.T > self.crowd_cosine
        in_group[vectors.value_lengths().to_numpy() != len(self.mean)] = False
        group_ids = (in_group * np.arange(1, len(self.centres) + 1)).max(
            axis=1, initial=0
        )

        bits = (unit_vectors - self.mean) @ self.planes > 0
        code = np.packbits(bits[:, :CODE_BITS], axis=1).view(np.int64)
        key_bits = bits[:, : self.tables * self.block_bits]
        blocks = key_bits.reshape(len(bits), self.tables, self.block_bits)
        return (
            code,
            (blocks @ (1 << np.arange(self.block_bits))).astype(np.int32),
            group_ids,
        )


def to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert non-zero finite vectors to unit rows, padding or wrapping them to size ``dim``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    starts = np.cumsum(lengths) - lengths
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    if (lengths != dim).any():
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        flat_indices = (
            row_indices * dim + (np.arange(len(values)) - starts[row_indices]) % dim
        )
        values = np.bincount(flat_indices, values, len(lengths) * dim)
    return _normalize_rows(values.reshape(-1, dim))


def fit_coder(
    sample: pa.ListArray,
    num_buckets: float,
    min_cosine: float,
    recall: float,
    seed: int,
) -> BinaryCoder:
    """Fit the hyperplanes on a non-empty sample and tune the search to reach ``recall``.

    The table count and Hamming radius are calibrated on pairs at exactly ``min_cosine``, so more
    similar pairs have higher recall. Blocks are shortened if too many tables would be needed.

    :param num_buckets: approximate number of buckets per hash table.
    """
    rng = np.random.default_rng(seed)
    vectors = to_unit_vectors(
        sample, np.bincount(sample.value_lengths().to_numpy()).argmax()
    )
    is_match = vectors @ vectors.T >= min_cosine
    is_first = ~np.tril(is_match, -1).any(axis=1)
    centroids = _normalize_rows(
        is_match[is_first & (is_match.sum(axis=1) >= _MIN_DENSE_GROUP_SIZE)] @ vectors
    )
    # Deduplicate the sample so that dense groups don't bias the mean and the hyperplanes.
    vectors = vectors[is_first]
    # Shrink the mean towards the origin, since it is unreliable for small samples.
    mean = vectors.sum(axis=0) / sum(vectors.shape)
    anchors, positives = _generate_calibration_pairs(vectors, min_cosine, rng)

    rotations = _iter_rotations(vectors - mean, rng)
    planes = np.empty((len(mean), 0))
    bit_flips = np.empty((_CALIBRATION_PAIRS, 0), bool)
    block_bits = min(math.ceil(math.log2(max(num_buckets, 2))), _MOST_BLOCK_BITS)
    num_tables = 0
    is_recalled = np.zeros(_CALIBRATION_PAIRS, bool)
    while num_tables == 0 or is_recalled.mean() < recall:
        if num_tables == _MOST_TABLES:
            block_bits = block_bits - 1
            num_tables = 0
            is_recalled = np.zeros_like(is_recalled)
        num_tables += 1
        while planes.shape[1] < max(CODE_BITS, num_tables * block_bits):
            new_planes = next(rotations)
            planes = np.hstack([planes, new_planes])
            bit_flips = np.hstack(
                [
                    bit_flips,
                    ((anchors - mean) @ new_planes > 0)
                    != ((positives - mean) @ new_planes > 0),
                ]
            )
        is_recalled |= ~bit_flips[
            :, (num_tables - 1) * block_bits : num_tables * block_bits
        ].any(axis=1)
    radius = int(bit_flips[:, :CODE_BITS].sum(axis=1).max())
    half_angle_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    return BinaryCoder(
        mean, planes, block_bits, num_tables, radius, centroids, half_angle_cosine
    )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation that aligns centered ``points`` with the vertices of a hypercube.

    Alternates between assigning the nearest vertices and solving for the best rotation. This
    balances the variance across bits and moves points away from the hyperplanes.
    """
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1], points.shape[1])))
    for _ in range(_ROTATION_PASSES):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def _iter_rotations(
    centered: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield rotations of the principal axes indefinitely, each fitted on a new random subsample."""
    axes = np.linalg.eigh(centered.T @ centered)[1][:, -_BITS_PER_ROTATION:]
    projected = centered @ axes
    while True:
        subsample = rng.permutation(projected)[: _VECTORS_PER_BIT * axes.shape[1]]
        yield axes @ learn_rotation(subsample, rng)


def _generate_calibration_pairs(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs at the given cosine whose positions and differences resemble the sample's.

    Uses mixtures of sample vectors because the hyperplanes are fitted to avoid the originals.
    """

    def sample_vectors() -> np.ndarray:
        return vectors[rng.integers(len(vectors), size=_CALIBRATION_PAIRS)]

    def sample_differences() -> np.ndarray:
        return (
            sample_vectors()
            - sample_vectors()
            + rng.normal(0, 1e-3, (_CALIBRATION_PAIRS, vectors.shape[1]))
        )

    anchors = _normalize_rows(
        sample_vectors() + sample_vectors() + sample_differences()
    )
    orthogonal = sample_differences()
    orthogonal = _normalize_rows(
        orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)

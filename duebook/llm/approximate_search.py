"""Approximate nearest neighbour search using random rotation and one-bit quantisation.

Each vector is encoded as the sign bits of its randomly rotated residual from the block centroid.
With two correction factors, the code gives an unbiased estimate of any inner product and an error
bound (Gao and Long, "RaBitQ", 2024). Only rows that could be in the top k within this bound are
reranked by exact distance.
"""

from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.tiles import BLOCK_ROWS, Matches, VectorBlock, search_in_tiles

# Low-dimensional vectors are projected up to this size, since longer codes have lower error.
MIN_CODE_BITS = 256
QUERY_BITS = 4
ROTATION_SEED = 0


class QuantisedBlock(NamedTuple):
    """Quantised index for a block of vectors.

    Attributes:
        codes: packed sign bits, with shape (words, rows).
        radii: each row's distance from the centroid, ``centre``.
        alignments: cosine similarity between each row's rotated residual and its code.
    """

    ids: np.ndarray
    values: np.ndarray
    centre: np.ndarray
    codes: np.ndarray
    radii: np.ndarray
    alignments: np.ndarray


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    confidence: float = 1.9,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query by Euclidean distance.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Rows with the query's
    id are excluded and ties are broken by ascending id. If there are fewer than ``k`` candidates,
    all are returned. Rows with a null id, a null or zero vector, or a null or non-finite component
    are skipped. Short vectors are zero-padded. Neither candidates nor queries are deduplicated.
    Empty input produces no matches.

    Args:
        confidence: error bound in standard deviations. Higher values improve recall but rerank
            more candidates.

    Returns:
        ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``.
    """
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return search_in_tiles(
        rows.where(is_nonzero),
        queries.where(is_nonzero),
        encode_block,
        partial(_search, k, confidence),
        k=k,
        score_type="double",
        highest_first=False,
        block_rows=block_rows,
    )


def encode_block(block: VectorBlock) -> QuantisedBlock:
    """Compute the binary code and correction factors for each vector in a block."""
    centroid = block.values.mean(axis=0, dtype=np.float64)
    norms, directions = _rotate_residuals(block.values, centroid)
    alignments = np.abs(directions).sum(axis=1) / np.sqrt(directions.shape[1])
    codes = np.ascontiguousarray(_pack_bits(directions > 0).T)
    return QuantisedBlock(
        block.ids, block.values, centroid, codes, norms, np.where(norms, alignments, 1)
    )


def estimate_squared_distances(
    block: QuantisedBlock, query: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return estimated squared distances from a query to a block's rows, with standard errors.

    The query is quantised into bit planes, so each inner product reduces to ANDs and popcounts.
    """
    (norm,), (direction,) = _rotate_residuals(query[None], block.centre)
    num_bits = len(direction)
    min_value = direction.min()
    step = (direction.max() - min_value) / (2**QUERY_BITS - 1)
    levels = np.rint((direction - min_value) / (step or 1)).astype(np.int64)
    bit_planes = _pack_bits(levels >> np.arange(QUERY_BITS)[:, None] & 1 == 1)

    masked_level_sums = sum(
        _popcount(block.codes & plane[:, None]) << bit
        for bit, plane in enumerate(bit_planes)
    )
    masked_sums = step * masked_level_sums + min_value * _popcount(block.codes)
    query_sum = step * levels.sum() + min_value * num_bits
    cosines = (2 * masked_sums - query_sum) / np.sqrt(num_bits) / block.alignments
    variances = (1 - np.minimum(block.alignments, 1) ** 2) / (
        num_bits - 1
    ) + step**2 / 12

    cross_term_scale = 2 * norm * block.radii
    sq_distances = norm**2 + block.radii**2 - cross_term_scale * cosines
    return sq_distances, cross_term_scale * np.sqrt(variances) / block.alignments


def _search(k: int, confidence: float, arrays: tuple, queries: VectorBlock) -> Matches:
    block = QuantisedBlock(*arrays)
    matches = []
    for query_idx, (query_id, query) in enumerate(
        zip(queries.ids, queries.values.astype(np.float64))
    ):
        candidates = _select_rerank_candidates(
            block, query, np.flatnonzero(block.ids != query_id), k, confidence
        )
        distances = _euclidean_distances(block.values[candidates], query)
        top_k = np.argsort(distances, kind="stable")[:k]
        matches.append(
            (
                np.full(len(top_k), query_idx),
                block.ids[candidates[top_k]],
                distances[top_k],
            )
        )
    return Matches(*map(np.concatenate, zip(*matches)))


def _select_rerank_candidates(
    block: QuantisedBlock,
    query: np.ndarray,
    rows: np.ndarray,
    k: int,
    confidence: float,
) -> np.ndarray:
    """Select the estimated top 2k rows, plus any whose lower bound is within their k-th distance."""
    if len(rows) <= 2 * k:
        return rows
    sq_distances, std_errors = (
        values[rows] for values in estimate_squared_distances(block, query)
    )
    shortlist = np.argpartition(sq_distances, 2 * k)[: 2 * k]
    kth_distance = np.sort(_euclidean_distances(block.values[rows[shortlist]], query))[
        k - 1
    ]
    is_candidate = sq_distances - confidence * std_errors <= kth_distance**2 * (
        1 + 1e-12
    )
    is_candidate[shortlist] = True
    return rows[is_candidate]


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _rotate_residuals(
    vectors: np.ndarray, centroid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the norm and rotated unit direction of each vector's residual from the centroid."""
    residuals = vectors - centroid
    norms = np.linalg.norm(residuals, axis=1)
    return norms, (residuals / np.where(norms, norms, 1)[:, None]) @ _rotation_matrix(
        len(centroid)
    )


@lru_cache(maxsize=1)
def _rotation_matrix(dimensions: int) -> np.ndarray:
    num_bits = -(-max(dimensions, MIN_CODE_BITS) // 64) * 64
    basis, _ = np.linalg.qr(
        np.random.default_rng(ROTATION_SEED).normal(size=(num_bits, dimensions))
    )
    return np.ascontiguousarray(basis.T)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=1).view(np.uint64)


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=0, dtype=np.int32)

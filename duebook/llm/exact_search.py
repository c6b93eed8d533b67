"""Exact top-k inner product search on a bit-sliced index.

A *slice* is a bitmap that holds one bit of one quantised component for all rows in a block. Summing
the slices with bitwise full adders, weighted by the query, produces bit-sliced scores at 64 rows
per operation. The top rows are then selected by scanning from the most significant slice downward
(Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from duebook.llm.tiles import BLOCK_ROWS, Matches, VectorBlock, search_in_tiles

QUERY_BATCH_SIZE = 8


class BitSlicedBlock(NamedTuple):
    """Components minus their ``minimum``, stored as bitmaps shaped (bit, component, word)."""

    ids: np.ndarray
    minimum: np.ndarray
    slices: np.ndarray


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` vectors per query by inner product, quantised as ``floor(scale * x)``.

    Both inputs need ``vec_id`` and ``embedding``. Rows with the query's own id are excluded, ties
    are broken by the smaller id, and all candidates are returned if there are fewer than ``k``.
    Rows with a null id or vector, or a null or non-finite component, are skipped. Short vectors are
    zero-padded. Neither candidates nor queries are deduplicated. An empty input produces no
    matches, and other columns are ignored.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and the integer ``score``. If ``scale`` causes a
        64-bit overflow, the job fails rather than returning an incorrect score.
    """
    return search_in_tiles(
        vectors,
        queries,
        partial(_slice_block, scale),
        partial(_search, scale, k),
        k=k,
        score_type="long",
        highest_first=True,
        block_rows=block_rows,
    )


def _slice_block(scale: float, block: VectorBlock) -> BitSlicedBlock:
    components = _quantise(block.values, scale).T
    minimum = components.min(axis=1)
    deltas = components - minimum[:, None]
    bits = range(max(int(deltas.max()).bit_length(), 1))
    return BitSlicedBlock(
        block.ids, minimum, np.stack([_pack_bitmaps(deltas >> bit & 1) for bit in bits])
    )


def _search(scale: float, k: int, arrays: tuple, queries: VectorBlock) -> Matches:
    block = BitSlicedBlock(*arrays)
    # Negative weights use a component's complement. A trailing all-zero component acts as padding.
    padding = np.zeros_like(block.slices[:, :1])
    operands = np.concatenate([block.slices, ~block.slices, padding], axis=1)
    weights = _quantise(queries.values, scale)
    # Subtracting the minimum and complementing offset all of a query's scores by a constant.
    # Correct for it with arbitrary-precision integers.
    exact_weights = weights.astype(object)
    offsets = exact_weights @ block.minimum + np.minimum(exact_weights, 0).sum(
        axis=1
    ) * (2 ** len(operands) - 1)

    matches = []
    for start in range(0, len(weights), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        sums = _weighted_sum(operands, weights[batch])
        query_idx, row_idx = _top_k_rows(
            sums, _pack_bitmaps(queries.ids[batch, None] != block.ids), k
        )
        scores = _read_values(sums, query_idx, row_idx) + offsets[start + query_idx]
        matches.append((start + query_idx, block.ids[row_idx], scores.astype(np.int64)))
    return Matches(*map(np.concatenate, zip(*matches)))


def _weighted_sum(operands: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute bit-sliced weighted sums, shaped (bit, query, word), using shift-and-add."""
    num_components = weights.shape[1]
    operand_indices = np.arange(num_components) + num_components * (weights < 0)
    indices_by_bit = []
    for bit in range(max(int(np.abs(weights).max()).bit_length(), 1)):
        is_set = np.abs(weights) >> bit & 1
        indices = np.sort(np.where(is_set, operand_indices, 2 * num_components), axis=1)
        indices_by_bit.append(indices[:, : max(is_set.sum(axis=1).max(), 1)].T)

    sums, carries = [], []
    while True:
        addends = carries + [
            operands[len(sums) - shift].take(indices, axis=0)
            for shift, indices in enumerate(indices_by_bit)
            if 0 <= len(sums) - shift < len(operands)
        ]
        if not addends:
            return np.stack(sums)
        sum_bitmap, carries = _add_bitmaps(np.concatenate(addends))
        sums.append(sum_bitmap)


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance and return the sum bitmap and the carry bitmaps."""
    carries = []
    while third := len(bitmaps) // 3:
        a, b, c = (bitmaps[part * third : (part + 1) * third] for part in range(3))
        carry = a & b
        a ^= b
        carry |= a & c
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        return bitmaps[0] ^ bitmaps[1], [*carries, bitmaps[:1] & bitmaps[1:]]
    return bitmaps[0].copy(), carries


def _top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, row) indices of each query's top ``k`` rows, breaking ties by row order."""
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in sums[::-1]:
        candidates = selected | (tied & bitmap)
        within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, candidates, selected)
        tied = tied & np.where(within_k, ~bitmap, bitmap)
    selected = _unpack_bitmaps(selected)
    tied = _unpack_bitmaps(tied)
    remaining = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(selected | (tied & (tied.cumsum(axis=1) <= remaining)))


def _read_values(
    sums: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    bits = sums.view(np.uint8)[:, query_idx, row_idx // 8] >> (row_idx % 8) & 1
    return np.array([1 << bit for bit in range(len(sums))], object) @ bits.astype(
        object
    )


def _quantise(values: np.ndarray, scale: float) -> np.ndarray:
    quantised = np.floor(scale * values.astype(np.float64))
    if np.abs(quantised).max() >= 2**62:
        raise OverflowError(
            "a component is too large for 64-bit scores; use a smaller scale"
        )
    return quantised.astype(np.int64)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(bool), ((0, 0), (0, -flags.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)

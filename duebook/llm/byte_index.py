"""Link 64-bit fingerprints within a small Hamming distance using an inverted byte index.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. An inverted
index from (position, byte) to fingerprints counts the matching bytes of each pair. Candidate pairs
that reach this threshold are verified by their exact Hamming distance.

In a corpus-wide index each posting list would hold 1/256 of the corpus, so the index is built per
block. A block contains the fingerprints that match on a set of *anchor* bytes (the blocking key).
If the remaining bytes are divided into d + 1 segments, any pair within distance d matches on at
least one whole segment. Extending the anchor with each segment in turn therefore splits a block
without losing a matching pair. Oversized blocks are split again until they are small enough or only
d bytes are unanchored, at which point they have at most 256 ** d members.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.workers import positions_in_runs, prepare_workers
from duebook.operators.skew import join_lookup
from duebook.sources.scratch import materialize, materialize_with_count

FINGERPRINT_BYTES = 8
MAX_DISTANCE = 3
BLOCK_ROWS = 1024
MATCH_COUNT_BATCH_SIZE = 2**20

_BLOCK_KEYS = ["anchor", "anchored_bytes"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges that connect the distinct ``fingerprint`` values into near-duplicate clusters.

    The connected components are the same as for all pairs within ``max_distance``. Each task
    reduces the pairs it finds to one edge per member, so the pairs of a dense cluster are never
    fully materialized. ``block_rows`` only controls when blocks are split.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    prepare_workers(fingerprints.sparkSession)
    blocks = (
        _assign_blocks(fingerprints, max_distance, block_rows)
        .groupBy(*_BLOCK_KEYS)
        .agg(F.collect_set("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("anchor", "members")
    )
    return blocks.mapInArrow(
        partial(_link_blocks, max_distance), "fingerprint long, linked long"
    )


def _assign_blocks(
    fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return one row per fingerprint and assigned block, splitting oversized blocks iteratively."""
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("anchor"))
    anchors, completed = {0}, []
    while True:
        refined = {anchor: _refine_anchor(anchor, max_distance) for anchor in anchors}
        cases = [
            F.when(F.col("anchor") == anchor, F.lit(masks).cast("array<long>"))
            for anchor, masks in refined.items()
        ]
        members = pending.select(
            "fingerprint", F.explode(F.coalesce(*cases)).alias("anchor")
        ).withColumn("anchored_bytes", F.col("fingerprint").bitwiseAND(F.col("anchor")))

        anchors = {
            a
            for masks in refined.values()
            for a in masks
            if len(_unanchored_positions(a)) > max_distance
        }
        block_sizes = (
            members.where(F.col("anchor").isin(*anchors)).groupBy(*_BLOCK_KEYS).count()
        )
        oversized, oversized_count = materialize_with_count(
            block_sizes.where(F.col("count") > block_rows).select(*_BLOCK_KEYS),
            "crowded-blocks",
        )
        if not oversized_count:
            return reduce(DataFrame.unionByName, completed, members)
        completed.append(join_lookup(members, oversized, _BLOCK_KEYS, "left_anti"))
        pending = materialize(
            join_lookup(members, oversized, _BLOCK_KEYS, "left_semi"), "crowd"
        )


def _unanchored_positions(anchor: int) -> np.ndarray:
    """Return the byte positions not covered by ``anchor``, a mask of whole bytes."""
    return np.flatnonzero(np.array([anchor], np.int64).view(np.uint8) == 0)


def _refine_anchor(anchor: int, max_distance: int) -> list[int]:
    masks = np.full(max_distance + 1, anchor, np.int64)
    for mask, segment in zip(
        _to_byte_matrix(masks),
        np.array_split(_unanchored_positions(anchor), len(masks)),
    ):
        mask[segment] = 0xFF
    return masks.tolist()


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)


def _link_blocks(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        block_ids = np.repeat(
            np.arange(len(batch)), batch["members"].value_lengths().to_numpy()
        )
        anchored = _to_byte_matrix(batch["anchor"].to_numpy()) != 0
        # If the anchor alone meets the match threshold, index one of its bytes so that every pair
        # in the block becomes a candidate.
        threshold_met = np.flatnonzero(
            anchored.sum(axis=1) >= FINGERPRINT_BYTES - max_distance
        )
        anchored[threshold_met, anchored[threshold_met].argmax(axis=1)] = False

        distinct, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(distinct))
        for left, right in _find_candidate_pairs(
            members, block_ids, anchored[block_ids], FINGERPRINT_BYTES - max_distance
        ):
            diff_bits = (members[left] ^ members[right]).view(np.uint64)
            is_match = np.bitwise_count(diff_bits) <= max_distance
            roots = _union_sets(
                roots, node_ids[left[is_match]], node_ids[right[is_match]]
            )
        linked = np.flatnonzero(roots != np.arange(len(distinct)))
        yield pa.record_batch(
            {"fingerprint": distinct[linked], "linked": distinct[roots[linked]]}
        )


def _find_candidate_pairs(
    members: np.ndarray, block_ids: np.ndarray, anchored: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of same-block pairs that share at least ``min_matches`` bytes."""
    num_members = len(members)
    postings = []
    for byte, is_anchored in zip(_to_byte_matrix(members).T, anchored.T):
        terms = np.where(
            is_anchored, -1 - np.arange(num_members), block_ids * 256 + byte
        )
        sort_order = np.argsort(terms, kind="stable")
        ranks = np.argsort(sort_order)
        pair_counts = (
            np.searchsorted(terms[sort_order], terms, side="right") - ranks - 1
        )
        postings.append((sort_order, ranks, pair_counts))

    anchor_matches = anchored.sum(axis=1)
    batch_ids = (
        np.cumsum(sum(pair_counts for _, _, pair_counts in postings))
        // MATCH_COUNT_BATCH_SIZE
    )
    for probes in np.split(
        np.arange(num_members), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        pair_keys = []
        for sort_order, ranks, pair_counts in postings:
            left = np.repeat(probes, pair_counts[probes])
            right = sort_order[ranks[left] + 1 + positions_in_runs(pair_counts[probes])]
            pair_keys.append(left * num_members + right)
        pairs, match_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        left, right = np.divmod(pairs, num_members)
        is_candidate = match_counts + anchor_matches[left] >= min_matches
        yield left[is_candidate], right[is_candidate]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each node pair, compressing all paths to the smallest node in each set."""
    while (disjoint := roots[left] != roots[right]).any():
        left, right = left[disjoint], right[disjoint]
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots

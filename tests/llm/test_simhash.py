"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from duebook.llm import queries, simhash
from duebook.llm.byte_index import find_spanning_edges
from tests.helpers import frame, get_physical_plan, rows, sort_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    values = np.array(list(fingerprints), np.uint64)
    left, right = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return zip(values[left].tolist(), values[right].tolist())


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(records):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in records]
    distinct = {value for _, value in fingerprints}
    components = connected_components(distinct, find_pairs_within_distance(distinct, 2))
    min_ids = {}
    for doc_id, value in sort_rows(fingerprints):
        min_ids.setdefault(components[value], doc_id)
    return sort_rows(
        (doc_id, f"{value:016x}", min_ids[components[value]])
        for doc_id, value in fingerprints
    )


def make_edge_case_fingerprints():
    """Build scattered values, a dense cluster, a long chain and values differing in only two bytes."""
    rng = random.Random(0)

    def flip_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    values = [0, 3, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    values += [
        flip_bits(values[5], rng.randint(1, 5), range(0, 64, 3)) for _ in range(400)
    ]
    values += [
        flip_bits(values[6], rng.randint(1, 9), range(48, 64)) for _ in range(150)
    ]
    for _ in range(60):
        values.append(flip_bits(values[-1], rng.choice([1, 2, 2, 2, 3])))
    return set(values)


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(0, 8), (1, 50), (2, 8), (2, 1024), (3, 300)]
)
def test_spanning_edges_give_same_components_as_brute_force(
    spark, max_distance, block_rows
):
    values = make_edge_case_fingerprints()
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()
    fingerprints_df = frame(spark, "fingerprint long", zip(signed)).coalesce(2)
    signed_edges = rows(find_spanning_edges(fingerprints_df, max_distance, block_rows))
    edges = [(src % 2**64, dst % 2**64) for src, dst in signed_edges]
    assert connected_components(values, edges) == connected_components(
        values, find_pairs_within_distance(values, max_distance)
    )


@pytest.mark.parametrize(
    "text", ["a", "A\x0bb", "É é\x1c x\xa0y z", "a b c a b c a b", "a b c d"]
)
def test_fingerprints_match_reference(text):
    assert simhash.compute_simhash(text.encode(), 3) % 2**64 == reference_fingerprint(
        text
    )


def test_edge_case_rows_are_assigned_to_expected_groups(odd_docs, any_size):
    groups = simhash.near_duplicate_groups(odd_docs, 3, 2)
    result = rows(groups.withColumn("fingerprint", simhash.as_hex("fingerprint")))
    assert result == expected_groups(EDGE_CASE_ROWS)


def test_deduplication_keeps_exactly_one_row_per_group(odd_docs, any_size):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs, 3, 2)
    assert deduplicated_df.columns == odd_docs.columns
    _, pre_shuffle_plan = get_physical_plan(deduplicated_df).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    dropped = {(3, ""), (4, " \n\t "), (7, generate_text(1, 80)), (None, None)}
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(
        set(EDGE_CASE_ROWS) - dropped
    )


def test_skewed_group_of_exact_and_near_duplicates_keeps_lowest_id(spark, as_if_large):
    text = generate_text(0, 1500)
    records = [(n, text if n % 2 else f"{text} {n}") for n in range(40)] + [
        (40, generate_text(1, 50))
    ]
    component_ids = {(component,) for *_, component in expected_groups(records)}
    assert len(component_ids) < 5
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, records), 3, 2)
    assert rows(deduplicated_df, "doc_id") == sorted(component_ids)


def test_empty_table_has_no_groups(no_docs):
    assert simhash.near_duplicate_groups(no_docs, 3, 2).collect() == []
    assert simhash.drop_near_duplicates(no_docs, 3, 2).collect() == []


def test_query_groups_every_sample_document(spark, data_dir, sample_texts):
    result = rows(queries.near_duplicate_groups(spark, data_dir))
    assert result == expected_groups(sample_texts.items())

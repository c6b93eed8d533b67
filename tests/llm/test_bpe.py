"""Test the token automaton against naive BPE, and the codec against the tokenizers library."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings

from duebook.llm import bpe, queries
from duebook.llm.bpe_automaton import compile_merges
from duebook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from duebook.llm.tokenizer import tokenizer_path
from duebook.llm.word_memo import ID_TYPE
from tests.helpers import frame, collect_in_order, get_physical_plan, rows, sort_rows
from tests.llm.corpus import EDGE_CASE_ROWS, reference_token_ids, library_tokenizer
from tests.llm.test_tokenizer import encode_texts, edge_case_texts

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def codec():
    return bpe.ByteBpe(tokenizer_path(BYTE_TOKENIZER))


def pack_ids(ids):
    return np.array(ids, ID_TYPE).tobytes()


def random_merges(seed):
    """Generate a vocabulary and merges over two letters, including self and unreachable merges."""
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 10:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) <= 5:
            merges.append((left, right))
            tokens.append(left + right)
    return (
        SINGLE_BYTE_VOCAB
        | {token: 256 + rank for rank, token in enumerate(tokens[2:])},
        merges,
    )


def reference_bpe_merge(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        index = 0
        while index < len(tokens) - 1:
            if (tokens[index], tokens[index + 1]) == pair:
                tokens[index : index + 2] = [b"".join(pair)]
            index += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_bpe(seed):
    vocabulary, merges = random_merges(seed)
    automaton = compile_merges(vocabulary, merges)
    for word in map(bytes, itertools.product(b"ab", repeat=8)):
        assert automaton.encode(word) == [
            vocabulary[t] for t in reference_bpe_merge(word, merges)
        ]
    candidate_tokens = [token for token in vocabulary if set(token) <= set(b"ab")]
    for tokens in itertools.product(candidate_tokens, repeat=3):
        is_canonical = list(tokens) == reference_bpe_merge(b"".join(tokens), merges)
        assert (
            automaton.accepts([vocabulary[token] for token in tokens]) == is_canonical
        )


def test_rejects_out_of_order_merges_and_unsupported_tokenizers():
    with pytest.raises(ValueError, match="merge 0"):
        compile_merges(
            SINGLE_BYTE_VOCAB | {b"ab": 256, b"abb": 257}, [(b"ab", b"b"), (b"a", b"b")]
        )
    with pytest.raises(ValueError, match="plain BPE"):
        bpe.ByteBpe(tokenizer_path(WORD_TOKENIZER))


@settings(max_examples=150, deadline=None)
@given(edge_case_texts)
def test_token_ids_match_reference_tokenizer(codec, texts):
    assert encode_texts(codec, texts) == [
        reference_token_ids(BYTE_TOKENIZER, text) for text in texts
    ]


def test_encoding_concatenated_tokens_matches_reference_tokenizer(codec):
    rng = random.Random(0)
    reference_tokenizer = library_tokenizer(BYTE_TOKENIZER)
    texts = reference_tokenizer.decode_batch(
        [rng.choices(range(50_256), k=4) for _ in range(5000)]
    )
    words = [text.replace(" ", "") for text in texts]
    assert encode_texts(codec, words) == [
        reference_token_ids(BYTE_TOKENIZER, word) for word in words
    ]


def test_edge_case_rows_round_trip_without_shuffle(odd_docs, codec):
    result_df = bpe.decode(bpe.encode(odd_docs, codec), codec)
    assert rows(result_df, "doc_id", "ids", "decoded", "rank") == sort_rows(
        (
            doc_id,
            pack_ids(reference_token_ids(BYTE_TOKENIZER, text)),
            text or "",
            "kept",
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_decoding_malformed_unknown_and_null_ids_matches_reference_tokenizer(
    spark, codec
):
    id_lists = [[165, 50_256, 64], [10**6, 64], [8582, 246], []]
    ids_df = frame(
        spark, "ids binary", [*((pack_ids(ids),) for ids in id_lists), (None,)]
    )
    reference_tokenizer = library_tokenizer(BYTE_TOKENIZER)
    expected = [
        (reference_tokenizer.decode(ids, skip_special_tokens=False),)
        for ids in [*id_lists, []]
    ]
    assert (
        collect_in_order(bpe.decode(ids_df.coalesce(1), codec), "decoded") == expected
    )


def test_round_trip_handles_empty_input(no_docs, codec):
    assert bpe.round_trip(no_docs, codec).collect() == []


def test_round_trip_query_hashes_every_sample_document(spark, data_dir, sample_texts):
    def make_expected_row(doc_id, text):
        ids = reference_token_ids(BYTE_TOKENIZER, text)
        digests = (
            hashlib.sha256(value).hexdigest()
            for value in (pack_ids(ids), text.encode())
        )
        return doc_id, len(ids), *digests

    result = rows(queries.bpe_round_trip(spark, data_dir))
    assert result == sorted(itertools.starmap(make_expected_row, sample_texts.items()))

"""Test that packed chunks cover both documents and sequences without gaps or overlaps."""

import zlib

import numpy as np
import pytest

from duebook.llm import packing, queries
from duebook.llm.queries import END_ID, WORD_TOKENIZER
from duebook.llm.tokenizer import Tokenizer, tokenizer_path
from duebook.llm.word_memo import ID_TYPE
from tests.helpers import collect_in_order, session_settings, sort_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, reference_token_ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(tokenizer_path(WORD_TOKENIZER))


def expected_token_ids(text):
    return [*reference_token_ids(WORD_TOKENIZER, text), END_ID]


def sort_and_assert_contiguous(chunks_df, sequence_length):
    """Return the chunks in sequence order, asserting that there are no gaps or overlaps."""
    sorted_chunks = chunks_df.orderBy("sequence_id", "offset").collect()
    position = 0
    for chunk in sorted_chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(position, sequence_length)
        assert 0 < chunk.length <= sequence_length - chunk.offset
        position += chunk.length
    return sorted_chunks


def test_edge_case_documents_can_be_reconstructed_from_chunks(
    spark, odd_docs, tokenizer
):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        chunks_df = packing.pack(odd_docs, tokenizer, 50, END_ID)
    reconstructed = []
    for chunk in sort_and_assert_contiguous(chunks_df, 50):
        if chunk.start == 0:
            reconstructed.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(np.frombuffer(chunk.ids, ID_TYPE).tolist())
    expected = [
        (doc_id, len(expected_token_ids(text)), expected_token_ids(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(reconstructed) == sort_rows(expected)


@pytest.mark.parametrize(("last_text", "padding"), [("d e", 5), ("d e f", 0)])
def test_pads_last_sequence_only_if_length_is_not_power_of_two(
    spark, tokenizer, last_text, padding
):
    texts = ["a b c d e", "b", last_text]
    chunks_df = packing.pack(
        documents(spark, list(enumerate(texts)), 1), tokenizer, 8, END_ID
    )
    full_sequence, last_sequence = (
        packing.assemble_sequences(chunks_df, 8, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert np.frombuffer(full_sequence.ids, ID_TYPE).tolist() == expected_token_ids(
        texts[0]
    ) + expected_token_ids(texts[1])
    assert [tuple(boundary) for boundary in full_sequence.boundaries] == [
        (0, 6, 0, 0),
        (6, 2, 1, 0),
    ]
    assert (
        np.frombuffer(last_sequence.ids, ID_TYPE).tolist()
        == expected_token_ids(last_text) + [7] * padding
    )


def test_empty_input_produces_no_chunks(no_docs, tokenizer):
    assert collect_in_order(packing.pack(no_docs, tokenizer, 8, END_ID)) == []


def test_query_packs_every_sample_document(spark, data_dir, sample_texts):
    remaining_ids = {
        doc_id: expected_token_ids(text) for doc_id, text in sample_texts.items()
    }
    for chunk in sort_and_assert_contiguous(
        queries.packed_pieces(spark, data_dir), 4096
    ):
        ids = remaining_ids[chunk.doc_id]
        assert chunk.start + len(ids) == chunk.doc_tokens
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids[: chunk.length], ID_TYPE).tobytes()
        )
        del ids[: chunk.length]
    assert not any(remaining_ids.values())

"""Tests that per-word encoding exactly matches the tokenizer libraries' full-text encoding."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from duebook.llm.tokenizer import Tokenizer, tokenizer_path
from duebook.llm.word_memo import ID_TYPE, CachedWordEncoder
from tests.llm.corpus import reference_token_ids

WHITE_SPACE = [char for char in map(chr, range(0x3001)) if char.isspace()]
EDGE_CASE_FRAGMENTS = [
    *WHITE_SPACE,
    *"   \n\naaAsStd19.,'|<>=_éΣİ日😀\x00\u0301\u0338\u180e\u200b",
    *["'ll", "'re", "the", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=20),
    max_size=20,
)


def encode_texts(encoder, texts):
    packed = encoder.encode(pa.array([text.encode() for text in texts], pa.binary()))
    return [np.frombuffer(ids, ID_TYPE).tolist() for ids in packed.to_pylist()]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def named_tokenizer(request):
    return request.param, Tokenizer(tokenizer_path(request.param))


@settings(max_examples=150, deadline=None)
@given(edge_case_texts)
def test_per_word_encoding_matches_full_text_encoding(named_tokenizer, texts):
    name, tokenizer = named_tokenizer
    assert encode_texts(tokenizer, texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_word_cache_avoids_reencoding_and_stays_correct_after_eviction():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return [[len(word)] for word in words]

    encoder = CachedWordEncoder(encode_as_lengths, max_bytes=200)
    for i in range(30):
        rare_word = "x" * (i + 1)
        assert encode_texts(encoder, [f"usual {rare_word}", "", "usual"]) == [
            [5, i + 2],
            [],
            [5],
        ]
    assert cache_misses.count("usual") == 1
    encode_texts(encoder, [" " + "x" * 20])
    assert cache_misses.count(" " + "x" * 20) == 2


def test_different_pre_tokenizer_falls_back_to_full_text_without_truncation(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    reference_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
    expected = reference_tokenizer.encode(
        "one, two, three", add_special_tokens=False
    ).ids
    reference_tokenizer.enable_truncation(2)
    reference_tokenizer.save(str(tmp_path / "other.json"))
    assert encode_texts(
        Tokenizer(str(tmp_path / "other.json")), ["one, two, three"]
    ) == [expected]


def test_sentencepiece_model_matches_library_output():
    path = tokenizer_path("piece_bpe_32k.model")
    texts = ["", "  two  words\n", "日本 <s>"]
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert encode_texts(Tokenizer(path), texts) == expected

"""Tests for token counts against the tokenizer libraries, and for cache contents after each run."""

import pytest
import sentencepiece
from pyspark.sql import functions as F

from duebook.llm import queries
from duebook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from duebook.llm.token_counts import count_tokens, read_cache
from duebook.llm.tokenizer import Tokenizer, tokenizer_path
from tests.helpers import rows, sort_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, reference_token_ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture
def cache(tmp_path):
    return str(tmp_path / "cache")


def expected_counts(records, tokenizer_name=BYTE_TOKENIZER):
    return sort_rows(
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(tokenizer_name, text)),
        )
        for doc_id, text in records
    )


def test_counts_edge_case_rows_and_caches_each_distinct_text_once(
    spark, odd_docs, tokenizer, cache, any_size
):
    assert rows(count_tokens(odd_docs, tokenizer, cache)) == expected_counts(
        EDGE_CASE_ROWS
    )
    assert read_cache(spark, cache).count() == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )


def test_reuses_cached_counts_and_appends_only_cache_misses(
    spark, tokenizer, cache, any_size
):
    count_tokens(documents(spark, [(1, "seen before")]), tokenizer, f"{cache}-first")
    # An impossible sentinel count, stored twice, proves that the result comes from the cache.
    sentinel_df = read_cache(spark, f"{cache}-first").withColumn(
        "n_tokens", F.lit(99).cast("long")
    )
    sentinel_df.union(sentinel_df).write.parquet(cache)

    docs = documents(spark, [(2, "seen before"), (3, "new"), (4, "new")])
    for _ in range(2):
        assert rows(count_tokens(docs, tokenizer, cache)) == [
            (2, 11, 99),
            (3, 3, 1),
            (4, 3, 1),
        ]
        assert rows(read_cache(spark, cache), "n_tokens") == [(1,), (99,), (99,)]


def test_shared_cache_isolates_counts_by_tokenizer(spark, tokenizer, cache):
    records = [(1, "Two  words\n"), (2, " Two words")]
    docs = documents(spark, records)
    assert rows(count_tokens(docs, tokenizer, cache)) == expected_counts(records)
    whitespace_insensitive_tokenizer = Tokenizer(tokenizer_path(WORD_TOKENIZER))
    counts = count_tokens(docs, whitespace_insensitive_tokenizer, cache)
    assert rows(counts) == expected_counts(records, WORD_TOKENIZER)
    assert read_cache(spark, cache).count() == 3

    path = tokenizer_path("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    counts = rows(count_tokens(docs, Tokenizer(path), cache), "doc_id", "n_tokens")
    assert counts == [(doc_id, len(processor.encode(text))) for doc_id, text in records]


def test_empty_table_has_no_counts(no_docs, tokenizer, cache):
    assert count_tokens(no_docs, tokenizer, cache).collect() == []


def test_query_counts_tokens_for_every_sample_document(spark, data_dir, sample_texts):
    expected = [(*row, row[-1] > 1024) for row in expected_counts(sample_texts.items())]
    assert rows(queries.token_counts(spark, data_dir)) == expected

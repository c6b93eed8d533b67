"""End-to-end tests for the corpus CLI commands. The secret key and URLs are synthetic."""

from itertools import count

import pytest
from pyspark.sql import DataFrame

from duebook.llm import cli
from duebook.llm.queries import BYTE_TOKENIZER
from duebook.llm.tokenizer import tokenizer_path
from tests.helpers import frame, rows, sort_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.llm.test_language_id import LABELLED_DOCUMENTS


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that saves DataFrame arguments, runs a command and reads its output."""
    table_paths = (f"{tmp_path}/table-{index}" for index in count())

    def to_cli_arg(value):
        if not isinstance(value, DataFrame):
            return str(value)
        value.write.parquet(path := next(table_paths))
        return path

    def run_command(command, source, *options):
        output_path = next(table_paths)
        cli.main([command, to_cli_arg(source), output_path, *map(to_cli_arg, options)])
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture
def tokenizer():
    return "--tokenizer", tokenizer_path(BYTE_TOKENIZER)


def test_languages_trains_on_separate_labelled_table(spark, run):
    docs_df = documents(spark, [(1, generate_text(900, 80, "de")), (2, None)])
    predictions_df = run(
        "languages", docs_df, "--labelled", documents(spark, LABELLED_DOCUMENTS)
    )
    assert rows(predictions_df, "doc_id", "lang_pred") == [(1, "de"), (2, "und")]


def test_commands_can_be_chained(spark, run):
    text_with_secret = "see token=k3Jd8sLq0Zx7Vb2N here"
    deduplicated_df = run(
        "deduplicate",
        documents(spark, [(2, text_with_secret), (1, text_with_secret), (3, "clean")]),
    )
    expected = [(1, "see token=[REDACTED] here"), (3, "clean")]
    assert rows(run("redact", deduplicated_df), "doc_id", "text") == expected


def test_judge_urls_reads_site_rules_from_options(spark, run):
    urls = ["http://a.example/", "http://a.example/ads/1", "http://b.example/"]
    pages_df = frame(spark, "url string", zip(urls))
    label_schema = "url string, blocked boolean"
    rule_args = "--allow", "A.example", "--block", "a.example/ads/"
    verdicts_df = run(
        "judge-urls", pages_df, "--labelled", frame(spark, label_schema, []), *rule_args
    )
    expected = zip(
        urls, ["a.example/", "a.example/ads/", None], ["allow", "block", "allow"]
    )
    assert rows(verdicts_df, "url", "rule", "verdict") == list(expected)


def test_encode_decode_round_trip(spark, run, tokenizer):
    encoded_df = run("encode", documents(spark, EDGE_CASE_ROWS), *tokenizer)
    assert "text" not in encoded_df.columns
    expected = sort_rows((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    assert rows(run("decode", encoded_df, *tokenizer), "doc_id", "text") == expected


def test_packed_length_equals_token_count_plus_end_token(
    spark, run, tokenizer, tmp_path
):
    docs_df = documents(spark, [(1, generate_text(1, 80))])
    num_tokens = len(reference_token_ids(BYTE_TOKENIZER, generate_text(1, 80)))
    counts_df = run("count", docs_df, *tokenizer, "--cache", tmp_path / "cache")
    assert rows(counts_df, "n_tokens") == [(num_tokens,)]
    sequences_df = run(
        "pack", docs_df, *tokenizer, "--length", num_tokens - 2, "--end-id", 0
    )
    assert rows(sequences_df, "sequence_id", "n_tokens") == [
        (0, num_tokens - 2),
        (1, 3),
    ]


def test_shard_writes_whole_documents_to_partition_directories(spark, run):
    records = [(doc_id, f"text {doc_id}") for doc_id in range(10)]
    shards_df = run("shard", documents(spark, records), "--shards", 2)
    assert rows(shards_df, "doc_id", "text") == records
    assert rows(shards_df.groupBy("shard").count()) == [(0, 5), (1, 5)]
    assert all("/shard=" in path for path in shards_df.inputFiles())


@pytest.mark.parametrize(("verb", "best"), [("top-products", 2), ("neighbours", 1)])
def test_vector_search_reads_queries_from_separate_table(spark, run, verb, best):
    schema = "vec_id long, embedding array<double>"
    vectors_df = frame(spark, schema, [(1, [1.5]), (2, [9.0])])
    queries_df = frame(spark, schema, [(7, [1.0])])
    assert rows(
        run(verb, vectors_df, "--queries", queries_df, "-k", 1), "query_id", "vec_id"
    ) == [(7, best)]


def test_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "kept").write_text("")
    with pytest.raises(SystemExit):
        cli.main(["redact", f"{tmp_path}/absent", str(tmp_path)])
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]

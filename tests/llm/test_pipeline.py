"""Test that the packed sequences reflect every pipeline stage. The secret key is synthetic."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from duebook.llm.queries import END_ID, WORD_TOKENIZER
from duebook.llm.word_memo import ID_TYPE
from duebook.sources.scratch import materialize
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_language_id import LABELLED_DOCUMENTS


def test_packed_output_is_language_filtered_deduplicated_and_redacted(spark, tmp_path):
    long_text = generate_text(100, 3000)
    secret_template = generate_text(101, 50) + ' token = "%s" the end'
    injected_records = [
        (100, long_text, "en"),
        (101, long_text.upper(), "en"),
        (102, f"{long_text} more", "en"),
        (103, "1234 5678", "en"),
        (104, None, "en"),
        (105, secret_template % "k3Jd8sLq0Zx7Vb2Nm5Tg", "en"),
    ]
    documents(spark, LABELLED_DOCUMENTS + injected_records).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    token_ids_by_doc = defaultdict(list)
    for doc_id, _, ids in rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids"
    ):
        token_ids_by_doc[doc_id] += np.frombuffer(ids, ID_TYPE).tolist()

    expected_texts = {doc_id: text for doc_id, text, _ in LABELLED_DOCUMENTS}
    expected_texts |= {100: long_text, 105: secret_template % "[REDACTED]"}
    assert token_ids_by_doc == {
        i: [*reference_token_ids(WORD_TOKENIZER, text), END_ID]
        for i, text in expected_texts.items()
    }


def test_stages_preserve_schema_for_edge_case_documents(spark):
    labelled_records = [
        (*row, "en") for row in [*EDGE_CASE_ROWS, (50, "the key 0123456789abcdef")]
    ]
    docs_df = source_df = with_conflicting_columns(documents(spark, labelled_records))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == source_df.dtypes
    assert rows(docs_df, "doc_id") == [
        (-9,),
        (1,),
        (1,),
        (5,),
        (6,),
        (8,),
        (50,),
        (None,),
    ]
    assert all(len(text) == length for text, length in rows(docs_df, "text", "n_chars"))
    assert pack(spark, docs_df, "").where("start = 0").count() == 8


def test_empty_corpus_produces_no_sequences(spark, no_docs, tmp_path, monkeypatch):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline", str(tmp_path), f"{tmp_path}/sequences"]
    )
    corpus_pipeline.main()
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert sequences_df.isEmpty() and "boundaries" in sequences_df.columns

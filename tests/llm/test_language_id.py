"""Test byte network numerics, and language identification on held-out and edge-case documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duebook.llm import byte_network, language_id, queries
from tests.helpers import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_DOCUMENTS = [
    (n, generate_text(n, 40, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [
        (None, None, "xx"),
        (100, "12345", "yy"),
        (101, "unlabelled", None),
    ]
    return language_id.train(
        with_conflicting_columns(
            documents(spark, LABELLED_DOCUMENTS + invalid_examples)
        ),
        steps=100,
    )


def weights_equal(model_a, model_b):
    return all(map(np.array_equal, model_a.network, model_b.network))


def test_windows_cover_every_byte_of_every_text():
    texts = [b"", b"a", b"B" * 128, generate_text(0, 100).encode()]
    reconstructed = [b""] * len(texts)
    for text_indices, windows in byte_network.iter_windows(pa.array(texts), at_once=3):
        for text_index, window in zip(
            text_indices, windows[:, : byte_network.WINDOW_BYTES]
        ):
            reconstructed[text_index] += bytes(window[window < 256].tolist())
    assert reconstructed == [text.lower() for text in texts]


def test_gradients_agree_with_finite_differences():
    texts = pa.array([generate_text(n, 8).encode() for n in range(4)])
    labels = np.array([0, 1, 2, 1])
    trained = byte_network.fit(texts, labels, filters_per_width=2, steps=2)
    network = byte_network.ByteNetwork(
        *(weights.astype(np.float64) for weights in trained)
    )
    ((_, windows),) = byte_network.iter_windows(texts)

    def compute_loss():
        return -np.log(network.classify(texts)[range(4), labels]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        weights[index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(0, 2000, 'fr')} {generate_text(0, 6000, 'de')}"
    (prediction,) = language_id.identify_languages(
        documents(spark, [(1, text)]), model
    ).collect()
    assert prediction.lang_pred == "de" and 0.6 < prediction.score < 0.9


def test_classifies_edge_case_rows_without_shuffle(odd_docs, model):
    predictions_df = language_id.identify_languages(odd_docs, model)
    assert model.languages == ("de", "en", "fr")
    assert (
        predictions_df.columns == odd_docs.columns
        and "Exchange" not in get_physical_plan(predictions_df)
    )
    results = rows(predictions_df, "text", "lang_pred", "score")
    assert len(results) == len(EDGE_CASE_ROWS)
    for text, lang, score in results:
        if (text or "").strip():
            assert lang in model.languages and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_filters_out_texts_without_letters_or_dominant_language(spark, model):
    mixed_text = " ".join(generate_text(0, 300, lang) for lang in SYLLABLES)
    docs_df = documents(
        spark, [(1, generate_text(7, 20)), (2, "12 € 😀"), (3, mixed_text), (4, None)]
    )
    filtered_df = language_id.filter_by_language_score(
        with_conflicting_columns(docs_df), model, min_score=0.6
    )
    assert rows(filtered_df, "doc_id", "score") == [(1, "kept")]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_predicts_undetermined_without_training_labels(odd_docs, no_docs, model):
    for unlabelled_df in (odd_docs, no_docs):
        predictions_df = language_id.identify_languages(
            odd_docs, language_id.train(unlabelled_df)
        )
        assert set(rows(predictions_df, "lang_pred", "score")) == {("und", 0)}
    assert language_id.identify_languages(no_docs, model).collect() == []


def test_sampled_training_is_invariant_to_row_order_and_duplicates(spark):
    model_a, model_b = (
        language_id.train(
            documents(spark, records, partitions), max_examples=9, steps=5
        )
        for records, partitions in (
            (LABELLED_DOCUMENTS, 1),
            (LABELLED_DOCUMENTS[::-1] + LABELLED_DOCUMENTS[:1] * 2000, 5),
        )
    )
    assert weights_equal(model_a, model_b)


def test_held_out_documents_do_not_leak_into_training(spark):
    docs_df = documents(spark, LABELLED_DOCUMENTS)
    held_out_override = F.when(queries.is_held_out(), "zz")
    corrupted_df = docs_df.withColumns(
        {name: held_out_override.otherwise(docs_df[name]) for name in ("text", "lang")}
    )
    assert weights_equal(
        queries.train_language_model(docs_df),
        queries.train_language_model(corrupted_df),
    )


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    true_labels = dict(
        rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "lang")
    )
    predictions = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )

"""Document-level language identification with a byte-level convolutional network."""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm import byte_network
from duebook.llm.workers import map_arrow_batches, to_utf8

log = logging.getLogger(__name__)

UNDETERMINED = "und"
EXCERPT_CHARACTERS = 1024

_HASH_BUCKETS = 2**48
# Rows sampled per language, as a multiple of its quota. Bounds the excerpts shuffled to one task.
_OVERSAMPLING = 4


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and a network of a few thousand weights (``None`` if there are no labels)."""

    languages: tuple[str, ...]
    network: byte_network.ByteNetwork | None


def train(
    labelled: DataFrame,
    *,
    max_examples: int = 8000,
    filters_per_width: int = 16,
    steps: int = 600,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Args:
        max_examples: maximum size of the training sample collected to the driver, split equally
            across languages. An example is an excerpt of up to 1,024 characters from anywhere in a
            text. Texts and excerpt offsets are both chosen by a hash of the text, so duplicates
            count once and row order does not matter.
        filters_per_width: increase this, and ``steps``, for many or closely related languages.
    """
    valid_docs = labelled.select("text", F.col("lang").cast("string")).dropna(
        subset="lang"
    )
    examples = dict(sorted(_sample_by_language(valid_docs, max_examples).items()))
    if not examples:
        log.warning(
            "no text has both a language and a letter, so all will be undetermined"
        )
        return LanguageModel((), None)
    texts = pa.array(
        [text.encode() for excerpts in examples.values() for text in excerpts]
    )
    labels = np.repeat(
        np.arange(len(examples)), [len(excerpts) for excerpts in examples.values()]
    )
    return LanguageModel(
        tuple(examples), byte_network.fit(texts, labels, filters_per_width, steps)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, computed over all windows of each ``text``.

    The score approximates the fraction of the text in the predicted language, regardless of length.
    Ties go to the language that sorts first. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if the model had no training examples. Duplicate rows get the same
    result, and an empty input returns no rows. Existing ``lang_pred`` and ``score`` columns are
    overwritten, and all other columns are preserved.
    """
    scored = docs.select(
        F.struct("*").alias("row"), _predict_language(docs, model).alias("guess")
    )
    row = F.col("row")
    for name in ("lang_pred", "score"):
        row = row.withField(name, F.col("guess")[name])
    return scored.select(row.alias("row")).select("row.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows, unchanged, whose ``text`` scores at least ``min_score`` for a known language."""
    scored = docs.select(
        F.struct("*").alias("row"), _predict_language(docs, model).alias("guess")
    )
    is_confident = (F.col("guess.lang_pred") != UNDETERMINED) & (
        F.col("guess.score") >= min_score
    )
    return scored.where(is_confident).select("row.*")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model.network is None:
        return undetermined

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.network.classify(texts)
        lang_pred = pa.array(model.languages).take(probabilities.argmax(axis=1))
        score = pa.array(np.minimum(probabilities.max(axis=1), 1.0))
        return pa.StructArray.from_arrays([lang_pred, score], ["lang_pred", "score"])

    return_type = "struct<lang_pred: string, score: double>"
    prediction = map_arrow_batches(
        docs.sparkSession, predict, to_utf8("text"), return_type
    )
    return F.when(_has_letter("text"), prediction).otherwise(undetermined)


def _has_letter(column: str) -> Column:
    return F.col(column).rlike(r"\p{L}")


def _sample_by_language(labelled: DataFrame, max_examples: int) -> dict[str, list[str]]:
    """Sample excerpts from the distinct texts with the lowest hashes in each language.

    A hash threshold derived from the label counts keeps the shuffle close to the sample size. The
    threshold is raised only for languages that fall short of their quota because of duplicates.
    """
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    lang_counts = dict(counts.limit(max_examples).collect())
    quota = max_examples // max(len(lang_counts), 1)
    sample_size, examples = _OVERSAMPLING * quota, {}
    while lang_counts:
        examples |= _sample_lowest_hashes(labelled, lang_counts, sample_size, quota)
        lang_counts = {
            lang: count
            for lang, count in lang_counts.items()
            if count > sample_size and len(examples.get(lang, ())) < quota
        }
        sample_size *= _OVERSAMPLING
    return examples


def _sample_lowest_hashes(
    labelled: DataFrame, lang_counts: dict[str, int], sample_size: int, quota: int
) -> dict[str, list[str]]:
    thresholds = [
        min(_HASH_BUCKETS * sample_size // count, _HASH_BUCKETS)
        for count in lang_counts.values()
    ]
    threshold_table = pa.table({"lang": list(lang_counts), "cut_off": thresholds})
    num_offsets = F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(0)) + 1
    excerpt = F.substring("text", F.col("draw") % num_offsets + 1, EXCERPT_CHARACTERS)
    bottom_k = F.slice(
        F.sort_array(F.collect_set(F.struct("draw", "excerpt"))), 1, quota
    )
    return dict(
        labelled.join(
            F.broadcast(labelled.sparkSession.createDataFrame(threshold_table)), "lang"
        )
        .withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(_HASH_BUCKETS)))
        .where((F.col("draw") < F.col("cut_off")) & _has_letter("text"))
        .withColumn("excerpt", F.make_valid_utf8(excerpt))
        .groupBy("lang")
        .agg(bottom_k["excerpt"])
        .collect()
    )

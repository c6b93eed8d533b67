"""Pipeline that turns raw documents into training sequences.

Filters by language, removes near duplicates, redacts secrets and packs the remaining documents.
Each stage's output is materialized as Parquet before the next stage reads it.

No stage truncates long texts, and empty input produces empty output. Every stage except the last
preserves its input columns, including extra columns of any name.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import language_id, packing, queries, secret_scan, simhash
from duebook.session import build_session
from duebook.sources.scratch import materialize, release_materialized

# Approximate minimum fraction of a document that must be in its dominant language.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no clearly dominant known language.

    Null and empty texts are dropped. A null ``lang`` only excludes a row from the training sample.
    Duplicate rows are either all kept or all dropped.
    """
    return language_id.filter_by_language_score(
        docs, queries.train_language_model(docs), MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Exactly one row is kept, even with duplicate ids or rows. Null ids sort last, and null or empty
    texts form a single cluster.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and update ``n_chars`` for modified texts.

    No rows are dropped. Null texts, empty texts and texts without secrets are unchanged.
    """
    redacted_df = secret_scan.redact_secrets(
        docs.select(F.struct("*").alias("row"), "text")
    )
    new_length = F.when(F.col("text") != F.col("row.text"), F.length("text"))
    row = F.col("row").withField("text", F.col("text"))
    row = row.withField("n_chars", new_length.otherwise(F.col("row.n_chars")))
    return redacted_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' tokens into training sequence chunks.

    Every row is packed, including duplicates. A null or empty text yields only the end token id.
    """
    return queries.build_training_chunks(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_df = materialize(stage(spark, docs, sf_dir), name)
        release_materialized(docs)
        docs = result_df
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the assembled training sequences."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    options = parser.parse_args()
    chunks_df = run(build_session(), options.data_dir)
    sequences_df = packing.assemble_sequences(
        chunks_df, queries.SEQUENCE_LENGTH, pad_id=queries.END_ID
    )
    sequences_df.write.parquet(options.output)


if __name__ == "__main__":
    main()

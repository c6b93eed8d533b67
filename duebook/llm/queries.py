"""Queries that run the corpus operators on full input tables with production settings.

Each query takes a SparkSession and a directory containing the Parquet tables ``documents``,
``embeddings`` and ``pages``. Large outputs, such as token ids, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import (
    approximate_search,
    bpe,
    exact_search,
    language_id,
    packing,
    secret_scan,
    sharding,
    simhash,
    url_filter,
)
from duebook.llm.token_counts import count_tokens
from duebook.llm.tokenizer import Tokenizer, tokenizer_path
from duebook.llm.url_filter import ALLOW, BLOCK, Rule
from duebook.llm.word_memo import ID_BYTES
from duebook.llm.workers import repartition_small_table
from duebook.sources.scratch import materialize, create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 2
TOKEN_LIMIT = 1024
SHARDS = 16
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning a small table for compute-heavy text processing."""
    return repartition_small_table(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Flag the 25% of ids excluded from model training. A null id is not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Train a language identification model on the documents that are not held out."""
    return language_id.train(docs.where(~is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    predictions = language_id.identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into training sequence chunks, each with its token ids and their CRC."""
    tokenizer = Tokenizer(tokenizer_path(WORD_TOKENIZER))
    chunks = packing.pack(docs, tokenizer, SEQUENCE_LENGTH, END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_training_chunks(read_documents(spark, data_dir)).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    codec = bpe.ByteBpe(tokenizer_path(BYTE_TOKENIZER))
    return bpe.round_trip(read_documents(spark, data_dir), codec).select(
        "doc_id",
        (F.octet_length("bpe.ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("bpe.ids", 256).alias("ids_sha256"),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top 5 other vectors by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % 50 == 0)
    return exact_search.top_inner_products(vectors, queries, k=5, scale=256)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards of nearly equal byte size.

    The manifest does not need the texts, so only their sizes and digests go through the sort.
    """
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        sharding.text_digest("text").alias("digest"),
    )
    sharded = sharding.assign_shards(
        materialize(doc_metadata, "document-sizes"),
        SHARDS,
        F.col("size"),
        ["digest", "doc_id"],
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the pattern-based ones.

    A pattern's span covers the full match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(
        read_documents(spark, data_dir), whole_assignments=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def classify_pages(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model trained on labelled URLs."""
    classified = url_filter.classify_urls(
        pages, url_filter.train(labelled_urls), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. Pass ``cache_dir`` to reuse counts across runs."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        Tokenizer(tokenizer_path(BYTE_TOKENIZER)),
        cache_dir or create_scratch_folder(spark, "token-cache"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn("fingerprint", simhash.as_hex("fingerprint"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, find 10 approximate nearest neighbours using 1-bit quantisation."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % 100 == 0)
    return approximate_search.nearest_neighbours(vectors, queries, k=10)

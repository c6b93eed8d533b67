"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from duebook.llm import (
    approximate_search,
    bpe,
    exact_search,
    language_id,
    packing,
    queries,
    secret_scan,
    sharding,
    simhash,
    url_filter,
)
from duebook.llm.token_counts import count_tokens
from duebook.llm.tokenizer import Tokenizer
from duebook.llm.url_filter import ALLOW, BLOCK, Rule
from duebook.llm.workers import repartition_small_table
from duebook.session import build_session
from duebook.sources import files

_SITE_ARGUMENT = {
    "action": "append",
    "default": [],
    "metavar": "HOST[/PATH]",
    "help": "may be repeated",
}

ARGUMENTS = {
    "source": {"help": "Parquet file or folder to read"},
    "output": {"help": "new folder for the result"},
    "--labelled": {"required": True, "help": "Parquet file or folder to learn from"},
    "--queries": {
        "required": True,
        "help": "Parquet file or folder of the vectors to search for",
    },
    "--tokenizer": {"required": True, "help": "path of the tokenizer file"},
    "--cache": {"required": True, "help": "folder that keeps counts from run to run"},
    "--allow": _SITE_ARGUMENT,
    "--block": _SITE_ARGUMENT,
    "--shingle-words": {"type": int, "default": queries.SHINGLE_WORDS},
    "--max-distance": {
        "type": int,
        "default": queries.MAX_HAMMING_DISTANCE,
        "help": "in bits",
    },
    "--length": {
        "type": int,
        "default": queries.SEQUENCE_LENGTH,
        "help": "tokens in a sequence",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "follows each document, and pads",
    },
    "--shards": {"type": int, "default": queries.SHARDS},
    "--scale": {"type": float, "default": 256, "help": "quantisation steps per unit"},
    "-k": {"type": int, "default": 10, "help": "matches for each query"},
}


def _identify_languages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Predict each text's language with a model trained on labelled text and lang columns."""
    labelled = docs.sparkSession.read.parquet(options.labelled)
    return language_id.identify_languages(docs, language_id.train(labelled))


def _deduplicate(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return simhash.drop_near_duplicates(
        docs, options.shingle_words, options.max_distance
    )


def _redact(docs: DataFrame, _: Namespace) -> DataFrame:
    """Replace the secrets in each text with a placeholder."""
    return secret_scan.redact_secrets(docs)


def _classify_urls(pages: DataFrame, options: Namespace) -> DataFrame:
    """Allow or block each URL by rule, else by a model trained on url and blocked columns."""
    rules = [
        Rule(verdict, host.lower(), f"/{path}")
        for verdict, sites in ((BLOCK, options.block), (ALLOW, options.allow))
        for host, _, path in (site.partition("/") for site in sites)
    ]
    model = url_filter.train(pages.sparkSession.read.parquet(options.labelled))
    return url_filter.classify_urls(pages, model, rules)


def _encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Replace each text with its byte-level BPE ids."""
    return bpe.encode(docs, bpe.ByteBpe(options.tokenizer)).drop("text")


def _decode(encoded: DataFrame, options: Namespace) -> DataFrame:
    """Replace byte-level BPE ids with the decoded text."""
    decoded = bpe.decode(encoded, bpe.ByteBpe(options.tokenizer))
    return decoded.drop("ids", "text").withColumnRenamed("decoded", "text")


def _count_tokens(docs: DataFrame, options: Namespace) -> DataFrame:
    """Count each document's tokens, encoding only uncached texts."""
    return count_tokens(docs, Tokenizer(options.tokenizer), options.cache)


def _pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Pack the documents into training sequences."""
    chunks = packing.pack(
        docs, Tokenizer(options.tokenizer), options.length, options.end_id
    )
    return packing.assemble_sequences(chunks, options.length, pad_id=options.end_id)


def _shard(docs: DataFrame, options: Namespace) -> DataFrame:
    """Shuffle the documents and split them into shard folders of nearly equal size in bytes."""
    sort_keys = [sharding.text_digest("text"), "doc_id"]
    return sharding.assign_shards(
        docs, options.shards, sharding.text_size("text"), sort_keys
    )


def _find_top_inner_products(vectors: DataFrame, options: Namespace) -> DataFrame:
    """Find the exact top-k vectors for each query by quantised inner product."""
    query_vectors = vectors.sparkSession.read.parquet(options.queries)
    return exact_search.top_inner_products(
        vectors, query_vectors, options.k, options.scale
    )


def _find_neighbours(vectors: DataFrame, options: Namespace) -> DataFrame:
    """Find the approximate nearest neighbours of each query."""
    query_vectors = vectors.sparkSession.read.parquet(options.queries)
    return approximate_search.nearest_neighbours(vectors, query_vectors, options.k)


COMMANDS: dict[
    str, tuple[Callable[[DataFrame, Namespace], DataFrame], Sequence[str]]
] = {
    "languages": (_identify_languages, ("--labelled",)),
    "deduplicate": (_deduplicate, ("--shingle-words", "--max-distance")),
    "redact": (_redact, ()),
    "judge-urls": (_classify_urls, ("--labelled", "--allow", "--block")),
    "encode": (_encode, ("--tokenizer",)),
    "decode": (_decode, ("--tokenizer",)),
    "count": (_count_tokens, ("--tokenizer", "--cache")),
    "pack": (_pack, ("--tokenizer", "--length", "--end-id")),
    "shard": (_shard, ("--shards",)),
    "top-products": (_find_top_inner_products, ("--queries", "-k", "--scale")),
    "neighbours": (_find_neighbours, ("--queries", "-k")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the output folder already exists."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if files.exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    result = options.run(
        repartition_small_table(spark.read.parquet(options.source)), options
    )
    if options.run is _shard:
        sharding.write_shards(result, options.output)
    else:
        result.write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m duebook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in ("source", "output", *arguments):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser

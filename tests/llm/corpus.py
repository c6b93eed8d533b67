"""Small test corpora. All texts, vectors and credentials in them are synthetic."""

import random
from collections.abc import Sequence
from functools import cache

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.tokenizer import tokenizer_path
from tests.helpers import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key size group part rank offset shard slot count score place serial fingerprint ids "
    "content n_tokens secrets token encoding guess lang_pred draw host rule verdict a.b a`b"
).split()

SYLLABLES = {
    "en": "th the ing er an ou wh ly ed sh".split(),
    "de": "sch ein ung ü ch tz keit ß ge ach".split(),
    "fr": "é è eau que ou ç ment aux oi ê".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


# Null, empty, blank and very long texts, duplicate rows, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 80)),
    (1, generate_text(1, 80)),
    (1, generate_text(2, 60)),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, generate_text(3, 40_000)),
    (6, "x" * 20_000),
    (7, generate_text(1, 80)),
    (8, "Café\N{NO-BREAK SPACE} 日本語 😀\x00 <|endoftext|> it's 12,5%\r\n\n"),
    (-9, "one"),
    (None, generate_text(4, 30)),
    (None, None),
]


def documents(
    spark: SparkSession, records: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, language) tuples."""
    full_records = [
        (
            doc_id,
            text,
            lang[0] if lang else None,
            None,
            None if text is None else len(text),
        )
        for doc_id, text, *lang in records
    ]
    return frame(spark, DOCUMENT_SCHEMA, full_records).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("kept").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@cache
def library_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids

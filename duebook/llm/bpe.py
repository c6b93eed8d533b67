"""Byte-level BPE encoding and decoding of DataFrames using a compiled token automaton.

Merges are compiled once into lookup tables, which are broadcast; their size depends only on the
vocabulary. Encoding runs within each input partition and needs no shuffle.
"""

import json
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from duebook.llm.bpe_automaton import compile_merges
from duebook.llm.tokenizer import has_plain_added_tokens, is_plain_byte_level
from duebook.llm.word_memo import ID_BYTES, ID_TYPE, CachedWordEncoder
from duebook.llm.workers import flatten, map_arrow_batches, concat_runs, to_utf8

# Byte-level BPE maps visible Latin-1 bytes to themselves, and the rest sequentially from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_TO_LATIN_1 = {0x100 + i: byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class ByteBpe:
    """Byte-level BPE codec compiled from a ``.json`` file. Its output matches ``tokenizers``.

    Only pre-tokenization is delegated to that library, to keep Unicode character classes consistent.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(f"{path} does not hold a plain BPE model")
        if not is_plain_byte_level(config) or not has_plain_added_tokens(config):
            raise ValueError(f"{path} does not split texts in the plain byte-level way")

        vocabulary = {
            _token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.automaton = compile_merges(
            vocabulary, [tuple(map(_token_to_bytes, p)) for p in merge_pairs]
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)

        id_to_bytes = {
            token_id: token_bytes for token_bytes, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in self._added.items()
        }
        # The trailing empty entry is a sentinel for out-of-range token ids.
        self._labels = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as packed token ids."""
        return self._memo.encode(texts)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids by concatenating its tokens' bytes."""
        buffer, offsets = flatten(packed_ids)
        token_ids = np.minimum(buffer.view(ID_TYPE), len(self._labels) - 1)
        text_bytes = concat_runs(self._labels.take(token_ids), offsets // ID_BYTES)
        texts = [text.decode(errors="replace") for text in text_bytes.to_pylist()]
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each UTF-8 text, returning a struct of ``ids`` and ``decoded``."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    @cached_property
    def _memo(self) -> CachedWordEncoder:
        return CachedWordEncoder(lambda words: map(self._encode_string, words))

    def _encode_string(self, text: str) -> list[int]:
        ids = []
        for segment in self._at_added.split(text):
            if segment in self._added:
                ids.append(self._added[segment])
            else:
                for word, _ in self._splitter.pre_tokenize_str(segment):
                    ids += self.automaton.encode(_token_to_bytes(word))
        return ids

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_memo"}


def encode(docs: DataFrame, codec: ByteBpe, text_col: str = "text") -> DataFrame:
    """Add an ``ids`` column of token ids, packed as little-endian unsigned 32-bit integers.

    Null or empty texts yield no ids, and long texts are never truncated. Special token strings in
    the text are encoded as those tokens. Duplicate rows get identical results, and empty input
    produces empty output. An existing ``ids`` column is overwritten; other columns are preserved.
    """
    return docs.withColumn(
        "ids", _apply_codec(docs, codec, ByteBpe.encode, to_utf8(text_col), "binary")
    )


def decode(df: DataFrame, codec: ByteBpe, ids_col: str = "ids") -> DataFrame:
    """Decode packed token ids, including special tokens, into a ``decoded`` column.

    Null input yields an empty string, unknown ids are skipped, and invalid UTF-8 yields replacement
    characters. An existing ``decoded`` column is overwritten; other columns are preserved.
    """
    packed_ids = F.coalesce(ids_col, F.lit(b""))
    return df.withColumn(
        "decoded", _apply_codec(df, codec, ByteBpe.decode, packed_ids, "string")
    )


def round_trip(docs: DataFrame, codec: ByteBpe, text_col: str = "text") -> DataFrame:
    """Run ``encode`` then ``decode`` in one worker and add both results as a ``bpe`` struct."""
    return_type = "struct<ids: binary, decoded: string>"
    return docs.withColumn(
        "bpe",
        _apply_codec(docs, codec, ByteBpe.round_trip, to_utf8(text_col), return_type),
    )


def _apply_codec(
    df: DataFrame,
    codec: ByteBpe,
    method: Callable[[ByteBpe, pa.Array], pa.Array],
    values: Column,
    return_type: str,
) -> Column:
    spark = df.sparkSession
    broadcast_codec = spark.sparkContext.broadcast(codec)
    return map_arrow_batches(
        spark, lambda batch: method(broadcast_codec.value, batch), values, return_type
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_TO_LATIN_1).encode("latin-1")

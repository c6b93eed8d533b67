"""Batch text encoding with public tokenizer files, using tokenizers or sentencepiece."""

import hashlib
import json
import os
from collections.abc import Callable, Iterable
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.llm.word_memo import CachedWordEncoder, pack_token_ids, word_starts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Preprocessing used by end-of-word BPE tokenizers: lowercase, split into words, drop whitespace.
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_END_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer file's path; ``directory`` defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def is_plain_byte_level(config: dict) -> bool:
    """Check whether a ``.json`` tokenizer uses the standard byte-level split and no normalizer."""
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return not config.get("normalizer") and expected.items() <= pre_tokenizer.items()


def has_plain_added_tokens(config: dict) -> bool:
    """Check whether every added token fits within one word and matches regardless of context."""
    return not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or any(character.isspace() for character in token["content"])
        or word_starts(np.frombuffer(token["content"].encode(), np.uint8)).any()
        for token in config["added_tokens"]
    )


def _drops_white_space(config: dict) -> bool:
    normalizers = (config.get("normalizer") or {}).get("normalizers")
    pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return normalizers == _WORD_END_NORMALIZERS and pre_tokenizers[:1] == [
        _WORD_END_SPLIT
    ]


class Tokenizer:
    """Wrapper for a tokenizers ``.json`` file or a sentencepiece ``.model`` file.

    Holds the file's content in memory, so executors do not need the file. Encoding does not add
    special tokens, truncate or pad.
    """

    def __init__(self, path: str) -> None:
        self._content = Path(path).read_bytes()
        self._library = (
            "sentencepiece" if Path(path).suffix == ".model" else "tokenizers"
        )
        self._ignores_spacing = self._works_by_word = False
        if self._library == "tokenizers":
            config = json.loads(self._content)
            if has_plain_added_tokens(config):
                self._ignores_spacing = _drops_white_space(config)
                self._works_by_word = self._ignores_spacing or is_plain_byte_level(
                    config
                )

    @property
    def version_digest(self) -> str:
        """SHA-256 digest of the tokenizer file and the name and version of its library."""
        library_version = f"{self._library} {version(self._library)}\n"
        return hashlib.sha256(library_version.encode() + self._content).hexdigest()

    def normalised(self, text: Column | str) -> Column:
        """Collapse and trim whitespace if the tokenizer ignores it. Null becomes empty text."""
        content = F.coalesce(text, F.lit(""))
        if self._ignores_spacing:
            return F.trim(F.regexp_replace(content, r"[ \t-\r]+", " "))
        return content

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as packed token ids."""
        return self._encoder(texts)

    @cached_property
    def _encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Build the encoder lazily, so a broadcast copy reuses its word cache across tasks."""
        encode_strings = self._load()
        if self._works_by_word:
            return CachedWordEncoder(encode_strings).encode
        return lambda texts: pack_token_ids(
            ids for text in texts.to_pylist() for ids in encode_strings([text.decode()])
        )

    def _load(self) -> Callable[[list[str]], Iterable[list[int]]]:
        if self._library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            return lambda strings: map(processor.encode, strings)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self._content)
        model.no_truncation()
        model.no_padding()
        return lambda strings: (
            encoding.ids
            for encoding in model.encode_batch_fast(strings, add_special_tokens=False)
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_encoder"}

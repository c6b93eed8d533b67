"""Word-level token cache, so that a worker encodes a repeated word only once.

A *word* here is the text between two boundaries where byte-level BPE pre-tokenizers always split,
regardless of context. It includes its leading whitespace. Ambiguous boundaries are not split, so a
word may contain several pre-tokens but never part of one.
"""

import string
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.workers import unflatten, flatten, concat_runs

# Token ids are packed into a binary column as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

MAX_CACHE_BYTES = 32 * 2**20
WORDS_PER_CALL = 4096

_OTHER, _LETTER, _PUNCTUATION, _BLANK, _CONTROL = range(5)
_BYTE_KINDS = np.full(256, _OTHER, np.uint8)
_BYTE_KINDS[: ord(" ")] = _CONTROL
_BYTE_KINDS[list(string.whitespace.encode())] = _BLANK
_BYTE_KINDS[list(string.ascii_letters.encode())] = _LETTER
# Exclude "|" because it follows the last letter of special tokens such as <|endoftext|>.
_BYTE_KINDS[list(string.punctuation.replace("|", "").encode())] = _PUNCTUATION


def word_starts(content: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that start a word.

    A word starts at punctuation after a letter, and at whitespace after non-whitespace.
    """
    kinds = _BYTE_KINDS[content]
    is_start = np.zeros(len(content), bool)
    is_start[1:] = (kinds[1:] == _BLANK) & (kinds[:-1] < _BLANK)
    # All non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    is_start[2:] &= content[:-2] != 0xC2
    is_start[3:] &= (content[:-3] < 0xE1) | (content[:-3] > 0xE3)
    is_start[1:] |= (kinds[1:] == _PUNCTUATION) & (kinds[:-1] == _LETTER)
    return is_start


def pack_token_ids(id_lists: Iterable[Sequence[int]]) -> pa.Array:
    """Pack each list of token ids into a binary value."""
    return pa.array([array("I", ids).tobytes() for ids in id_lists], pa.binary())


class CachedWordEncoder:
    """Batch encoder that caches the token ids of the most frequent words within a byte budget."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as packed token ids."""
        content, text_offsets = flatten(texts)
        is_boundary = np.append(word_starts(content), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten(content, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return concat_runs(ids, np.searchsorted(word_offsets, text_offsets))

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        batch_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hits]] = hits
        self._uses[hits] += 1

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_rare_words()
        return ids

    def _learn(self, words: pa.Array) -> None:
        strings = words.cast(pa.string())
        ids = [
            pack_token_ids(
                self._encode_words(strings[start : start + WORDS_PER_CALL].to_pylist())
            )
            for start in range(0, len(words), WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, *ids])
        self._uses = np.concatenate([self._uses, np.ones(len(words), np.int32)])

    def _forget_rare_words(self) -> None:
        entry_bytes = sum(
            np.diff(flatten(column)[1]) + 4 for column in (self._words, self._ids)
        )
        by_frequency = np.argsort(-self._uses, kind="stable")
        keep_idx = by_frequency[
            np.cumsum(entry_bytes[by_frequency]) <= self._max_bytes * 3 // 4
        ]
        self._words, self._ids = self._words.take(keep_idx), self._ids.take(keep_idx)
        self._uses = self._uses[keep_idx]

"""Tokenize texts word by word with a cache, so that each distinct word is encoded only once.

A few frequent words make up most of a corpus. When no token can span a word boundary, a text's token
ids are the concatenation of its words' ids, and a cache lookup is many times cheaper than tokenizing.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from leafline.llm.batches import (
    to_binary_array,
    to_list_array,
    bytes_of,
    items_of,
    lengths_to_offsets,
)

_ENCODE_BATCH_SIZE = 4096


def set_tokenizer_threads(threads: int) -> None:
    """Set the size of the ``tokenizers`` thread pool, which otherwise uses every core on the machine."""
    os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
    os.environ["RAYON_NUM_THREADS"] = str(threads)


def get_safe_separators(tokens: Iterable[str]) -> str:
    """Return the ``WordCache`` separators that never split any of the given tokens."""
    split_pattern = re.compile(r"(?<=[^\x00-\x20])[ \n]|(?<=[A-Za-z])[^A-Za-z]")
    unsafe_separators = {
        character for token in tokens for character in split_pattern.findall(token)
    }
    return "".join(
        character
        for character in f" \n{string.punctuation}"
        if character not in unsafe_separators
    )


class WordCache:
    """A tokenizer wrapper that caches token ids per word.

    ``separators`` are the ASCII characters before which a text may be split: whitespace that follows
    non-whitespace, and punctuation that follows an ASCII letter. With no separators, texts are tokenized
    whole. ``capacity`` is in bytes and does not affect the result.
    """

    def __init__(
        self, tokenizer: Tokenizer, separators: str, capacity: int = 64 << 20
    ) -> None:
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._cuts_between = np.zeros((256, 256), bool)
        for separator in separators:
            preceding_bytes = (
                slice(0x21, None)
                if separator.isspace()
                else list(string.ascii_letters.encode())
            )
            self._cuts_between[ord(separator), preceding_bytes] = True
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. Null is treated as empty."""
        data, offsets = bytes_of(texts)
        boundaries = self._word_borders(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = items_of(self._ids_of(words.dictionary).take(words.indices))
        return ids, word_offsets[boundaries.searchsorted(offsets)]

    def _word_borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts_between.ravel()[
            data[1:].astype(np.uint16) << 8 | data[:-1]
        ]
        # Don't split after non-ASCII whitespace or U+2581 either. These all have the UTF-8
        # lead byte C2, E1, E2 or E3, and splitting less often is always safe.
        is_boundary[2:] &= data[:-1] != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary[offsets] = True
        return is_boundary.nonzero()[0]

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > self._capacity and len(
            self._words
        ):
            # Frequent words tend to be cached early, so evict the newer half.
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        hits = (input_indices >= 0).nonzero()[0]
        cache_indices[input_indices[hits]] = hits
        misses = (cache_indices < 0).nonzero()[0]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        encoded_batches = (
            self._encoded(new_words[start : start + _ENCODE_BATCH_SIZE])
            for start in range(0, len(new_words), _ENCODE_BATCH_SIZE)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *encoded_batches])
        return self._ids.take(cache_indices)

    def _encoded(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(np.fromiter(map(len, ids), int)),
        )

"""Fast path for encoding uncached words with a byte-level BPE tokenizer.

For short words, the tokenizer spends more time on its pre-tokenizer regex and bookkeeping than on merges.
The split points of simple words are known, so these words are concatenated and sent directly to the BPE model.
Two bytes that never occur in UTF-8 serve as separators, and no merge crosses them.
"""

from __future__ import annotations

import re
from functools import cached_property
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from leafline.llm.batches import to_list_array, bytes_of
from leafline.llm.word_cache import WordCache

# Bytes that a byte-level vocabulary maps to themselves. The rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Latin, Greek and Cyrillic letters that are stable across Unicode versions, and the allowed trailing punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ"
_MARKS = ".,;:!?"
# The pre-tokenizer splits a simple word only after a leading newline and before trailing punctuation.
_SIMPLE_WORD_PATTERN = f"^[ \n]?[{_LETTERS}]+[{_MARKS}]?$"
_CUT, _WORD_END = 0xFE, 0xFF
_WORDS_PER_STRING = 32


def byte_to_code_points() -> list[int]:
    """Return the code point that represents each byte in a byte-level vocabulary."""
    extra_code_points = count(256)
    return [
        byte if byte in _PRINTABLE_BYTES else next(extra_code_points)
        for byte in range(256)
    ]


class ByteLevelWordCache(WordCache):
    """A faster ``WordCache`` with identical ids, for tokenizers that use the standard regex and pass ``suits``."""

    _SPELLINGS = np.array(byte_to_code_points(), "<u2")

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether merges alone determine a simple word's ids and no merge involves a separator byte."""
        model = tokenizer.model
        separators = {chr(_CUT), chr(_WORD_END)}
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        return (
            isinstance(model, BPE)
            and not (model.dropout or model.ignore_merges)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and {
                entry
                for entry in tokenizer.get_vocab(False)
                if not separators.isdisjoint(entry)
            }
            == separators
            and not any(
                re.fullmatch(f"[ \n{_LETTERS}{_MARKS}]+", content)
                for content in added_tokens
            )
        )

    @cached_property
    def _model_alone(self) -> Tokenizer:
        return Tokenizer(self._tokenizer.model)

    def _encoded(self, words: pa.Array) -> pa.Array:
        is_simple = pc.match_substring_regex(
            words.cast(pa.large_string()), _SIMPLE_WORD_PATTERN
        )
        encoded_parts = [
            super()._encoded(words.filter(pc.invert(is_simple))),
            self._merged(words.filter(is_simple)),
        ]
        return pa.concat_arrays(encoded_parts).take(
            pc.sort_indices(pc.sort_indices(is_simple))
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        delimited = _insert_separators(*bytes_of(words))
        mapped_text = self._SPELLINGS[delimited].tobytes().decode("utf-16-le")
        boundaries = [
            0,
            *(delimited == _WORD_END).nonzero()[0][::_WORDS_PER_STRING].tolist(),
            len(delimited),
        ]
        chunks = [mapped_text[start:stop] for start, stop in pairwise(boundaries)]
        encodings = self._model_alone.encode_batch_fast(
            chunks, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        ids = ids[ids != self._model_alone.token_to_id(chr(_CUT))]
        word_ends = (ids == self._model_alone.token_to_id(chr(_WORD_END))).nonzero()[0]
        return to_list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


def _insert_separators(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Insert a separator byte at each pre-tokenizer split point and after each simple word."""
    starts, stops = offsets[:-1], offsets[1:]
    has_newline = data[starts] == ord("\n")
    has_punctuation = np.isin(data[stops - 1], list(_MARKS.encode()))
    split_points = np.append(starts[has_newline] + 1, stops[has_punctuation] - 1)
    return np.insert(
        data,
        np.append(split_points, stops),
        np.repeat([_CUT, _WORD_END], [len(split_points), len(stops)]),
    )

"""Align the output of two tokenizers on the same texts, one batch at a time within a task."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leafline.llm.batches import to_binary_array, bytes_of, items_of
from leafline.llm.byte_level import byte_to_code_points
from leafline.llm.piece_model import SentencePieceModel
from leafline.llm.pieces import SentencePieceCodec
from leafline.llm.token_files import word_cache

# Delimiters that can follow a token id in serialized groups.
_DELIMITERS = ",|;"


@dataclass(frozen=True)
class TokenizedTexts:
    """One tokenizer's concatenated token ``ids``, with each text's start offset and each group's end offset."""

    ids: np.ndarray
    offsets: np.ndarray
    group_ends: np.ndarray

    @property
    def group_offsets(self) -> np.ndarray:
        """The index of each text's first group."""
        return self.group_ends.searchsorted(self.offsets, "right")

    @property
    def closing_ids(self) -> np.ndarray:
        """The last token id of each group."""
        return self.ids[self.group_ends - 1]


@dataclass(frozen=True)
class Alignment:
    """Two aligned tokenizations. A *group* ends at each shared token boundary; its two final tokens form a *link*."""

    a: TokenizedTexts
    b: TokenizedTexts

    @property
    def pairs(self) -> np.ndarray:
        """Each link's two token ids packed into an int64, with A's id in the high 32 bits."""
        return self.a.closing_ids.astype(np.int64) << 32 | self.b.closing_ids


class TokenAligner:
    """Aligns tokenizer A, a byte-level tokenizer given as JSON, with tokenizer B, a SentencePiece model."""

    def __init__(self, description: str, piece_model: bytes, threads: int = 1) -> None:
        config = json.loads(description)
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        self._words = word_cache(json.dumps(config))
        self._pieces = SentencePieceCodec(piece_model, threads)
        self._a_bytes = pa.array(_build_byte_level_vocab(config), pa.large_binary())
        self._b_bytes = pa.array(
            SentencePieceModel.parse(piece_model).surfaces(), pa.large_binary()
        )

    def align(self, texts: pa.Array) -> Alignment:
        """Tokenize the texts with both tokenizers and align the results.

        B adds a prefix space, so one is added for A too. A text that fails to round-trip in either gets no tokens.
        """
        texts = texts.cast(pa.string()).fill_null("")
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        a = self._words.encode(prefixed_texts)
        b = items_of(self._pieces.encode(texts))
        (a_decoded, a_ends), (b_decoded, b_ends) = _decode_token_bytes(
            self._a_bytes, *a
        ), _decode_token_bytes(self._b_bytes, *b)
        is_lossless = pc.and_(
            pc.equal(a_decoded, prefixed_texts.cast(pa.large_binary())),
            pc.equal(a_decoded, b_decoded),
        )
        if is_lossless.false_count:
            return self.align(pc.if_else(is_lossless, texts, ""))
        return Alignment(
            TokenizedTexts(*a, _find_shared_boundaries(a_ends, b_ends) + 1),
            TokenizedTexts(*b, _find_shared_boundaries(b_ends, a_ends) + 1),
        )

    def written_out(self, alignment: Alignment) -> Iterator[np.ndarray]:
        """Serialize each text's groups to bytes in the format ``a1,a2|b1;a3|b2,b3``, with decimal token ids."""
        sides = alignment.a, alignment.b
        group_sizes = np.stack(
            [np.diff(side.group_ends, prepend=0) for side in sides], axis=1
        )
        is_from_a = np.tile([True, False], len(group_sizes)).repeat(group_sizes.ravel())
        lookup_indices = np.empty(len(is_from_a), np.int32)
        for delimiter, side, mask in zip("|;", sides, (is_from_a, ~is_from_a)):
            side_indices = side.ids * len(_DELIMITERS)
            side_indices[side.group_ends - 1] += _DELIMITERS.index(delimiter)
            lookup_indices[mask.nonzero()[0]] = side_indices
        serialized, byte_offsets = bytes_of(self._marked_ids.take(lookup_indices))
        text_spans = pairwise(
            byte_offsets[alignment.a.offsets + alignment.b.offsets].tolist()
        )
        return (serialized[start:stop][:-1] for start, stop in text_spans)

    @cached_property
    def _marked_ids(self) -> pa.Array:
        ids = range(max(len(self._a_bytes), len(self._b_bytes)))
        return pa.array(
            [f"{token_id}{delimiter}" for token_id in ids for delimiter in _DELIMITERS],
            pa.large_binary(),
        )


def _decode_token_bytes(
    token_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's decoded bytes and each token's end offset in the concatenated texts."""
    data, byte_offsets = bytes_of(token_bytes.take(ids))
    return to_binary_array(data, byte_offsets[offsets]), byte_offsets[1:]


def _find_shared_boundaries(ends: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """Return the indices of the sorted ``ends`` that are also in ``other_ends``. Both must end at the same offset."""
    is_end = np.zeros(ends[-1] + 1 if len(ends) else 0, bool)
    is_end[other_ends] = True
    return is_end[ends].nonzero()[0]


def _build_byte_level_vocab(description: dict) -> list[bytes]:
    """Return the bytes of each token, indexed by token id."""
    code_point_to_byte = {
        code_point: byte for byte, code_point in enumerate(byte_to_code_points())
    }
    vocab_items = description["model"]["vocab"].items()
    bytes_by_id = {
        token_id: token.translate(code_point_to_byte).encode("latin-1", "replace")
        for token, token_id in vocab_items
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in description["added_tokens"]
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]

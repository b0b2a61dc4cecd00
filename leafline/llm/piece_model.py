"""Parse a SentencePiece model file and rebuild it using components from the tokenizers library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer, models, normalizers, pre_tokenizers

from leafline.llm.character_map import CharacterMap
from leafline.llm.word_cache import get_safe_separators

SPACE_MARKER = "▁"

# Piece type and model type enum values from sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Score that a unigram model adds for each byte of a user-defined piece after the first.
_USER_DEFINED_BONUS = 0.1


@dataclass(frozen=True)
class SentencePieceModel:
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_dummy_prefix: bool
    removes_extra_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> SentencePieceModel:
        """Parse the model protobuf, rejecting features that the rebuilt tokenizer cannot reproduce."""
        fields = list(_fields(content))
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (2, 3, 5)
        )
        model = cls(
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(3, NORMAL) for entry in entries],
            algorithm=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()),
            character_map=normalizer.get(2, b""),
            adds_dummy_prefix=bool(normalizer.get(3, True)),
            removes_extra_spaces=bool(normalizer.get(4, True)),
        )
        unsupported = {
            "no unknown piece": UNKNOWN not in model.kinds,
            "a word or character algorithm": model.algorithm not in (UNIGRAM, BPE),
            "unused pieces": UNUSED in model.kinds,
            "white space as a suffix": trainer.get(24, False),
            "unescaped white space": not normalizer.get(5, True),
            "a denormalizer": denormalizer.get(2),
        }
        if violations := [
            feature for feature, is_used in unsupported.items() if is_used
        ]:
            raise ValueError(
                f"Cannot use a SentencePiece model with {' and '.join(violations)}"
            )
        return model

    @cached_property
    def user_defined(self) -> list[str]:
        """The user-defined pieces, which are matched as single tokens wherever they occur in a text."""
        return [
            piece
            for piece, kind in zip(self.pieces, self.kinds)
            if kind == USER_DEFINED
        ]

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Apply the steps that need the full text: character mapping, extra space removal and the dummy prefix."""
        texts = texts.cast(pa.string()).fill_null("")
        if self.character_map:
            texts = pa.array(
                map(self._replacements.apply, texts.to_pylist()), pa.string()
            )
        if self.removes_extra_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, " {2,}", " "), " "),
                f" {SPACE_MARKER}",
            )
        if self.adds_dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        return texts

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for the output of ``normalise``, either whole or split at the ``separators``."""
        unk_id = self.kinds.index(UNKNOWN)
        # Input text must never match a control piece. Spaces are replaced by the marker, so a token with a space cannot match.
        tokens = [
            f" {piece}" if kind in (UNKNOWN, CONTROL) else piece
            for piece, kind in zip(self.pieces, self.kinds)
        ]
        if self.algorithm == UNIGRAM:
            model = models.Unigram(
                list(zip(tokens, self._unigram_scores())), unk_id, self.byte_fallback
            )
        else:
            vocab = {token: token_id for token_id, token in enumerate(tokens)}
            model = models.BPE(
                vocab,
                self._merges(),
                unk_token=tokens[unk_id],
                fuse_unk=True,
                byte_fallback=self.byte_fallback,
            )
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, prepend_scheme="never", split=False
        )
        if self.algorithm == BPE and self.user_defined:
            # Added tokens are extracted before any merges are applied, and keep their vocabulary ids.
            tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
            matchable_pieces = (
                piece for piece in self.user_defined if " " not in piece
            )
            tokenizer.add_tokens(
                [AddedToken(piece, normalized=True) for piece in matchable_pieces]
            )
        return tokenizer

    def separators(self) -> str:
        """Return the characters that are safe to split at, because no piece joins them to the preceding word."""
        return get_safe_separators(
            piece.replace(SPACE_MARKER, " ")
            for piece in [*self._normal_scores(), *self.user_defined]
        )

    def surfaces(self) -> list[bytes]:
        """Return the surface form (decoded bytes) of each token id."""

        def get_surface(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            return {UNKNOWN: self.unknown_surface, CONTROL: b""}.get(
                kind, piece.replace(SPACE_MARKER, " ").encode()
            )

        return list(map(get_surface, self.pieces, self.kinds))

    @cached_property
    def _replacements(self) -> CharacterMap:
        return CharacterMap(self.character_map, protected=self.user_defined)

    def _unigram_scores(self) -> Iterator[float]:
        """Yield each piece's score. Byte pieces cannot be renamed, so they are penalized to never match literal text."""
        min_score = min(self._normal_scores().values(), default=0.0)
        for piece, score, kind in zip(self.pieces, self.scores, self.kinds):
            bonus = _USER_DEFINED_BONUS * (len(piece.encode()) - 1)
            yield {NORMAL: score, USER_DEFINED: bonus, BYTE: 6 * (min_score - 10)}.get(
                kind, min_score
            )

    def _normal_scores(self) -> dict[str, float]:
        return {
            piece: score
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
            if kind == NORMAL
        }

    def _merges(self) -> list[tuple[str, str]]:
        """Derive the BPE merges, which the file omits: all pairs that concatenate to a piece, highest score first."""
        scores = self._normal_scores()
        ranked = sorted(scores, key=lambda piece: (-scores[piece], -len(piece)))
        splits = (
            (piece[:i], piece[i:])
            for piece in ranked
            for i in range(len(piece) - 1, 0, -1)
        )
        return [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    position = 0

    def read_bytes(length: int) -> bytes:
        nonlocal position
        position += length
        if position > len(message):
            raise ValueError("The SentencePiece model is cut short")
        return message[position - length : position]

    def read_varint() -> int:
        value = shift = 0
        while (byte := read_bytes(1)[0]) & 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        return value | byte << shift

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: read_bytes(4),
    }
    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("Not a SentencePiece model")
        yield field_number, readers[wire_type]()

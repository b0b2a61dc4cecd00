"""SentencePiece encoding and decoding of a corpus, built on the tokenizers library. No shuffle is required."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact
from sentencepiece import SentencePieceProcessor

from leafline.llm.batches import (
    to_list_array,
    bytes_of,
    items_of,
    cache_per_worker,
    with_batch_columns,
)
from leafline.llm.documents import quoted_col
from leafline.llm.frames import task_cores
from leafline.llm.piece_model import CONTROL, SPACE_MARKER, SentencePieceModel
from leafline.llm.word_cache import WordCache, set_tokenizer_threads
from leafline.sources import filesystem

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
# A rebuilt tokenizer must match the sentencepiece library on these texts before it is used.
_PROBE_TEXTS = [
    "Plain words, 12 numbers.",
    "  two   kinds of\tspace \n",
    "größer 葉の病気 🌿",
    "<s>a</s> <0x41>",
    "▁x",
    "",
]


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, content: bytes, threads: int = 1) -> None:
        self._model = SentencePieceModel.parse(content)
        self._threads = threads
        self._original = SentencePieceProcessor(model_proto=content)
        self._surfaces = pa.array(self._model.surfaces(), pa.large_binary())

    @cached_property
    def _words(self) -> WordCache:
        word_cache = WordCache(self._model.tokenizer(), self._model.separators())
        probes = pa.array(
            [*_PROBE_TEXTS, *(f"a{piece}b" for piece in self._model.user_defined)]
        )
        if not all(
            self.has_parity(
                probes, to_list_array(*word_cache.encode(self._model.normalise(probes)))
            )
        ):
            raise ValueError(
                "The rebuilt tokenizer does not encode this model as SentencePiece does"
            )
        return word_cache

    def encode(self, texts: pa.Array) -> pa.Array:
        set_tokenizer_threads(self._threads)
        ids, offsets = self._words.encode(self._model.normalise(texts))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = items_of(id_lists)
        data, byte_offsets = bytes_of(self._surfaces.take(ids))
        texts = [
            _decode_utf8(
                data[
                    byte_offsets[start]
                    + self._prefix_length(ids[start:stop]) : byte_offsets[stop]
                ].tobytes()
            )
            for start, stop in zip(offsets[:-1], offsets[1:])
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def has_parity(self, texts: pa.Array, id_lists: pa.Array) -> list[bool]:
        """Return, for each text, whether the sentencepiece library produces the same ids."""
        ids, offsets = items_of(id_lists)
        rows = zip(texts.fill_null("").to_pylist(), offsets[:-1], offsets[1:])
        return [
            self._original.encode(text) == ids[start:stop].tolist()
            for text, start, stop in rows
        ]

    def _prefix_length(self, ids: np.ndarray) -> int:
        """Return the number of leading spaces in the decoded text that come from the dummy prefix."""
        model, n_spaces = self._model, 0
        if model.adds_dummy_prefix or model.removes_extra_spaces:
            for piece in (
                model.pieces[token_id]
                for token_id in ids
                if model.kinds[token_id] != CONTROL
            ):
                n_spaces += piece.startswith(SPACE_MARKER)
                if piece != SPACE_MARKER or not model.removes_extra_spaces:
                    break
        return n_spaces


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))


def _make_codec_getter(
    spark: SparkSession, model_path: str, threads: int
) -> Callable[[], SentencePieceCodec]:
    content = filesystem.read_bytes(model_path)
    SentencePieceModel.parse(content)
    return cache_per_worker(spark, partial(SentencePieceCodec, content, threads))


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    check_parity: bool = False,
    check_round_trip: bool = False,
    threads: int | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column for each full text, without BOS or EOS ids. Supports unigram and BPE models.

    Each task uses ``threads`` threads, defaulting to ``spark.task.cpus``. The optional checks add the columns
    ``has_parity`` (the sentencepiece library produces the same ids) and ``round_trips`` (the ids decode to the
    original text). A null text has null ids and passes both checks; an empty text has no ids. A very long text
    needs about 20 times its size in memory. Rows are encoded independently, so row ids and duplicates have no
    effect, and empty input returns no rows. Output columns overwrite existing columns of the same name.
    """
    get_codec = _make_codec_getter(
        docs.sparkSession, model_path, threads or task_cores(docs.sparkSession)
    )
    checks = {"has_parity": check_parity, "round_trips": check_round_trip}
    fields = {"token_ids": "array<int>"} | {
        name: "boolean" for name, is_enabled in checks.items() if is_enabled
    }

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        results = [ids := get_codec().encode(texts)]
        if check_parity:
            results.append(pa.array(get_codec().has_parity(texts, ids)))
        if check_round_trip:
            results.append(pc.equal(get_codec().decode(ids), texts).fill_null(True))
        return results

    return with_batch_columns(
        docs, quoted_col(text_col).cast("string"), encode_batch, fields, at_once=4 << 20
    )


def decode_pieces(
    df: DataFrame, model_path: str, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded_text`` column for each list of ids. A null list decodes to null.

    Null and control ids are skipped, and invalid byte pieces decode to U+FFFD. Out-of-range ids raise an error.
    """
    get_codec = _make_codec_getter(df.sparkSession, model_path, 1)
    ids = array_compact(quoted_col(ids_col).cast("array<int>"))
    return with_batch_columns(
        df,
        ids,
        lambda id_lists: [get_codec().decode(id_lists)],
        {"decoded_text": "string"},
        at_once=1 << 20,
    )

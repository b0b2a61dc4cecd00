"""Write and read a corpus as compressed token ids that support random access during training.

A folder contains ``seekable`` files and a Parquet ``manifest`` that lists them in order. Only files in the
manifest are part of the dataset: each task attempt writes unique file names, so a failed attempt cannot
corrupt the output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from leafline.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    find_runs,
    slice_batches,
)
from leafline.llm.byte_level import ByteLevelWordCache
from leafline.llm.documents import DOC_KEY_COLUMNS, DocumentTable
from leafline.llm.frames import work_tables
from leafline.llm.seekable import DOCUMENT_DTYPE, TokenFileReader, TokenFileWriter
from leafline.llm.word_cache import (
    WordCache,
    get_safe_separators,
    set_tokenizer_threads,
)
from leafline.operators.ordering import with_running_totals
from leafline.sources import filesystem
from leafline.sources.shared import repartition_across_cores, get_target_parallelism

_FILE_SCHEMA = (
    "file string, first_id long, last_id long, n_documents long, n_tokens long"
)
MANIFEST_SCHEMA = f"{_FILE_SCHEMA}, start long"

_BATCH_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    frame_tokens: int = 1 << 15,
    file_tokens: int = 1 << 28,
    level: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text without special tokens, append ``end_id``, and write in ascending document id order.

    ``tokenizer_path`` is a JSON file in the ``tokenizers`` library format. Token ids use two bytes if the
    vocabulary fits, otherwise four. Files roll over after about ``file_tokens`` tokens. Null text is treated
    as empty, null ids sort last, duplicate rows are all written, and other columns are dropped. Empty input
    produces an empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.

    Returns the manifest, where ``start`` is the total number of tokens in all preceding files.
    """
    corpus = DocumentTable(docs, id_col, text_col)
    spark = corpus.spark
    folder = filesystem.qualify_uri(corpus.spark, folder)
    if filesystem.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    if not 0 <= end_id < 2**31 or frame_tokens < 1:
        raise ValueError("end_id must fit 31 bits, and frame_tokens be positive")
    tokenizer_json = filesystem.read_text(tokenizer_path)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else 4
    )
    write_partition = partial(
        _write_files,
        folder=folder,
        encode=partial(
            _encoded,
            cache_per_worker(spark, partial(word_cache, tokenizer_json)),
            end_id,
        ),
        open_writer=partial(
            TokenFileWriter, id_bytes=id_bytes, frame_tokens=frame_tokens, level=level
        ),
        file_tokens=file_tokens,
    )
    sorted_docs = corpus.rows.repartitionByRange(
        get_target_parallelism(spark), *DOC_KEY_COLUMNS
    ).sortWithinPartitions(*DOC_KEY_COLUMNS)
    with work_tables(spark) as keep:
        files = keep(
            sorted_docs.select("doc_id", "text").mapInArrow(
                write_partition, _FILE_SCHEMA
            )
        )
        totals = with_running_totals(files, ["file"], {"start": col("n_tokens")}, keep)
        totals.withColumn("start", col("start") - col("n_tokens")).write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Sequence[int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for all documents, or only those in ``doc_ids``.

    Files and frames without a requested document are skipped, and the checksum of each frame read is
    verified. With ``packed``, the token ids are one binary value of little-endian unsigned 32-bit integers.
    """
    folder = filesystem.qualify_uri(spark, folder)
    requested_ids = (
        None if doc_ids is None else np.unique(np.asarray(doc_ids, np.int64))
    )

    def may_contain_requested_ids(entry: dict) -> bool:
        first_id = entry["first_id"]
        last_id = entry["last_id"]
        return requested_ids is None or (
            first_id is not None
            and requested_ids.searchsorted(first_id)
            < requested_ids.searchsorted(last_id, "right")
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in filter(
            may_contain_requested_ids,
            chain.from_iterable(batch.to_pylist() for batch in batches),
        ):
            with filesystem.open_file(f"{folder}/{entry['file']}") as source:
                yield from _read_document_batches(
                    TokenFileReader(source), entry["start"], requested_ids, packed
                )

    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return repartition_across_cores(read_manifest(spark, folder)).mapInArrow(
        read_partition, schema
    )


def word_cache(description: str) -> WordCache:
    """Build a word cache from tokenizer JSON.

    Texts are split into words only for plain byte-level tokenizers, whose regex already splits at those boundaries.
    """
    tokenizer = Tokenizer.from_str(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_on_words = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or getattr(tokenizer.model, "dropout", None)
        )
        and not any(token.rstrip or token.single_word for token in added_tokens)
    )
    if not splits_on_words:
        return WordCache(tokenizer, separators="")
    cache_cls = ByteLevelWordCache if ByteLevelWordCache.suits(tokenizer) else WordCache
    return cache_cls(
        tokenizer, get_safe_separators(token.content for token in added_tokens)
    )


def _encoded(
    cache: Callable[[], WordCache], end_id: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    set_tokenizer_threads(TaskContext.get().cpus())
    ids, offsets = cache().encode(batch["text"])
    documents = np.empty(len(batch), DOCUMENT_DTYPE)
    documents["doc_id"], documents["id_is_null"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_null(),
    )
    documents["n_tokens"] = np.diff(offsets) + 1
    return documents, np.insert(ids, offsets[1:], end_id)


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encode: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    open_writer: Callable[..., TokenFileWriter],
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Write one range partition to files whose names sort in document id order, and yield their manifest rows."""
    encoded_batches = map(encode, slice_batches(batches, "text", _BATCH_BYTES))
    for file_index, first_batch in enumerate(encoded_batches):
        filename = f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex[:12]}.tokens.zst"
        records, token_count = [], 0
        with filesystem.create_file(f"{folder}/{filename}") as sink:
            writer = open_writer(sink)
            for documents, ids in chain([first_batch], encoded_batches):
                writer.add(documents, ids)
                records.append(documents)
                if (token_count := token_count + len(ids)) >= file_tokens:
                    break
            writer.finish()
        documents = np.concatenate(records)
        non_null_ids = documents["doc_id"][~documents["id_is_null"]].tolist() or [None]
        file_stats = {
            "first_id": non_null_ids[0],
            "last_id": non_null_ids[-1],
            "n_documents": len(documents),
            "n_tokens": token_count,
        }
        yield pa.record_batch(
            {"file": [filename]}
            | {key: pa.array([value], pa.int64()) for key, value in file_stats.items()}
        )


def _read_document_batches(
    reader: TokenFileReader, start: int, requested_ids: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    rows = np.arange(len(reader.documents))
    if requested_ids is not None:
        rows = rows[
            np.isin(reader.documents["doc_id"], requested_ids)
            & ~reader.documents["id_is_null"]
        ]
    for batch_start, batch_size in zip(
        *find_runs(
            lengths_to_offsets(reader.documents["n_tokens"][rows])[:-1] // _BATCH_TOKENS
        )
    ):
        batch_rows = rows[batch_start : batch_start + batch_size]
        doc_ids, id_is_null, n_tokens = (
            reader.documents[name][batch_rows] for name in DOCUMENT_DTYPE.names
        )
        ids = np.concatenate([reader.tokens(row) for row in batch_rows]).astype("<i4")
        offsets = lengths_to_offsets(n_tokens)
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=id_is_null),
                "start": start + reader.starts[batch_rows],
                "n_tokens": n_tokens,
                "token_ids": (
                    to_binary_array(ids, 4 * offsets).cast(pa.binary())
                    if packed
                    else to_list_array(ids, offsets)
                ),
            }
        )

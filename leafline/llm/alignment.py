"""Align two tokenizations of a corpus for knowledge distillation between models with different vocabularies.

The first pass counts how often each pair of token ids is linked (see ``token_pairs``). A minimal perfect hash
indexes the distinct pairs, so counts become dense vectors that are summed by tree aggregation. The second pass
realigns each document and looks up its links. Texts and links are never shuffled or persisted.

Linked tokens end at the same byte, so one is a suffix of the other. The number of distinct pairs is therefore
bounded by roughly the total length of the vocabulary entries, regardless of the corpus: about 10 MB to broadcast.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, make_valid_utf8, spark_partition_id

from leafline.llm.batches import (
    to_list_array,
    items_of,
    lengths_to_offsets,
    cache_per_worker,
    slice_batches,
    with_batch_columns,
)
from leafline.llm.documents import quoted_col
from leafline.llm.frames import task_cores, work_tables
from leafline.llm.perfect_hash import PerfectHash
from leafline.llm.piece_model import SentencePieceModel
from leafline.llm.token_pairs import TokenAligner, Alignment
from leafline.sources import filesystem

_BATCH_BYTES = 4 << 20
_FAN_IN = 16

_ALIGNMENT_FIELDS = dict.fromkeys(
    ["a_ids", "b_ids", "a_group_ends", "b_group_ends"], "array<int>"
) | {
    "link_counts": "array<long>",
    "link_is_best": "array<boolean>",
}
_SUMMARY_FIELDS = dict.fromkeys(
    ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"], "long"
) | {"groups_sha256": "string"}


@dataclass(frozen=True)
class PairIndex:
    """Perfect hash index over distinct token id pairs. ``pairs`` stores each slot's pair to verify lookups."""

    function: PerfectHash
    pairs: np.ndarray

    @classmethod
    def over(cls, pairs: np.ndarray) -> PairIndex:
        perfect_hash = PerfectHash.over(_to_hash_keys(pairs))
        return cls(
            perfect_hash, pairs[perfect_hash.slots(_to_hash_keys(pairs)).argsort()]
        )

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        """Return the slot of each pair. Unknown pairs map to the sentinel slot ``len(self.pairs)``."""
        slots = self.function.slots(_to_hash_keys(pairs))
        is_member = slots >= 0
        is_member[is_member] = self.pairs[slots[is_member]] == pairs[is_member]
        return np.where(is_member, slots, len(self.pairs))


class LinkCounts:
    """Corpus-wide link counts per token id pair. A pair is *best* if it has the maximum count for its B id."""

    def __init__(self, index: PairIndex, counts: np.ndarray) -> None:
        b_ids = index.pairs & 0xFFFFFFFF
        max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, b_ids, counts)
        self._index = index
        self._counts = np.append(counts, 0)
        self._is_best = np.append(counts == max_counts[b_ids], False)

    def of(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's count and whether it is best. Pairs not in the corpus get 0 and false."""
        encoded = pa.array(pairs).dictionary_encode()
        slots = self._index.slots(encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        return self._counts[slots], self._is_best[slots]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return ``a_id``, ``b_id``, ``n_links`` and ``is_best``. The best rows map B's vocabulary onto A's."""
        a_ids, b_ids = (
            ids.astype(np.int32) for ids in np.divmod(self._index.pairs, 1 << 32)
        )
        columns = {
            "a_id": a_ids,
            "b_id": b_ids,
            "n_links": self._counts[:-1],
            "is_best": self._is_best[:-1],
        }
        return spark.createDataFrame(pa.table(columns))


class TokenizerAlignment:
    """Aligns a byte-level tokenizer (A), loaded from a JSON file, with a SentencePiece model (B).

    Each text is encoded in full with a leading space and no special tokens; special token strings are treated
    as plain text. A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its
    bytes. Duplicate rows are counted. Input columns pass through unless an output column has the same name.
    Empty input yields no pairs and no rows. A very long text needs about 50 times its size in one worker's memory.
    """

    def __init__(
        self, spark: SparkSession, a_path: str, b_path: str, text_col: str = "text"
    ) -> None:
        tokenizer_json = filesystem.read_text(a_path)
        piece_model = filesystem.read_bytes(b_path)
        if not SentencePieceModel.parse(piece_model).adds_dummy_prefix:
            raise ValueError(
                "The SentencePiece model must put a space before each text"
            )
        self._aligner = cache_per_worker(
            spark, partial(TokenAligner, tokenizer_json, piece_model, task_cores(spark))
        )
        self._text_col = text_col

    @property
    def _text(self) -> Column:
        return make_valid_utf8(quoted_col(self._text_col).cast("string"))

    def count_links(self, docs: DataFrame) -> LinkCounts:
        """Run the first pass, counting linked token pairs across all documents."""
        count_pairs = partial(_count_partition_pairs, self._aligner)
        with work_tables(docs.sparkSession) as materialize:
            texts = docs.select(self._text.alias("text"))
            partial_counts = materialize(
                texts.mapInArrow(count_pairs, "pairs array<long>, counts array<long>")
            )
            distinct_pairs = partial_counts.select(
                explode("pairs").alias("pair")
            ).distinct()
            index = PairIndex.over(distinct_pairs.toArrow()["pair"].to_numpy())
            return LinkCounts(index, _tree_aggregate_counts(partial_counts, index))

    def align(self, docs: DataFrame, counts: LinkCounts) -> DataFrame:
        """Run the second pass, adding ``a_ids``, ``b_ids`` and four arrays with one entry per alignment group.

        ``a_group_ends`` and ``b_group_ends`` hold the group's exclusive end offsets. ``link_counts`` and
        ``link_is_best`` describe the pair of its last A and B tokens. ``counts`` may come from another corpus.
        """
        return self._second_pass(docs, counts, _build_detail_arrays, _ALIGNMENT_FIELDS)

    def summarize(self, docs: DataFrame, counts: LinkCounts) -> DataFrame:
        """Like ``align``, but reduce the arrays to sizes, sums and a digest inside the worker.

        ``groups_sha256`` hashes the groups serialized as ``a1,a2|b1;a3|b2,b3``, and is empty if there are no tokens.
        """
        return self._second_pass(
            docs, counts, partial(_build_summary_arrays, self._aligner), _SUMMARY_FIELDS
        )

    def _second_pass(
        self,
        docs: DataFrame,
        counts: LinkCounts,
        describe: Callable[..., list[pa.Array]],
        fields: dict[str, str],
    ) -> DataFrame:
        aligner = self._aligner
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(counts)

        def align_batch(texts: pa.Array) -> list[pa.Array]:
            alignment = aligner().align(texts)
            return describe(alignment, *broadcast_counts.value.of(alignment.pairs))

        return with_batch_columns(docs, self._text, align_batch, fields, _BATCH_BYTES)


def _to_hash_keys(pairs: np.ndarray) -> np.ndarray:
    return pairs.astype(np.uint64)[:, None]


def _to_single_row_batch(**arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
    )


def _count_partition_pairs(
    aligner: Callable[[], TokenAligner], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a single row with the partition's distinct pairs and their counts."""
    totals = pa.table(dict.fromkeys(["values", "counts"], pa.array([], pa.int64())))
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        batch_counts = pa.Table.from_struct_array(
            pa.array(aligner().align(batch["text"]).pairs).value_counts()
        )
        grouped = pa.concat_tables([totals, batch_counts]).group_by(
            "values", use_threads=False
        )
        totals = grouped.aggregate([("counts", "sum")]).rename_columns(
            {"counts_sum": "counts"}
        )
    yield _to_single_row_batch(
        pairs=totals["values"].to_numpy(), counts=totals["counts"].to_numpy()
    )


def _tree_aggregate_counts(partial_counts: DataFrame, index: PairIndex) -> np.ndarray:
    """Sum the counts per slot. Each task emits a dense vector, and no task or the driver sums more than a few."""
    broadcast_index = partial_counts.sparkSession.sparkContext.broadcast(index)
    num_slots = len(index.pairs)

    def to_dense_vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_slots, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                broadcast_index.value.slots(items_of(batch["pairs"])[0]),
                items_of(batch["counts"])[0],
            )
        yield _to_single_row_batch(counts=totals)

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        vectors = (
            row.values.to_numpy() for batch in batches for row in batch["counts"]
        )
        return sum(vectors, np.zeros(num_slots, np.int64))

    vectors_df = partial_counts.mapInArrow(to_dense_vector, "counts array<long>")
    num_partitions = partial_counts.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        shuffled_df = vectors_df.withColumn(
            "parent", spark_partition_id()
        ).repartitionById(num_partitions, "parent")
        vectors_df = shuffled_df.mapInArrow(
            lambda batches: iter([_to_single_row_batch(counts=sum_vectors(batches))]),
            vectors_df.schema,
        )
    return sum_vectors(vectors_df.toArrow().to_batches())


def _build_detail_arrays(
    alignment: Alignment, link_counts: np.ndarray, is_best: np.ndarray
) -> list[pa.Array]:
    sides = (alignment.a, alignment.b)
    group_offsets = alignment.a.group_offsets
    group_ends = (
        (side.group_ends - side.offsets[:-1].repeat(np.diff(group_offsets))).astype(
            np.int32
        )
        for side in sides
    )
    group_arrays = (
        to_list_array(values, group_offsets)
        for values in (*group_ends, link_counts, is_best)
    )
    return [*(to_list_array(side.ids, side.offsets) for side in sides), *group_arrays]


def _build_summary_arrays(
    aligner: Callable[[], TokenAligner],
    alignment: Alignment,
    link_counts: np.ndarray,
    is_best: np.ndarray,
) -> list[pa.Array]:
    group_offsets = alignment.a.group_offsets
    prefix_sums = (
        lengths_to_offsets(values)[group_offsets] for values in (is_best, link_counts)
    )
    metrics = map(
        np.diff,
        (
            alignment.a.offsets,
            alignment.b.offsets,
            group_offsets,
            group_offsets,
            *prefix_sums,
        ),
    )
    digests = [
        hashlib.sha256(text).hexdigest() if len(text) else ""
        for text in aligner().written_out(alignment)
    ]
    return [*map(pa.array, metrics), pa.array(digests, pa.string())]

"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Candidates come from prefix filtering: two similar sets must share one of their rarest shingles, the *prefix*.

1. Documents with identical shingle sets are collapsed to one representative.
2. Sets with too many unique shingles cannot match and are pruned. For most sets, the shingles in one
   hash range are enough to prove this; only the remaining sets are processed in full.
3. Sets that share a prefix shingle are assigned to the bucket of the smallest node id among them.
4. Each task builds an inverted index over a bucket's sets and runs a T-occurrence search for each set.
5. A bucket too large for one task is split into blocks that are compared pairwise. When only connected
   components are needed, already connected sets are skipped, so large near-duplicate clusters take linear time.

Shingles are compared by 64-bit hashes, and sets by 128-bit hashes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from leafline.llm.batches import (
    HASH_INCREMENT,
    to_list_array,
    items_of,
    mix64,
    lengths_to_offsets,
    ranges,
    find_runs,
    slice_batches,
    slice_batches_by_group,
)
from leafline.llm.components import connected_components
from leafline.llm.divide_skip import find_similar_pairs
from leafline.llm.documents import (
    DOC_KEY_COLUMNS,
    DocumentTable,
    doc_id_from_key,
    join_doc_metadata,
)
from leafline.llm.fingerprints import Postings, find_shared_fingerprints
from leafline.llm.frames import with_file_compaction, index_range, stored, work_tables
from leafline.sources.shared import (
    Materializer,
    repartition_across_cores,
    get_target_parallelism,
)

_BATCH_BYTES = 2 << 20
_BATCH_SHINGLES = 1 << 18
# Fixed search cost per set, measured in shingles and added to the set's size.
_SET_OVERHEAD = 50
# To balance load across tasks, blocks may be up to this many times smaller than a task's capacity.
_MAX_BLOCKS = 16
# The prefilter samples this multiple of the fraction of a set's shingles that a matching set may lack.
_PREFILTER_MARGIN = 2.5
# Edge endpoint: the key of a set's representative document, and the set's node id.
_SET_TYPE = "struct<doc_order: long, doc_key: long, node: long>"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than one shingle uses its whole
    word sequence as a single shingle. Null or blank text has no shingles and never matches. See
    ``documents`` for null ids and duplicate rows. ``block_shingles`` limits the size of a task's inverted
    index and does not affect the result. Empty input produces empty output. Even a very long text's set
    is stored in one row, at eight bytes per shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 250_000
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.block_shingles < 1
            or not 0 < self._ratio <= 1
        ):
            raise ValueError(
                "shingle_words and block_shingles must be positive, and threshold above 0 and at most 1"
            )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similarity edges between distinct shingle sets, and each row's set membership.

        Edges have ``left_id``, ``right_id``, ``overlap`` and ``similarity``, with each set represented by its
        smallest document id. Members have ``doc_id``, ``n_shingles`` and that id as ``representative_id``.
        """
        corpus = DocumentTable(docs, self.id_col, self.text_col)
        with work_tables(corpus.spark) as materialize:
            members, sets, buckets, materialize = self._prepare(corpus, materialize)
            tiles = self._paired_blocks(
                buckets.withColumns({"label": col("node"), "is_settled": lit(False)}),
                materialize,
            )
            edges = self._search(
                tiles, sets, _find_all_edges, ", overlap long, similarity double"
            ).distinct()
            endpoint_ids = [
                doc_id_from_key(col(side)).alias(f"{side}_id")
                for side in ("left", "right")
            ]
            members = _with_doc_ids(members, "representative_id")
            return stored(edges.select(*endpoint_ids, "overlap", "similarity")), stored(
                members
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its connected component)."""
        return _with_doc_ids(
            self._components(DocumentTable(docs, self.id_col, self.text_col)),
            "component_id",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component. Rows with the same id and text collapse to one."""
        corpus = DocumentTable(docs, self.id_col, self.text_col)
        duplicate_keys = (
            self._components(corpus)
            .filter(col("first") != struct(*DOC_KEY_COLUMNS))
            .select(DOC_KEY_COLUMNS)
            .distinct()
        )
        tiebreak_cols = (
            col(name).cast("string")
            for name in corpus.rows.columns
            if name.startswith("carried_")
        )
        row_number = F.row_number().over(
            Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(*tiebreak_cols)
        )
        return corpus.restore(
            join_doc_metadata(corpus.rows, duplicate_keys, "left_anti")
            .withColumn("turn", row_number)
            .filter("turn = 1")
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _components(self, corpus: DocumentTable) -> DataFrame:
        """Return each row's ``DOC_KEY_COLUMNS``, ``n_shingles`` and ``first`` (smallest document key in its component)."""
        with work_tables(corpus.spark) as materialize:
            members, sets, buckets, materialize = self._prepare(corpus, materialize)
            roots = connected_components(
                self._search(self._block_tree(buckets), sets, _find_spanning_edges),
                materialize,
            )
            if not (large_buckets := buckets.filter("blocks > 1")).isEmpty():
                tiles = self._paired_blocks(
                    _with_component_labels(large_buckets, roots, materialize),
                    materialize,
                )
                roots = connected_components(
                    self._search(tiles, sets, _find_spanning_edges).union(roots),
                    materialize,
                )
            root_keys = roots.select(
                *(col(name).dropFields("node") for name in roots.columns)
            ).toDF("first", "leader")
            members_with_roots = members.join(root_keys, "first", "left")
            return stored(
                members_with_roots.select(
                    *DOC_KEY_COLUMNS,
                    "n_shingles",
                    coalesce("leader", "first").alias("first"),
                )
            )

    def _prepare(
        self, corpus: DocumentTable, keep: Materializer
    ) -> tuple[DataFrame, DataFrame, DataFrame, Materializer]:
        """Return each row with its set's representative (``first``), the candidate sets, and their buckets.

        The last return value is a materializer for tables with about as many rows as the buckets table.
        """
        sampled_sets = keep(
            self._shingled(
                corpus.texts, share=_PREFILTER_MARGIN * float(1 - self._ratio)
            )
        )
        non_empty_sets = sampled_sets.filter("n_shingles > 0").withColumn(
            "owner", xxhash64("digest")
        )
        materialize_compacted = with_file_compaction(keep, sampled_sets.count())
        representatives = materialize_compacted(
            non_empty_sets.groupBy("digest", "owner").agg(
                F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
            )
        )
        candidate_owners = self._shared_prefixes(
            non_empty_sets, _distinct_owners, "owner long"
        )
        candidate_keys = materialize_compacted(
            representatives.join(candidate_owners, "owner").select("first.*")
        )
        representative_key = coalesce("first", struct(*DOC_KEY_COLUMNS)).alias("first")
        members = sampled_sets.join(representatives, "digest", "left").select(
            *DOC_KEY_COLUMNS, "n_shingles", representative_key
        )

        texts = join_doc_metadata(
            corpus.texts, candidate_keys, "left_semi"
        ).dropDuplicates(DOC_KEY_COLUMNS)
        sets = keep(
            self._shingled(texts, share=1.0).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        sets_by_owner = sets.withColumnRenamed("node", "owner")
        prefixes = keep(
            self._shared_prefixes(
                sets_by_owner,
                _postings_to_columns,
                "node long, weight long, shingle long",
            )
        )
        buckets = self._buckets(prefixes, with_file_compaction(keep, prefixes.count()))
        return members, sets, buckets, with_file_compaction(keep, buckets.count())

    def _shingled(self, texts: DataFrame, share: float) -> DataFrame:
        return texts.mapInArrow(
            partial(
                _build_shingle_sets,
                words=self.shingle_words,
                threshold=self._ratio,
                share=min(share, 1.0),
            ),
            "doc_order long, doc_key long, digest binary, n_shingles long, n_listed long, shingles array<long>",
        )

    def _shared_prefixes(
        self, sets: DataFrame, to_columns: Callable[[Postings], dict], schema: str
    ) -> DataFrame:
        """Apply ``to_columns`` to the sampled prefix shingles that also occur in another set."""
        ratio = self._ratio
        return find_shared_fingerprints(
            sets.select("owner", "n_shingles", "shingles"),
            _build_shingle_postings,
            expected=sets.agg(zeroifnull(F.sum("n_listed"))).first()[0],
            fields=["key", "holders"],
            describe=lambda shared: to_columns(_filter_to_prefix(shared, ratio)),
            schema=schema,
        )

    def _buckets(self, postings: DataFrame, keep: Materializer) -> DataFrame:
        """Return ``bucket``, ``node``, ``weight`` and the bucket's ``blocks``. Any two similar sets share a bucket."""
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("node").alias("bucket"), F.count("*").alias("sets")
        )
        buckets = keep(
            postings.join(keep(shingle_stats.filter("sets > 1")), "shingle")
            .select("bucket", "node", "weight")
            .distinct()
        )
        weight_per_task = buckets.agg(zeroifnull(F.sum("weight"))).first()[
            0
        ] / get_target_parallelism(buckets.sparkSession)
        block_capacity = min(
            max(weight_per_task, self.block_shingles / _MAX_BLOCKS), self.block_shingles
        )
        buckets = buckets.withColumn("block_room", lit(float(block_capacity)))
        block_counts = buckets.groupBy("bucket").agg(
            self._block_count(lit(True)).alias("blocks")
        )
        return keep(buckets.join(keep(block_counts), "bucket"))

    @staticmethod
    def _block_count(condition: Column) -> Column:
        """Return the number of blocks needed for the sets matching ``condition``, capped at one block per set."""
        required_blocks = ceil(
            F.sum(when(condition, col("weight")).otherwise(0)) / F.max("block_room")
        )
        return least(required_blocks, count_if(condition)).cast("int")

    @staticmethod
    def _block_tree(buckets: DataFrame) -> DataFrame:
        """Assign sets to tiles: one tile for a small bucket, or tiles linking a large one's blocks in a binary tree."""
        block = pmod(xxhash64("node"), "blocks")
        tiles = array_distinct(
            array(xxhash64("bucket", block), xxhash64("bucket", shiftright(block, 1)))
        )
        return buckets.select(
            explode(tiles).alias("tile"), "node", col("node").alias("label")
        )

    def _paired_blocks(self, buckets: DataFrame, keep: Materializer) -> DataFrame:
        """Assign sets to tiles so that every pair in a bucket shares a tile, unless both have ``is_settled`` set."""
        is_settled = col("is_settled")
        block_counts = buckets.groupBy("bucket").agg(
            self._block_count(~is_settled).alias("open_blocks"),
            self._block_count(is_settled).alias("settled_blocks"),
        )
        block = expr(
            "if(is_settled, open_blocks + pmod(hash(node), settled_blocks), pmod(hash(node), open_blocks))"
        )
        partner_blocks = index_range(
            expr("open_blocks + if(is_settled, 0, settled_blocks)")
        )
        block_pairs = buckets.join(keep(block_counts), "bucket").withColumn(
            "partner", explode(partner_blocks)
        )
        tile = xxhash64("bucket", least(block, "partner"), greatest(block, "partner"))
        is_needed = (block != col("partner")) | expr("open_blocks + settled_blocks = 1")
        return block_pairs.filter(is_needed).select(tile.alias("tile"), "node", "label")

    def _search(
        self,
        tiles: DataFrame,
        sets: DataFrame,
        search: Callable[..., dict],
        extra_schema: str = "",
    ) -> DataFrame:
        """Run ``search`` on each tile and return its edges, with the ``left`` set ordered before the ``right``."""
        shingle_sets = sets.select(
            "node", "shingles", struct(*DOC_KEY_COLUMNS, "node").alias("set")
        )
        return (
            repartition_across_cores(tiles.join(shingle_sets, "node"), "tile")
            .sortWithinPartitions("tile", "set")
            .mapInArrow(
                partial(_search_tiles, partial(search, self._ratio)),
                f"left {_SET_TYPE}, right {_SET_TYPE}{extra_schema}",
            )
        )


def _with_doc_ids(members: DataFrame, group_id_col: str) -> DataFrame:
    ids = doc_id_from_key(struct(*DOC_KEY_COLUMNS)), doc_id_from_key(col("first"))
    return members.select(
        ids[0].alias("doc_id"), "n_shingles", ids[1].alias(group_id_col)
    )


def _with_component_labels(
    buckets: DataFrame, roots: DataFrame, keep: Materializer
) -> DataFrame:
    """Label each set with its current component, and flag each bucket's largest component as ``is_settled``."""
    roots = roots.selectExpr("node.node AS node", "root.node AS root")
    labelled = keep(
        buckets.join(roots, "node", "left").withColumn(
            "label", coalesce("root", "node")
        )
    )
    component_weights = labelled.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    largest = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "label"))["label"].alias("largest")
    )
    return keep(
        labelled.join(keep(largest), "bucket").withColumn(
            "is_settled", col("label") == col("largest")
        )
    )


def _prefix_length(sizes: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return one more than the number of a set's shingles that a matching set may lack."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def _build_shingle_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
    """Yield one posting per sampled shingle, with its set's size and sample size packed into the tag."""
    for batch in slice_batches(batches, "shingles", _BATCH_SHINGLES):
        keys, offsets = items_of(batch["shingles"])
        sample_sizes = np.diff(offsets)
        tags = batch["n_shingles"].to_numpy() << 32 | sample_sizes
        yield {
            "key": keys,
            "owner": batch["owner"].to_numpy().repeat(sample_sizes),
            "tag": tags.repeat(sample_sizes),
        }


def _filter_to_prefix(shared: Postings, threshold: Fraction) -> Postings:
    """Keep the shared postings in each set's prefix. Unique shingles are the rarest, so they fill the prefix first."""
    starts, counts = find_runs(shared["owner"])
    sizes, sample_sizes = np.divmod(shared["tag"][starts], 1 << 32)
    remaining_slots = (_prefix_length(sizes, threshold) - (sample_sizes - counts)).clip(
        0, counts
    )
    prefix_indices = np.lexsort((shared["key"], shared["holders"], shared["owner"]))[
        ranges(starts, remaining_slots)
    ]
    return {name: values[prefix_indices] for name, values in shared.items()}


def _distinct_owners(postings: Postings) -> dict[str, np.ndarray]:
    return {"owner": np.unique(postings["owner"])}


def _postings_to_columns(postings: Postings) -> dict[str, np.ndarray]:
    return {
        "node": postings["owner"],
        "weight": (postings["tag"] >> 32) + _SET_OVERHEAD,
        "shingle": postings["key"],
    }


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the word hashes of all texts, and each text's offsets into it."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[words.indices.to_numpy()], lengths_to_offsets(
        word_lists.value_lengths().fill_null(0).to_numpy()
    )


def _build_shingle_sets(
    batches: Iterator[pa.RecordBatch], words: int, threshold: Fraction, share: float
) -> Iterator[pa.RecordBatch]:
    """Build each text's set. ``shingles`` samples the lowest ``share`` of the hash range, at least a prefix's length."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        hashes, offsets = _hash_words(batch["text"])
        # Zero-pad each text so that shingles never span two texts and a short text still forms one shingle.
        padded = np.insert(hashes, offsets[1:].repeat(words - 1), 0)
        shingles = np.zeros(len(padded) - words + 1, np.uint64)
        for i in range(words):
            shingles = mix64(shingles * HASH_INCREMENT + padded[i : i + len(shingles)])

        digests, sizes, samples = [], [], []
        for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
            count = max(stop - start - words + 1, min(stop - start, 1))
            doc_shingles = np.sort(shingles[start + row * (words - 1) :][:count])
            doc_shingles = doc_shingles[find_runs(doc_shingles)[0]]
            digests.append(xxhash.xxh3_128_digest(doc_shingles))
            sizes.append(len(doc_shingles))
            samples.append(
                doc_shingles[
                    : max(
                        doc_shingles.searchsorted(max_hash, "right"),
                        _prefix_length(len(doc_shingles), threshold),
                    )
                ]
            )
        sample_sizes = np.fromiter(map(len, samples), np.int64)
        shingle_lists = to_list_array(
            np.concatenate(samples).view(np.int64), lengths_to_offsets(sample_sizes)
        )
        columns = {
            "digest": digests,
            "n_shingles": sizes,
            "n_listed": sample_sizes,
            "shingles": shingle_lists,
        }
        yield pa.record_batch({name: batch[name] for name in DOC_KEY_COLUMNS} | columns)


def _search_tiles(
    search: Callable[..., dict], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_group(batches, "tile", "shingles", _BATCH_SHINGLES):
        (tokens, offsets), labels = (
            items_of(batch["shingles"]),
            batch["label"].to_numpy().copy(),
        )
        edges_by_tile = []
        for start, count in zip(*find_runs(batch["tile"].to_numpy())):
            tile_offsets = offsets[start : start + count + 1]
            edges = search(
                tokens[tile_offsets[0] : tile_offsets[-1]],
                tile_offsets - tile_offsets[0],
                labels[start : start + count],
            )
            edges_by_tile.append(
                edges | {side: start + edges[side] for side in ("left", "right")}
            )
        edges = {
            name: np.concatenate([tile_edges[name] for tile_edges in edges_by_tile])
            for name in edges_by_tile[0]
        }
        yield pa.record_batch(
            edges | {side: batch["set"].take(edges[side]) for side in ("left", "right")}
        )


def _find_all_edges(
    threshold: Fraction, tokens: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> dict:
    pairs = find_similar_pairs(tokens, offsets, threshold, labels, spanning=False)
    (left, right, overlap), sizes = np.fromiter(pairs, (np.int64, 3)).T, np.diff(
        offsets
    )
    return {
        "left": left,
        "right": right,
        "overlap": overlap,
        "similarity": overlap / (sizes[left] + sizes[right] - overlap),
    }


def _find_spanning_edges(
    threshold: Fraction, tokens: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> dict:
    """Return edges linking each set directly to the first set of its connected component within the tile."""
    deque(
        find_similar_pairs(tokens, offsets, threshold, labels, spanning=True), maxlen=0
    )
    _, root_indices, components = np.unique(
        labels, return_index=True, return_inverse=True
    )
    non_root_indices = (root_indices[components] < np.arange(len(labels))).nonzero()[0]
    return {
        "left": root_indices[components[non_root_indices]],
        "right": non_root_indices,
    }

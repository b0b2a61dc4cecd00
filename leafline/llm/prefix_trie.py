"""Build a prefix trie over conversations to find shared prefixes and the tokens that prefix caching would save.

Each conversation is encoded as a *path* of 20 bytes per turn, so the text is never shuffled. Sorting by path
makes a node's conversations contiguous, and a few *splitter* paths range-partition that order into shards.
Only nodes on a splitter's path can then span shards, so the trie of the splitters is broadcast. Each shard
computes all other nodes in a single scan and emits partial aggregates for the splitter trie's nodes, which
are merged afterwards. Splitters include the conversation id, so even duplicates can be spread across shards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from leafline.llm.documents import quoted_col
from leafline.llm.frames import choose_num_partitions, stored, work_tables

# Each step in a path is a turn's truncated SHA-256 digest followed by the turn's weight.
_DIGEST_BYTES, _WEIGHT_BYTES = 16, 4
_STEP_BYTES = _DIGEST_BYTES + _WEIGHT_BYTES
ROOT_ID = bytes(_DIGEST_BYTES)

_SAMPLES_PER_SHARD = 16
# These two limits bound the broadcast size. They affect shard boundaries but never the result.
_MAX_SHARDS = 1 << 15
_MOST_SKELETON_NODES = 1 << 19
_BATCH_ROWS = 10_000

_SUM_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_SCAN_SCHEMA = pa.schema(
    dict.fromkeys(["node_id", "parent_id"], pa.binary())
    | dict.fromkeys(["conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS], pa.int64())
    | {"conv_ids": pa.list_(pa.int64()), "is_partial": pa.bool_()}
)
_DIGEST_SCHEMA = pa.schema({"node_id": pa.binary(), "ends_sha256": pa.string()})


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie. ``nodes`` has one row per distinct prefix of turns, plus the root at ``depth`` 0.

    ``n_convs`` counts the conversations that start with the node's prefix. ``conv_id`` is the smallest of their
    ids; the node represents turn number ``depth`` of that conversation. ``n_leaves`` and ``saved_tokens`` are
    totals over the subtree, including the node. ``saved_tokens`` is the weight saved by processing shared turns once.

    ``endings`` lists the conversations that end at each ``node_id`` as ascending ``conv_ids``, one row per shard.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids that end at each node.

        Partial digests cannot be merged, so a node's id lists are streamed through the hash one at a time.
        """
        ids = (
            array_join(col("conv_ids").cast("array<string>"), ",")
            .cast("binary")
            .alias("ids")
        )
        sorted_endings = self.endings.repartition("node_id").sortWithinPartitions(
            "node_id", col("conv_ids")[0]
        )
        digests = sorted_endings.select("node_id", ids).mapInArrow(
            _compute_ending_digests, from_arrow_schema(_DIGEST_SCHEMA)
        )
        return self.nodes.join(digests.hint("shuffle_hash"), "node_id", "left").fillna(
            hashlib.sha256().hexdigest(), "ends_sha256"
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    weigh: Callable[[Column], Column] = length,
    shard_turns: int = 500_000,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> PrefixTrie:
    """Build the trie of all conversations. Turns are compared by a 128-bit SHA-256 prefix of their role and text.

    ``conversations`` can supply additional ids; a conversation with no turns ends at the root. ``weigh`` returns
    a text's token count and defaults to its length in code points. ``shard_turns`` is the target turns per task.

    Turns are ordered by ``turn_col``, nulls first, with ties broken deterministically by digest. Duplicate rows
    count as repeated turns. A null role or text is treated as empty, and rows with a null id are dropped.
    Other columns are ignored. Empty input produces no nodes. Each text is hashed once regardless of length,
    and a conversation is stored as 20 bytes per turn.
    """
    spark = turns.sparkSession
    role, text = (
        coalesce(quoted_col(name).cast("string"), lit(""))
        for name in (role_col, text_col)
    )
    conv_id = quoted_col(id_col).cast("long").alias("conv_id")
    steps = turns.select(
        conv_id,
        struct(
            quoted_col(turn_col).alias("turn"), _encode_step(role, text, weigh)
        ).alias("own"),
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    path = unhex(array_join(sort_array(collect_list("own"))["step"], "")).alias("path")

    with work_tables(spark) as materialize:
        paths = materialize(steps.dropna(subset="conv_id").groupBy("conv_id").agg(path))
        splitter_trie = spark.sparkContext.broadcast(
            _SplitterTrie(_choose_splitters(paths, shard_turns))
        )

        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard_ids = map(
                    splitter_trie.value.shard_of, _iter_rows([batch], "path", "conv_id")
                )
                yield batch.append_column("shard", pa.array(shard_ids, pa.int32()))

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id, rows in groupby(
                _iter_rows(batches, "shard", "path", "conv_id"), itemgetter(0)
            ):
                nodes = _ShardScanner(shard_id, splitter_trie.value).nodes(
                    row[1:] for row in rows
                )
                yield from _rows_to_batches(
                    map(attrgetter(*_SCAN_SCHEMA.names), nodes), _SCAN_SCHEMA
                )

        assigned_paths = paths.mapInArrow(
            assign_shards, "conv_id long, path binary, shard int"
        )
        shards = assigned_paths.repartitionById(
            len(splitter_trie.value.splitters) + 1, "shard"
        )
        shard_nodes = stored(
            shards.sortWithinPartitions("path", "conv_id").mapInArrow(
                scan_shards, from_arrow_schema(_SCAN_SCHEMA)
            )
        )
    return PrefixTrie(
        _merge_shard_nodes(shard_nodes),
        shard_nodes.where(size("conv_ids") > 0).select("node_id", "conv_ids"),
    )


def _encode_step(
    role: Column, text: Column, weigh: Callable[[Column], Column]
) -> Column:
    """Encode a turn as a hex-encoded path step."""
    digest = sha2(concat_ws(":", length(role), role, text), 256).substr(
        1, 2 * _DIGEST_BYTES
    )
    return concat(
        digest, lpad(F.hex(zeroifnull(weigh(text).cast("int"))), 2 * _WEIGHT_BYTES, "0")
    ).alias("step")


def _choose_splitters(paths: DataFrame, shard_turns: int) -> list[tuple[bytes, int]]:
    """Sample range boundaries that split the sorted paths into roughly equal shards. Very long paths are truncated."""
    load = length("path") / _STEP_BYTES + 1
    total_load = paths.agg(F.sum(load)).first()[0] or 1
    n_shards = min(
        choose_num_partitions(paths.sparkSession, total_load, shard_turns), _MAX_SHARDS
    )
    uniform_hash = pmod(xxhash64("conv_id"), lit(2**53)) / 2**53
    sample = paths.where(
        uniform_hash < load * (_SAMPLES_PER_SHARD * n_shards / total_load)
    )
    truncated_path = substring(
        "path", 1, _STEP_BYTES * (_MOST_SKELETON_NODES // (2 * n_shards))
    ).alias("path")
    sorted_sample = sample.select(truncated_path, "conv_id").orderBy("path", "conv_id")
    splitters = sorted_sample.where(
        (monotonically_increasing_id() + 1) % _SAMPLES_PER_SHARD == 0
    ).limit(2 * n_shards)
    return sorted((bytes(path), conv_id) for path, conv_id in splitters.collect())


def _merge_shard_nodes(shard_nodes: DataFrame) -> DataFrame:
    """Aggregate the partial nodes across shards and set their children's ``parent_conv_id`` to the minimum id."""
    aggregations = [
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    ]
    merged_nodes = (
        shard_nodes.where("is_partial")
        .groupBy("node_id", "parent_id", "depth")
        .agg(*aggregations)
    )
    parents = broadcast(
        merged_nodes.selectExpr("node_id AS parent_id", "conv_id AS smallest")
    )
    nodes = shard_nodes.where("NOT is_partial").unionByName(
        merged_nodes, allowMissingColumns=True
    )
    joined = nodes.join(parents, "parent_id", "left")
    return joined.withColumn(
        "parent_conv_id", coalesce("smallest", "parent_conv_id")
    ).select(_SCAN_SCHEMA.names[:-2])


class _SplitterTrie:
    """The trie of the splitter paths. A node's owner is the last shard containing any of its conversations."""

    def __init__(self, splitters: list[tuple[bytes, int]]) -> None:
        self.splitters = splitters
        self.owners = {ROOT_ID: len(splitters)}
        for shard_id, (path, _) in enumerate(splitters, start=1):
            node_id = ROOT_ID
            for start in range(0, len(path), _STEP_BYTES):
                node_id = _child_id(node_id, path[start : start + _STEP_BYTES])
                self.owners[node_id] = shard_id

    def shard_of(self, conversation: tuple[bytes, int]) -> int:
        return bisect_right(self.splitters, conversation)


@dataclass(slots=True)
class _Node:
    node_id: bytes
    parent_id: bytes | None
    depth: int
    weight: int
    conv_id: int
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    is_partial: bool = False
    conv_ids: list[int] = field(default_factory=list)
    children: list[_Node] = field(default_factory=list)


class _ShardScanner:
    """Scans sorted conversations in one pass, holding only the nodes on the current path and their children."""

    def __init__(self, shard_id: int, splitter_trie: _SplitterTrie) -> None:
        self._number = shard_id
        self._owners = splitter_trie.owners
        self._open: list[_Node] = []

    def nodes(self, conversations: Iterable[tuple[bytes, int]]) -> Iterator[_Node]:
        previous_path = b""
        for path, conv_id in conversations:
            if not self._open:
                self._open.append(_Node(ROOT_ID, None, 0, 0, conv_id))
            common_steps = _common_prefix_steps(previous_path, path)
            yield from self._close_below(common_steps)
            for start in range(common_steps * _STEP_BYTES, len(path), _STEP_BYTES):
                step = path[start : start + _STEP_BYTES]
                parent_id = self._open[-1].node_id
                weight = int.from_bytes(step[_DIGEST_BYTES:], signed=True)
                self._open.append(
                    _Node(
                        _child_id(parent_id, step),
                        parent_id,
                        len(self._open),
                        weight,
                        conv_id,
                    )
                )
            self._open[-1].conv_ids.append(conv_id)
            previous_path = path
        yield from self._close_below(-1)

    def _close_below(self, depth: int) -> Iterator[_Node]:
        """Pop and finalize the open nodes deeper than ``depth``.

        Only the owner shard adds once-per-node counts. It can also detect leaves, because children sort last.
        """
        while len(self._open) > depth + 1:
            node = self._open.pop()
            node.is_partial = node.node_id in self._owners
            is_owner = self._owners.get(node.node_id, self._number) == self._number
            node.n_convs += len(node.conv_ids)
            node.n_leaves += is_owner and not node.children
            node.saved_tokens += (node.n_convs - is_owner) * node.weight
            for child in node.children:
                child.parent_conv_id = node.conv_id
                yield child
            node.children.clear()
            if not self._open:
                yield node
                return
            parent = self._open[-1]
            parent.children.append(node)
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_children += is_owner
            parent.n_convs += node.n_convs
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens


def _child_id(parent_id: bytes, step: bytes) -> bytes:
    return hashlib.blake2b(parent_id + step, digest_size=_DIGEST_BYTES).digest()


def _common_prefix_steps(previous_path: bytes, path: bytes) -> int:
    if path.startswith(previous_path):
        return len(previous_path) // _STEP_BYTES
    offsets = range(0, len(previous_path), _STEP_BYTES)
    return (
        next(
            i
            for i in offsets
            if previous_path[i : i + _STEP_BYTES] != path[i : i + _STEP_BYTES]
        )
        // _STEP_BYTES
    )


def _compute_ending_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_digest(rows: Iterable[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256()
        for i, (_, ids) in enumerate(rows):
            hasher.update(b"," + ids if i else ids)
        return hasher.hexdigest()

    rows_by_node = groupby(_iter_rows(batches, "node_id", "ids"), itemgetter(0))
    return _rows_to_batches(
        ((node_id, compute_digest(rows)) for node_id, rows in rows_by_node),
        _DIGEST_SCHEMA,
    )


def _iter_rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in names)
        )


def _rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

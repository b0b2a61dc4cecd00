"""Learned partitions of bounded size, however many vectors there are.

One ``Router`` cuts all vectors into parts. Each part that is still too large gets a router of its own, fitted
in a task on a sample of its rows, and so on. Only the first router is broadcast; the others lie in tables, one
per level. A part's probability for a query is the product of those on the way to it.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from leafline.llm.batches import (
    HASH_INCREMENT,
    items_of,
    mix64,
    cache_per_worker,
    slice_batches,
)
from leafline.llm.frames import index_range, stored, work_tables
from leafline.llm.router import Router
from leafline.operators.keyed import aggregate_by_key
from leafline.sources.shared import Materializer, repartition_across_cores

# Two columns that together name a query.
QUERY_KEY_COLUMNS = ["id", "key"]
BATCH_VALUES = 1 << 18

_SAMPLES_PER_PARTITION = 64
_INNER_SAMPLE = 2048
_INNER_STEPS = 150
_LEAST_SAMPLED_PER_PART = 16
# Parts that come of cutting up to this many rows stay together as one *cell*, to which a query travels only once.
_CELL_ROWS = 4096
_ROUTING_BATCH_ROWS = 8192


@dataclass(frozen=True)
class RouterTree:
    root: Router
    levels: Sequence[DataFrame]
    width: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        width: int,
        sample_size: int,
        partitions: int | None,
        part_rows: int,
        seed: int,
    ) -> tuple[RouterTree, DataFrame]:
        """The tree for rows of ``id`` and ``vector``, and all of them with their ``part`` and ``cell``, stored.

        A part stays over ``part_rows`` only if its vectors cannot be told apart.
        """
        sample = np.unique(
            vectors_to_matrix(
                sample_rows(rows, sample_size, seed).toArrow()["vector"], width
            ),
            axis=0,
        )
        root = Router.fit(
            sample,
            min(
                partitions or max(len(sample) // _SAMPLES_PER_PARTITION, 1), len(sample)
            ),
            seed,
        )
        levels, settled = [], []
        with work_tables(rows.sparkSession) as keep:
            rows = keep(
                _route_by_root(rows, root, width, 1).withColumn("cell", col("part"))
            )
            while (
                routers := _fit_inner_routers(rows, width, part_rows, seed, keep)
            ) is not None:
                levels.append(routers)
                settled.append(rows.join(routers, "part", "left_anti"))
                inner = rows.drop("cell").join(routers.drop("router"), "part")
                rows = keep(
                    _route_by_partition(inner, routers, width, 1).withColumn(
                        "cell", coalesce("cell", "part")
                    )
                )
            for earlier in settled:
                rows = rows.unionByName(earlier)
            return cls(root, levels, width), stored(rows.drop("log_p"))

    def likeliest_parts(
        self, queries: DataFrame, count: int, keep: Materializer
    ) -> DataFrame:
        """For each ``QUERY`` with its ``vector``, the most probable parts, numbered by ``probe`` from 0."""
        probe = row_number().over(
            Window.partitionBy(QUERY_KEY_COLUMNS).orderBy(desc("log_p"), "part")
        )

        def best(parts: DataFrame) -> DataFrame:
            return keep(
                parts.select(*QUERY_KEY_COLUMNS, "part", "log_p")
                .withColumn("probe", probe)
                .filter(col("probe") <= count)
            )

        beam = best(
            _route_by_root(queries, self.root, self.width, count, keeps_vector=False)
        )
        for routers in self.levels:
            inner = beam.join(routers, "part", "left_semi").join(
                queries, QUERY_KEY_COLUMNS
            )
            below = _route_by_partition(
                inner, routers, self.width, count, keeps_vector=False
            )
            beam = best(beam.join(routers, "part", "left_anti").unionByName(below))
        return beam.withColumn("probe", col("probe") - 1).drop("log_p")


def sample_rows(rows: DataFrame, size: int, seed: int) -> DataFrame:
    return rows.orderBy(_sampling_hash(seed)).limit(size)


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of one width. What a query has beyond it would only meet zeros."""
    values, offsets = items_of(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def count_blocks_per_key(
    rows: DataFrame, key: str, block_rows: int, name: str
) -> DataFrame:
    """Into how many blocks the rows of each key must be dealt."""
    return aggregate_by_key(
        rows, [key], ceil(F.count("*") / block_rows).cast("int").alias(name)
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "id", "vector")


def _fit_inner_routers(
    rows: DataFrame, width: int, part_rows: int, seed: int, keep: Materializer
) -> DataFrame | None:
    """A stored ``router`` for each large ``part`` that can be cut, with the ``cell`` that its pieces share, if any."""
    large = keep(rows.groupBy("part").count().filter(col("count") > part_rows))
    if large.isEmpty():
        return None

    def fit(sampled: pa.Table) -> pa.Table:
        sample = np.unique(vectors_to_matrix(sampled["vector"], width), axis=0)
        size = sampled["count"][0].as_py()
        parts = min(
            max(min(size, _INNER_SAMPLE) // _SAMPLES_PER_PARTITION, 2),
            len(sample) // _LEAST_SAMPLED_PER_PART,
        )
        router = (
            Router.fit(sample, parts, seed, _INNER_STEPS, zoom=True)
            if parts > 1
            else None
        )
        packed = []
        if (
            router
            and len(np.unique(router.log_probabilities(sample).argmax(axis=1))) > 1
        ):
            np.savez(weights := io.BytesIO(), *astuple(router))
            packed.append(weights.getvalue())
        return sampled.select(["part", "count"])[: len(packed)].append_column(
            "router", pa.array(packed, pa.binary())
        )

    samples = (
        rows.join(large, "part")
        .filter(pmod(_sampling_hash(seed), "count") < _INNER_SAMPLE)
        .distinct()
    )
    routers = (
        repartition_across_cores(samples, "part")
        .groupBy("part")
        .applyInArrow(fit, "part long, count long, router binary")
    )
    routers = stored(
        routers.withColumn("cell", when(col("count") <= _CELL_ROWS, col("part"))).drop(
            "count"
        )
    )
    return None if routers.isEmpty() else routers


def _route_by_root(
    rows: DataFrame, root: Router, width: int, count: int, keeps_vector: bool = True
) -> DataFrame:
    shared = cache_per_worker(rows.sparkSession, lambda: root)
    rows = rows.selectExpr("*", "0L AS part", "0D AS log_p")

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "vector", BATCH_VALUES):
            yield from _route_to_children(
                pa.table(batch), shared(), width, count, keeps_vector
            ).to_batches()

    return rows.mapInArrow(
        route, (rows if keeps_vector else rows.drop("vector")).schema
    )


def _route_by_partition(
    rows: DataFrame,
    routers: DataFrame,
    width: int,
    count: int,
    keeps_vector: bool = True,
) -> DataFrame:
    """Route each row by the router of its ``part``, which goes to as many tasks as its rows need."""

    def route(own: pa.Table, packed: pa.Table) -> pa.Table:
        router = Router(*np.load(io.BytesIO(packed["router"][0].as_py())).values())
        return _route_to_children(own, router, width, count, keeps_vector)

    counts = count_blocks_per_key(rows, "part", _ROUTING_BATCH_ROWS, "blocks")
    dealt = (
        rows.join(counts, "part")
        .withColumn("block", pmod(F.hash("id", "vector"), "blocks"))
        .drop("blocks")
    )
    served = routers.join(counts, "part").select(
        "part", explode(index_range(col("blocks"))), "router"
    )
    together = dealt.groupBy("part", "block").cogroup(
        served.toDF("own", "turn", "router").groupBy("own", "turn")
    )
    return together.applyInArrow(
        route, (dealt if keeps_vector else dealt.drop("vector")).schema
    ).drop("block")


def _route_to_children(
    rows: pa.Table, router: Router, width: int, count: int, keeps_vector: bool
) -> pa.Table:
    """Each row once for each of the ``count`` most probable pieces of its ``part``, with that piece's ``log_p``."""
    log_p = router.log_probabilities(vectors_to_matrix(rows["vector"], width))
    pieces = np.argsort(-log_p, axis=1, kind="stable")[:, :count]
    places = np.arange(len(rows)).repeat(pieces.shape[1])
    pieces = pieces.ravel()
    parts = mix64(
        rows["part"].to_numpy().view(np.uint64)[places] * HASH_INCREMENT
        + (pieces + 1).astype(np.uint64)
    )
    passed = {
        "part": parts.view(np.int64),
        "log_p": rows["log_p"].to_numpy()[places] + log_p[places, pieces],
    }
    names = (name for name in rows.column_names if keeps_vector or name != "vector")
    return pa.table(
        {
            name: passed[name] if name in passed else rows[name].take(places)
            for name in names
        }
    )

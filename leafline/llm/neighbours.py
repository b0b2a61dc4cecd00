"""Approximate nearest neighbour search by inner product, over learned partitions.

A ``RouterTree`` assigns every vector to its most probable partition and routes each query to several. Queries
and vectors are then cogrouped into tiles of bounded size, where candidates are ranked by exact inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from leafline.llm.batches import find_runs
from leafline.llm.documents import quoted_col
from leafline.llm.frames import index_range, stored, work_tables
from leafline.llm.router_tree import (
    QUERY_KEY_COLUMNS,
    BATCH_VALUES,
    RouterTree,
    vectors_to_matrix,
    count_blocks_per_key,
    sample_rows,
)
from leafline.sources.shared import Materializer

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

_CANDIDATE_SCHEMA = "id long, key long, probe int, vec_id long, score double"
_PROBE_ALL_PARTITIONS = 2**31 - 1
_TILE_ROWS = 4096


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of the valid vectors and the router tree that partitioned them.

    The vectors are stored in the shared folder with their partition id, ``part``. A row is valid if it has an
    id and a non-zero vector of finite values. Shorter vectors are zero-padded. Duplicate rows are separate
    candidates. A search returns no rows if either the vectors or the queries are empty.
    """

    rows: DataFrame
    tree: RouterTree | None
    id_col: str
    vector_col: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        sample_size: int = 8192,
        partitions: int | None = None,
        part_rows: int = 512,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> NeighbourIndex:
        """Fit the root router on at most ``sample_size`` rows sampled by hash, and index all rows.

        By default the root has one partition per 64 distinct vectors in the sample. A partition with more than
        ``part_rows`` vectors is split again, by a router fitted on up to about 2,048 of them.
        """
        valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
        width = valid_df.agg(F.max(size("vector"))).first()[0]
        if width is None:
            return cls(valid_df, None, id_col, vector_col)
        tree, rows = RouterTree.fit(
            valid_df, width, sample_size, partitions, part_rows, seed
        )
        return cls(rows, tree, id_col, vector_col)

    def search(
        self, queries: DataFrame, k: int, probes: int, *, tile_rows: int = _TILE_ROWS
    ) -> DataFrame:
        """Find each query's top ``k`` rows in its ``probes`` most probable partitions, excluding its own id.

        Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the inner product in double precision;
        ties go to the smaller id. Invalid queries are dropped and duplicate queries are deduplicated.
        """
        if min(k, probes, tile_rows) < 1:
            raise ValueError("k, probes and tile_rows must be positive")
        if self.tree is None:
            return queries.sparkSession.createDataFrame([], RESULT_SCHEMA)
        with work_tables(queries.sparkSession) as materialize:
            ranked_df = self._ranked(
                materialize(self._asked(queries)), k, probes, tile_rows, materialize
            )
            return stored(
                ranked_df.select(col("id").alias("query_id"), "rank", "vec_id", "score")
            )

    def rows_per_query(self, queries: DataFrame, probes: int) -> float:
        """Return the average number of rows scanned per query, as a measure of search cost."""
        if self.tree is None:
            return 0.0
        with work_tables(queries.sparkSession) as materialize:
            valid_queries_df = materialize(self._asked(queries))
            probed_df = self.tree.likeliest_parts(
                valid_queries_df, probes, materialize
            ).join(self.rows.groupBy("part").count(), "part")
            return (probed_df.agg(F.sum("count")).first()[0] or 0) / max(
                valid_queries_df.count(), 1
            )

    def recall_by_probes(
        self, queries: DataFrame, k: int, *, sample_size: int = 256, seed: int = 1
    ) -> list[float]:
        """Return the recall at ``k`` for 1, 2, ... probes, up to the number that reaches full recall.

        The ground truth comes from a brute-force search for at most ``sample_size`` queries, sampled by hash.
        """
        if self.tree is None:
            return [1.0]
        with work_tables(queries.sparkSession) as materialize:
            exact_df = self._ranked(
                materialize(sample_rows(self._asked(queries), sample_size, seed)),
                k,
                _PROBE_ALL_PARTITIONS,
                _TILE_ROWS,
                materialize,
            )
            probe_indices = exact_df.select("probe").toArrow()["probe"].to_numpy()
        return (np.bincount(probe_indices).cumsum() / len(probe_indices)).tolist() or [
            1.0
        ]

    def _asked(self, queries: DataFrame) -> DataFrame:
        return (
            _filter_valid_vectors(queries, self.id_col, self.vector_col)
            .distinct()
            .withColumn("key", xxhash64("vector"))
        )

    def _ranked(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        tile_rows: int,
        keep: Materializer,
    ) -> DataFrame:
        """Return each query's top ``k`` neighbours, with the zero-based ``probe`` that found each one."""
        cells_df = self.rows.select("part", "cell").distinct()
        probed_df = self.tree.likeliest_parts(queries, probes, keep).join(
            cells_df, "part"
        )
        cell_probes_df = keep(
            probed_df.groupBy(*QUERY_KEY_COLUMNS, "cell").agg(
                collect_list(struct("part", "probe")).alias("probes")
            )
        )
        block_counts_df = count_blocks_per_key(
            cell_probes_df, "cell", tile_rows, "query_block"
        )
        block_counts_df = keep(
            block_counts_df.join(
                count_blocks_per_key(self.rows, "cell", tile_rows, "row_block"), "cell"
            )
        )

        def group_by_tile(
            df: DataFrame, block_col: str, other_block_col: str
        ) -> GroupedData:
            bucketed_df = df.join(block_counts_df, "cell").withColumn(
                block_col, pmod(F.hash("id", "vector"), block_col)
            )
            return bucketed_df.withColumn(
                other_block_col, explode(index_range(col(other_block_col)))
            ).groupBy(block_counts_df.columns)

        width = self.tree.width
        candidates_df = (
            group_by_tile(
                cell_probes_df.join(queries, QUERY_KEY_COLUMNS),
                "query_block",
                "row_block",
            )
            .cogroup(group_by_tile(self.rows, "row_block", "query_block"))
            .applyInArrow(
                lambda tile_queries, rows: _top_k_in_tile(tile_queries, rows, k, width),
                _CANDIDATE_SCHEMA,
            )
        )
        rank_window = Window.partitionBy(QUERY_KEY_COLUMNS).orderBy(
            desc("score"), "vec_id"
        )
        return candidates_df.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    target_recall: float = 0.96,
    **index_options,
) -> DataFrame:
    """Index the vectors and search with the fewest probes whose measured recall reaches the target."""
    index = NeighbourIndex.build(vectors, **index_options)
    recalls = index.recall_by_probes(queries, k)
    return index.search(
        queries, k, probes=1 + sum(recall < target_recall for recall in recalls[:-1])
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        quoted_col(id_col).cast("long").alias("id"),
        quoted_col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return df.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _top_k_in_tile(
    tile_queries: pa.Table, rows: pa.Table, k: int, width: int
) -> pa.Table:
    """Return each query's top ``k`` rows in every partition that it probes within the tile."""
    probes = tile_queries["probes"].combine_chunks()
    query_indices, (partition_ids, probe_indices) = (
        probes.value_parent_indices(),
        probes.flatten().flatten(),
    )

    def search_partition(partition_id: int) -> pa.Table:
        in_partition = pc.equal(partition_ids, partition_id)
        queries = (
            tile_queries.drop("probes")
            .take(query_indices.filter(in_partition))
            .append_column("probe", probe_indices.filter(in_partition))
        )
        return _top_k_in_partition(
            queries, rows.filter(pc.equal(rows["part"], partition_id)), k, width
        )

    return pa.concat_tables(
        map(search_partition, partition_ids.unique().to_pylist() or [0])
    )


def _top_k_in_partition(
    queries: pa.Table, rows: pa.Table, k: int, width: int
) -> pa.Table:
    """Return each query's top ``k`` rows by inner product.

    Rounding in a matrix product varies with position, which would give identical vectors different scores.
    The product is therefore only used to shortlist candidates, with a margin for its rounding error, and
    these are rescored with a fixed summation order.
    """
    rows = rows.sort_by("id")
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    query_matrix, row_matrix = (
        vectors_to_matrix(table["vector"], width) for table in (queries, rows)
    )
    error_bounds = (
        4
        * width
        * np.finfo(float).eps
        * np.abs(query_matrix)
        @ np.abs(row_matrix).max(axis=0, initial=0)
    )
    batch_results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    batch_size = max(BATCH_VALUES // max(len(rows), 1), 1)
    for offset in range(0, len(queries) if len(rows) else 0, batch_size):
        batch = slice(offset, offset + batch_size)
        is_different_id = query_ids[batch, None] != row_ids
        approx_scores = np.where(
            is_different_id, query_matrix[batch] @ row_matrix.T, -np.inf
        )
        thresholds = (
            np.partition(approx_scores, -min(k, len(rows)), axis=1)[
                :, -min(k, len(rows))
            ]
            - error_bounds[batch]
        )
        query_indices, row_indices = (
            is_different_id & ~(approx_scores < thresholds[:, None])
        ).nonzero()
        scores = np.zeros(len(query_indices))
        for query_values, row_values in zip(query_matrix[batch].T, row_matrix.T):
            scores += query_values[query_indices] * row_values[row_indices]
        order = np.lexsort((-scores, query_indices))
        starts, counts = find_runs(query_indices)
        top_k = order[np.arange(len(order)) - starts.repeat(counts) < k]
        batch_results.append(
            (offset + query_indices[top_k], row_indices[top_k], scores[top_k])
        )
    query_indices, row_indices, scores = map(np.concatenate, zip(*batch_results))
    matched_queries = queries.select([*QUERY_KEY_COLUMNS, "probe"]).take(query_indices)
    return matched_queries.append_column(
        "vec_id", pa.array(row_ids[row_indices])
    ).append_column("score", pa.array(scores))

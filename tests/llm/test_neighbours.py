import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from leafline.llm import queries
from leafline.llm.frames import stored
from leafline.llm.neighbours import NeighbourIndex, find_nearest_neighbours
from leafline.llm.router import balanced_partition, l2_normalise, build_knn_graph
from tests.llm.corpora import table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id][0]).cumsum(axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, start=1)
        )


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(20, 16))[rng.integers(20, size=count)] + 0.4 * rng.normal(
        size=(count, 16)
    )


def test_partitions_are_balanced_with_low_edge_cut():
    points = l2_normalise(make_clustered_vectors(2000))
    graph = build_knn_graph(points)
    labels = balanced_partition(points, graph, 10, np.random.default_rng(0))
    assert np.bincount(labels).max() <= 210
    assert (labels[graph] == labels[:, None]).mean() > 0.9


def test_probing_all_partitions_is_exact_with_duplicate_vectors(spark, many_partitions):
    vectors = make_clustered_vectors(600) * np.random.default_rng(1).uniform(
        0.2, 3, size=(600, 1)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = NeighbourIndex.build(
        table(spark, rows, SCHEMA), sample_size=300, partitions=2, part_rows=40
    )
    result = index.search(table(spark, rows[:70], SCHEMA), k=7, probes=99, tile_rows=50)
    assert index.rows.count() == 600 and len(index.tree.levels) > 1
    assert sorted(map(tuple, result.collect())) == list(brute_force(rows, range(70), 7))


def test_few_probes_give_high_recall_on_clustered_vectors(spark):
    vectors = table(
        spark, list(enumerate(make_clustered_vectors(4000).tolist())), SCHEMA
    )
    recalls = NeighbourIndex.build(
        vectors, sample_size=2000, partitions=30
    ).recall_by_probes(vectors, 10)
    assert recalls[:5][-1] > 0.9 and recalls[-1] == 1


def test_query_cost_scales_sublinearly_with_index_size(spark):
    def measure_rows_per_query(count):
        rng = np.random.default_rng(count)
        points = rng.normal(size=(count // 100, 32)).repeat(
            100, axis=0
        ) + 0.3 * rng.normal(size=(count, 32))
        rows = list(enumerate(l2_normalise(points).astype(float)))
        vectors = spark.createDataFrame(
            pa.table(dict(zip(["vec_id", "embedding"], zip(*rows))))
        )
        index = NeighbourIndex.build(stored(vectors))
        query_vectors = vectors.filter(f"vec_id % {count // 100} = 0")
        probes = 1 + sum(
            recall < 0.93 for recall in index.recall_by_probes(query_vectors, 10)
        )
        actual = {
            (row.query_id, row.vec_id)
            for row in index.search(query_vectors, 10, probes).collect()
        }
        expected = {
            (query_id, vec_id)
            for query_id, _, vec_id, _ in brute_force(
                rows, range(0, count, count // 100), 10
            )
        }
        assert len(actual & expected) >= 0.9 * len(expected)
        assert index.rows.groupBy("part").count().filter("count > 512").isEmpty()
        return index.rows_per_query(query_vectors, probes)

    small_index_cost = measure_rows_per_query(10_000)
    large_index_cost = measure_rows_per_query(100_000)
    assert large_index_cost < 2 * small_index_cost


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 1.0]),
        (2, [3.0]),
        (3, [0.0, 3.0]),
        (3, [0.0, 3.0]),
        (4, [1e-200, -1e200]),
        (None, [9.0, 9.0]),
    ]
    vectors = table(spark, [*rows, *enumerate(invalid_vectors, start=10)], SCHEMA)
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id NOT IN (2, 4)"), k=20
    )
    assert sorted(map(tuple, result.collect())) == [
        *[(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 3, 3.0), (1, 4, 4, -1e200)],
        *[(3, 1, 1, 3.0), (3, 2, 2, 0.0), (3, 3, 4, -3e200)],
    ]


def test_empty_tables(spark):
    empty_df = table(spark, [], SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], SCHEMA)
    assert all(
        find_nearest_neighbours(*inputs, k=3).isEmpty()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )


def test_query_reaches_90_percent_recall_with_exact_scores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force(
            rows, [n for n, _ in rows if n % 20 == 0], 20
        )
    }
    actual = {
        (row.query_id, row.vec_id, row.score)
        for row in queries.embedding_neighbours(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.9 * len(expected)

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest

from leafline.llm import queries
from leafline.llm.batches import lengths_to_offsets
from leafline.llm.components import connected_components
from leafline.llm.divide_skip import InvertedIndex
from leafline.llm.frames import stored
from leafline.llm.jaccard import JaccardJoin
from tests.llm.corpora import (
    assert_columns_preserved,
    replace_random_words,
    sorted_tuples,
    order,
    random_text,
    table,
    words,
)


def shingles(text, length):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + length])
        for i in range(max(len(tokens) - length + 1, 1))
        if tokens
    )


def brute_force_groups(rows, shingle_length, threshold):
    sets, labels = [shingles(text, shingle_length) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= Fraction(str(threshold)) * len(
            sets[i] | sets[j]
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    groups = [
        [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in labels
    ]
    return sorted_tuples(
        (row[0], len(shingle_set), min(group, key=order))
        for row, shingle_set, group in zip(rows, sets, groups)
    )


def make_near_duplicate_clusters():
    """Build a large near-duplicate cluster, a chain with dissimilar endpoints, and texts sharing only a long prefix."""
    base = random_text(1, 150)
    chain = words(2, 400)
    prefix = random_text(3, 100)
    texts = [replace_random_words(base, seed, seed % 5) for seed in range(60)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 120, 4)]
    texts += [f"{prefix} {random_text(100 + seed, 3 + seed)}" for seed in range(15)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


LONG_TEXT = random_text(9, 60_000)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, ""),
        (5, "One"),
        (6, " oNE\v"),
        (7, "one two"),
        (8, "ÉTÉ"),
        (9, "Été"),
    ],
    *[
        (10, "a b"),
        (11, "a b"),
        (12, LONG_TEXT),
        (13, replace_random_words(LONG_TEXT, 1, 40)),
        (14, "x " * 500),
        (15, "x x x"),
    ],
    *[
        (16, random_text(4, 50)),
        (16, random_text(4, 50)),
        (16, random_text(5, 50)),
        (None, random_text(5, 50)),
        (None, random_text(6, 50)),
    ],
    *[(2**63 - 1, random_text(6, 50)), (-(2**63), ""), (None, random_text(10, 50))],
    # One pair exactly at the threshold (9 of 10 shingles shared) and one just below it.
    *[
        (20, random_text(7, 12)),
        (21, random_text(7, 11)),
        (22, random_text(8, 11)),
        (23, random_text(8, 10)),
    ],
]


@pytest.mark.parametrize("seed", range(30))
def test_search_returns_exactly_the_sets_meeting_min_overlap(seed):
    rng = random.Random(seed)
    sets = [
        set(rng.choices(range(40), range(1, 41), k=rng.randint(1, 40)))
        for _ in range(60)
    ]
    index = InvertedIndex(
        np.array([token for tokens in sets for token in tokens]),
        lengths_to_offsets(np.array(list(map(len, sets)))),
    )
    for query in range(5, 60):
        min_overlap, candidates = rng.randint(1, 12), sorted(
            rng.sample(range(query), rng.randint(1, query))
        )
        overlaps = [
            (candidate, len(sets[candidate] & sets[query])) for candidate in candidates
        ]
        assert list(index.search(query, min_overlap, candidates)) == [
            pair for pair in overlaps if pair[1] >= min_overlap
        ]


def test_connected_components_on_long_path_and_large_star(spark):
    path = random.Random(0).sample(range(100, 140), 40)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(1, 90)), (200, 200)]
    result = connected_components(
        spark.createDataFrame(edges, "left long, right long"), stored
    )
    assert dict(result.collect()) == dict.fromkeys(
        range(101, 140), 100
    ) | dict.fromkeys([*range(2, 90), 99], 1)


def test_groups_match_brute_force_when_buckets_are_split_into_blocks(
    spark, many_partitions
):
    result = JaccardJoin(3, 0.9, block_shingles=900).groups(
        table(spark, make_near_duplicate_clusters())
    )
    assert sorted_tuples(result.collect()) == brute_force_groups(
        make_near_duplicate_clusters(), 3, 0.9
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_clusters()
    edges, members = JaccardJoin(block_shingles=2000).links(table(spark, rows))
    first_ids = {shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    pairs = [
        (*sorted([first_ids[a], first_ids[b]]), len(a & b), len(a & b) / len(a | b))
        for a, b in combinations(first_ids, 2)
    ]
    assert sorted_tuples(edges.collect()) == sorted_tuples(
        pair for pair in pairs if pair[3] >= 0.8
    )
    expected = [
        (doc_id, len(shingles(text, 5)), first_ids[shingles(text, 5)])
        for doc_id, text in rows
    ]
    assert sorted_tuples(members.collect()) == sorted_tuples(expected)


def test_edge_case_rows(spark):
    result = JaccardJoin(3, 0.9).groups(table(spark, EDGE_CASE_ROWS))
    assert sorted_tuples(result.collect()) == brute_force_groups(EDGE_CASE_ROWS, 3, 0.9)


def test_deduplicate_keeps_one_row_per_group(spark):
    deduplicated = JaccardJoin(3, 0.9).deduplicate(table(spark, EDGE_CASE_ROWS))
    ids = sorted(
        (row.doc_id for row in deduplicated.select("doc_id").collect()), key=order
    )
    assert ids == [
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        11,
        12,
        14,
        16,
        16,
        20,
        22,
        23,
        2**63 - 1,
        None,
    ]
    assert_columns_preserved(deduplicated)


def test_empty_table(spark):
    assert JaccardJoin().deduplicate(table(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.JACCARD_GROUPS_SQL).fetchall()
    assert sorted_tuples(
        queries.jaccard_groups(spark, corpus_dir).collect()
    ) == sorted_tuples(expected)

"""Test the prefix trie against a brute-force dictionary of all prefixes, using synthetic chat turns."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import split

from leafline.llm import prefix_trie
from leafline.llm.prefix_trie import build_prefix_trie
from tests.llm.corpora import sorted_tuples, random_text, table

SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def brute_force(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)

    def build_node_row(node):
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
            for other in subtree
            if other
        )
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[node]
            if len(conversations[conv_id]) == len(node)
        )
        parent_conv_id = ids_by_prefix[node[:-1]][0] if node else None
        n_leaves = sum(not child_counts[other] for other in subtree)
        digest = hashlib.sha256(ending_ids.encode()).hexdigest()
        return (
            ids_by_prefix[node][0],
            len(node),
            parent_conv_id,
            len(ids_by_prefix[node]),
            child_counts[node],
            n_leaves,
            saved_tokens,
            digest,
        )

    return sorted_tuples(map(build_node_row, ids_by_prefix))


def make_trie(spark, conversations, **options):
    rows = [
        (conv_id, 2 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return build_prefix_trie(table(spark, rows, SCHEMA), ids_df, **options)


def collect_nodes(trie):
    return sorted_tuples(trie.with_ending_digests().select(NODE_COLUMNS).collect())


def make_branching_conversations(seed, count):
    rng = random.Random(seed)
    turns = [
        ("user", "hi"),
        ("user", "hi"),
        ("use", "rhi"),
        ("assistant", "hi"),
        ("user", "葉🌿"),
        ("", ""),
    ]
    return {
        conv_id: rng.choices(turns, k=rng.randrange(6))
        for conv_id in rng.sample(range(-50, 2000), count)
    }


@pytest.mark.parametrize(
    ("shard_turns", "skeleton_nodes"), [(10**6, 10**6), (50, 10**6), (50, 60), (50, 0)]
)
def test_trie_is_independent_of_sharding(
    spark, monkeypatch, shard_turns, skeleton_nodes
):
    monkeypatch.setattr(prefix_trie, "_MOST_SKELETON_NODES", skeleton_nodes)
    conversations = make_branching_conversations(shard_turns + skeleton_nodes, 400)
    assert collect_nodes(
        make_trie(spark, conversations, shard_turns=shard_turns)
    ) == brute_force(conversations)


def test_duplicate_conversations_are_distributed_across_shards(spark):
    repeated_turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    conversations = (
        make_branching_conversations(1, 200)
        | dict.fromkeys(range(3000, 3600), repeated_turns)
        | {9: [*repeated_turns, ("user", "wait")]}
    )
    trie = make_trie(spark, conversations, shard_turns=200)
    assert collect_nodes(trie) == brute_force(conversations)
    sizes = [size for (size,) in trie.endings.select(F.size("conv_ids")).collect()]
    assert sum(sizes) == len(conversations) and max(sizes) < 150


def test_nodes_are_linked_by_parent_id(spark):
    nodes = {
        row.node_id: row
        for row in make_trie(
            spark, make_branching_conversations(2, 100), shard_turns=30
        ).nodes.collect()
    }
    child_counts = Counter(node.parent_id for node in nodes.values())
    assert nodes[prefix_trie.ROOT_ID].parent_id is None and child_counts.pop(None) == 1
    assert all(
        node.n_children == child_counts[node_id] for node_id, node in nodes.items()
    )


def test_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
    ]
    rows += [
        (2**63 - 1, 0, "user", "again"),
        (2**63 - 1, 0, "user", "again"),
        (None, 0, "user", "nobody's"),
    ]
    rows += [
        (4, 0, "user", "one"),
        (4, 0, "user", "two"),
        (5, 7, "user", "two"),
        (5, 7, "user", "one"),
    ]
    expected = dict.fromkeys([1, 2], [("", ""), ("user", long_text)]) | {
        2**63 - 1: [("user", "again")] * 2
    }
    expected |= dict.fromkeys([4, 5], [("user", "one"), ("user", "two")])
    assert collect_nodes(build_prefix_trie(table(spark, rows, SCHEMA))) == brute_force(
        expected
    )
    assert collect_nodes(build_prefix_trie(table(spark, [], SCHEMA))) == []


def test_long_conversations_with_custom_column_names_and_weights(spark):
    turns_df = spark.range(40_000).selectExpr(
        "id % 2 AS `a.b`", "id AS path", "'user' AS own", "'two words' AS conv_id"
    )
    column_names = {
        "id_col": "a.b",
        "turn_col": "path",
        "role_col": "own",
        "text_col": "conv_id",
    }
    nodes_df = build_prefix_trie(
        turns_df, weigh=lambda text: F.size(split(text, " ")), **column_names
    ).nodes
    root = nodes_df.filter("depth = 0").first()
    assert (nodes_df.count(), root.n_convs, root.n_leaves, root.saved_tokens) == (
        20_001,
        2,
        1,
        40_000,
    )

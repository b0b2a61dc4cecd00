from collections import Counter

import pytest
import xxhash

from leafline.llm import mixing, queries
from leafline.llm.mixing import emit_copies, plan_mix
from tests.llm.corpora import (
    assert_columns_preserved,
    sorted_tuples,
    get_query_plan,
    table,
)

SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes, weights, total_factor, max_repeats):
    """Allocate the token budget by weight, repeatedly capping sources and redistributing the excess."""
    capped = {}
    while True:
        remaining_budget, uncapped = (
            total_factor * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        allocations = {
            name: remaining_budget
            * weights[name]
            / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        newly_capped = {
            name: max_repeats * sizes[name]
            for name in uncapped
            if allocations[name] > max_repeats * sizes[name]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def draw(doc_id, text):
    """Return a deterministic value in [0, 1), seeding each hash with the previous one as Spark's xxhash64 does."""
    key = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    key = key if text is None else xxhash.xxh64_intdigest(text, key)
    return (
        xxhash.xxh64_intdigest(
            key.to_bytes(8, "little"), xxhash.xxh64_intdigest(bytes(4), 42)
        )
        >> 11
    ) / 2**53


def test_query_matches_expected_targets_and_sampled_sizes(spark, corpus_dir, corpus):
    sizes = Counter()
    for row in corpus:
        sizes[row["source"]] += len((row["text"] or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = expected_targets(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted_sources)}, 1.5, 2
    )
    rows = queries.source_mix(spark, corpus_dir).collect()
    assert len(rows) == len(corpus)
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    sampled_sizes = {}
    for row in corpus:
        full_copies, fraction = divmod(targets[row["source"]] / sizes[row["source"]], 1)
        copies = full_copies + (draw(row["doc_id"], row["text"]) < fraction)
        sampled_sizes[row["doc_id"]] = copies * len(
            (row["text"] or "").encode().split()
        )
    assert {row.doc_id: row.taken for row in rows} == sampled_sizes
    assert sum(sampled_sizes.values()) == pytest.approx(1.5 * sizes.total(), rel=0.05)


def test_mix_approximates_targets_regardless_of_partitioning(
    spark, monkeypatch, many_partitions
):
    docs = table(
        spark,
        [(n, "word " * (1 + n % 7), "abbccc"[n % 6]) for n in range(12_000)],
        SCHEMA,
    )
    weights = {"a": 2, "b": 3, "c": 1}
    mix = emit_copies(plan_mix(docs, weights))
    for _, target, sampled_size in (
        mix.groupBy("source", "target").sum("size").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.05)
    monkeypatch.setattr(mixing, "_BROADCAST_BYTES", 0)
    salted = emit_copies(plan_mix(docs.repartition(5), weights))
    assert sorted_tuples(salted.select("doc_id", "copy").collect()) == sorted_tuples(
        mix.select("doc_id", "copy").collect()
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, "", "empty"),
        (3, "a b", None),
        (None, "c d", "x"),
        (None, "c d", "x"),
    ]
    rows += [(4, "e " * 500_000, "unnamed")]
    plan = plan_mix(
        table(spark, rows, SCHEMA), {"empty": 1, None: 1, "x": 1}, max_repeats=3
    )
    assert sorted_tuples(
        plan.select("doc_id", "size", "source_size", "target", "copies").collect()
    ) == sorted_tuples(
        [
            (1, 0, 0, 0.0, 0),
            (2, 0, 0, 0.0, 0),
            (3, 2, 2, 6.0, 3),
            *[(None, 2, 4, 12.0, 3)] * 2,
            (4, 500_000, 500_000, 0.0, 0),
        ]
    )
    assert_columns_preserved(emit_copies(plan))


def test_accepts_precomputed_token_counts_and_overwrites_conflicting_columns(spark):
    docs = table(
        spark,
        [(1, "a", "x", 30), (2, "b", "y", 10), (3, "c", "y", None)],
        f"{SCHEMA}, Size int",
    )
    plan = plan_mix(docs, [1], size_col="Size")
    assert "Size" not in plan.columns
    assert sorted_tuples(plan.select("doc_id", "size", "target").collect()) == [
        (1, 30, 20.0),
        (2, 10, 20.0),
        (3, 0, 20.0),
    ]


def test_empty_table(spark):
    assert emit_copies(plan_mix(table(spark, [], SCHEMA), [5, 2, 1])).isEmpty()


def test_query_plan_has_no_shuffle_or_python_udf(spark, corpus_dir, capsys):
    plan = get_query_plan(
        emit_copies(
            plan_mix(
                queries.read_documents(spark, corpus_dir), **queries.DEFAULT_MIX_OPTIONS
            )
        ),
        capsys,
    )
    assert "documents.parquet" in plan
    assert not any(node in plan for node in ("hashpartitioning", "Python", "Arrow"))

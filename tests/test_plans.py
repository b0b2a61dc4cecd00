"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from leafline.operators.keyed import aggregate_by_key
from leafline.queries import files, images, review, runs, scoring, statistics


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query", [scoring.predict_images, images.image_metadata, images.validate_images]
)
def test_scoring_parses_headers_once_without_python_udfs_or_shuffles(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert (
        nodes(plan, "Scan"),
        nodes(plan, "ArrowEvalPython"),
        nodes(plan, "Exchange"),
    ) == (1, 0, 0)
    assert plan.count("array_repeat") == 1


@pytest.mark.parametrize(
    "query",
    [scoring.stub_classify, images.unprocessed_inbox_files, images.select_input_paths],
)
def test_path_only_queries_prune_content_column(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert (
        "content" not in plan and "Python" not in plan and "EqualTo(kind,file)" in plan
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "query",
    [
        files.file_audit_trail,
        files.retry_candidates,
        review.unflagged_low_confidence,
        runs.run_level_summaries,
    ],
)
def test_large_table_queries_avoid_broadcast_cartesian_and_single_partition(
    spark, small_dir, plan_of, query
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", plan_of(query(spark, small_dir))
    )


def test_top_classes_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(statistics.top_classes(spark, small_dir))
    )


@pytest.mark.usefixtures("many_partitions")
def test_skew_join_optimization_applies_between_aggregations(
    spark, configured, plan_of
):
    size_options = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configured({f"spark.sql.adaptive.{option}": "1k" for option in size_options})
    configured({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    skewed = spark.range(20_000, numPartitions=4).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )
    joined = skewed.join(
        aggregate_by_key(skewed, ["key"], F.min("id").alias("first")), "key"
    )
    result = aggregate_by_key(joined, ["key"], F.sum(col("id") - col("first")))
    result.collect()
    assert "skew=true" in plan_of(result)

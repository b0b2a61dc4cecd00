"""Tests for the output files of the report jobs."""

import json
import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from leafline.operators.charts import (
    CHARTS,
    NO_CLASS,
    build_chart_points,
    render_run_charts,
)
from tests.builders import at, make_lineage, values


@pytest.fixture
def lineage(spark):
    return make_lineage(
        spark,
        runs=[
            ("first", at(), at(600), 3, 2, 1, 0.8, "after {rain}"),
            ("../second", at(days=1)),
        ],
        files=[
            {"file_id": i, "run_id": "first", "filename": f"leaf{i}.jpg"}
            for i in (1, 2)
        ],
        predictions=[
            (1, "first", 1, "Healthy", 0.92, "m", False, None, at(60)),
            (2, "first", 2, "<leaf_spot>", 0.40, "m", True, None, at(120)),
        ],
        errors=[(1, "first", "bad.jpg")],
        flags=[
            {"review_id": i, "run_id": "first", "file_id": 2, "status": "pending"}
            for i in range(30)
        ],
    )


def test_charts_render_all_classes_at_high_cardinality(spark):
    rows = [
        (i, "r", i, f"class {i % 50}", 0.5, "m", False, None, at()) for i in range(120)
    ]
    lineage = make_lineage(spark, runs=[("r",)], predictions=rows)
    totals = values(
        build_chart_points(lineage.predictions)
        .groupBy("chart")
        .agg(F.sum("value"), count("*"))
    )
    pages = dict(
        values(render_run_charts(lineage.runs, lineage.predictions), "chart", "html")
    )
    for chart, tag in {
        "class_counts": "<i ",
        "confidence_histogram": "<i ",
        "prediction_timeline": "<polyline",
    }.items():
        assert (chart, 120, 50) in totals and pages[chart].count(tag) == 50


def test_chart_values_match_reference_counts(spark):
    rng = random.Random(1)
    class_names = ["rust", "healthy", "Rust", "", None]
    choices = (
        class_names,
        [None, -1.0, 0.0, 0.6, 1.0],
        ["m"],
        [True, False, None],
        [None],
        [None, at(), at(days=3)],
    )
    rows = [(i, "r", i, *map(rng.choice, choices)) for i in range(300)]
    lineage = make_lineage(spark, runs=[("r",), ("idle",)], predictions=rows)
    pages = {
        (run, chart): html
        for run, chart, _, html in values(
            render_run_charts(lineage.runs, lineage.predictions)
        )
    }

    def parse_chart_values(chart):
        cells = re.findall(
            r"<tr><th>([^<]*)<td>([^<]*)<td>([\d.]+)",
            pages["r", chart].partition("<details>")[2],
        )
        return {(label, series): float(value) for label, series, value in cells}

    def count_by_label_and_class(label_fn):
        keys = ((label_fn(row), NO_CLASS if row[3] is None else row[3]) for row in rows)
        return Counter(key for key in keys if key[0])

    bins = {0.0: "0.00 to 0.05", 0.6: "0.60 to 0.65", 1.0: "0.95 to 1.00"}
    assert parse_chart_values("confidence_histogram") == count_by_label_and_class(
        lambda row: bins.get(row[4])
    )
    assert parse_chart_values("prediction_timeline") == count_by_label_and_class(
        lambda row: row[8] and str(row[8].date())
    )
    assert parse_chart_values("class_counts") == Counter(
        (row[3], "predictions") for row in rows if row[3] not in ("healthy", None)
    )
    assert all("no data" in pages["idle", chart] for chart in CHARTS)

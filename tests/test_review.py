"""Tests for exporting items for human review and importing review decisions."""

import csv
from dataclasses import replace

import pytest

from leafline.operators.review_queue import labelling_sheet
from leafline.operators.sheets import SHEET_LINES
from leafline.plans import review
from leafline.schemas import DECISIONS
from leafline.sources.exports import export_table
from tests.builders import at, make_df, make_lineage, values

OUTCOME_COLUMNS = ("review_id", "human_label", "status", "reviewed_at")


@pytest.fixture
def lineage(spark):
    statuses = ["pending", "pending", "pending", "Pending"]
    return make_lineage(
        spark,
        files=[
            {"file_id": i, "run_id": "r", "filename": f'leaf "{i}",\n.jpg'}
            for i in range(1, 7)
        ],
        predictions=[
            (10 + i, "r", min(i, 6), "rust", i / 10, "m", i < 6) for i in range(1, 8)
        ],
        flags=[
            (i, "r", i, None, "rust", None, status)
            for i, status in enumerate(statuses, start=1)
        ],
    )


@pytest.fixture
def decisions(spark):
    return make_df(
        spark,
        DECISIONS,
        [
            (1, 1, "undated", "reviewed", None),
            (2, 1, "later", "reviewed", at(0.9)),
            (4, 1, "tied", "reviewed", at(0.1)),
            *[(3, 1, "\tScab ", "rejected", at(0.1))] * 2,
            (5, 2, "  ", "reviewed", at()),
            (6, 2, "rust", "Reviewed", at()),
            (7, 3, "rust", "reviewed", None),
            (8, 4, "rust", "reviewed", at()),
            (9, None, "rust", "reviewed", at()),
        ],
    )


def test_empty_queue_falls_back_to_unflagged_predictions_or_skips_export(
    lineage, tmp_path
):
    without_pending = replace(
        lineage, flags=lineage.flags.replace("pending", "reviewed")
    )
    assert values(
        labelling_sheet(without_pending), "review_id", "file_id", "status"
    ) == [(None, 5, "pending")]
    without_unflagged = replace(
        without_pending, predictions=lineage.predictions.filter("file_id != 5")
    )
    assert not review.export_labelling_sheet(
        without_unflagged, tmp_path / "sheet"
    ) and not any(tmp_path.iterdir())

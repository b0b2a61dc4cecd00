"""Test exports by reading them back with Spark and Python's ``csv`` module."""

import csv
import random
from contextlib import suppress

import pytest
from pyspark.sql.functions import raise_error

from leafline.sources import exports, filesystem
from tests.builders import at, read_file_tree, make_df, write_file_tree, values

SCHEMA = "text string, id int, time timestamp_ntz"


def read_csv_rows(folder) -> list[dict]:
    rows = []
    for part in sorted(folder.glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.mark.usefixtures("many_partitions")
def test_export_preserves_special_characters_and_row_order(spark, tmp_path):
    # Synthetic text built from characters that CSV writers and readers often mishandle.
    rng, fragments = random.Random(1), [*'",\\\r\n\t #é\x00﻿', "\r\n", "a", "NULL"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(600)),
        "x" * 50_000,
    ]
    rows = [(text, index, at(index / 8)) for index, text in enumerate(texts)]
    exports.export_table(
        make_df(spark, SCHEMA, reversed(rows)).orderBy("id"), tmp_path / "new/log.csv"
    )

    assert [row["text"] for row in read_csv_rows(tmp_path / "new/log.csv")] == [
        text or "" for text in texts
    ]
    reloaded_df = exports.read_csv(
        spark, str(tmp_path / "new/log.csv"), SCHEMA
    ).orderBy("id")
    assert values(reloaded_df) == [(text or None, *rest) for text, *rest in rows]


def test_export_overwrites_only_previous_export_files(spark, tmp_path):
    write_file_tree(tmp_path, {"README": b"not ours"})
    exports.export_table(spark.range(8, numPartitions=4), tmp_path)
    exports.export_table(spark.range(1, numPartitions=1), tmp_path)
    assert (
        read_csv_rows(tmp_path) == [{"id": "0"}]
        and (tmp_path / "README").read_bytes() == b"not ours"
    )

    files_before = read_file_tree(tmp_path)
    with pytest.raises(Exception, match="made-up failure"):
        exports.export_table(
            spark.range(1).select(raise_error("made-up failure").cast("int")), tmp_path
        )
    assert read_file_tree(tmp_path) == files_before


def test_repeated_export_leaves_no_stale_or_empty_part_files(spark, tmp_path):
    exports.export_table(spark.range(8, numPartitions=4), tmp_path / "ids.csv")
    exports.export_table(spark.range(1, numPartitions=1), tmp_path / "ids.csv")
    assert read_file_tree(tmp_path / "ids.csv") == {"part-000000.csv": b"id\n0\n"}
    (previous_export,) = (tmp_path / exports.REPLACED_DIR).iterdir()
    assert len(read_csv_rows(previous_export)) == 8


@pytest.mark.parametrize("others", [{}, {"README": b"not ours"}])
@pytest.mark.parametrize("renames", range(9))
@pytest.mark.parametrize("files_only", [False, True])
def test_publish_can_be_retried_after_failure_at_any_rename(
    tmp_path, monkeypatch, others, renames, files_only
):
    def rename_file(source, destination, rename=filesystem.rename):
        assert filesystem.stat(source)[0] == filesystem.FILE
        rename(source, destination)

    if files_only:
        monkeypatch.setattr(filesystem, "renames_folders", lambda _: False)
        monkeypatch.setattr(filesystem, "rename", rename_file)
    staging_dir = write_file_tree(
        tmp_path / "written",
        {f"part-0000{index}-x.csv": b"%d" % index for index in range(3)},
    )
    destination = write_file_tree(
        tmp_path / "ids.csv",
        others | {"part-000000.csv": b"old", "part-000007.csv": b"old"},
    )
    remaining_renames = [filesystem.rename] * renames
    with monkeypatch.context() as patch, suppress(IndexError):
        patch.setattr(
            filesystem, "rename", lambda *paths: remaining_renames.pop()(*paths)
        )
        exports._publish_parts(str(staging_dir), str(destination), exports.CSV)
    exports._publish_parts(str(staging_dir), str(destination), exports.CSV)
    assert read_file_tree(destination) == others | {
        f"part-00000{index}.csv": b"%d" % index for index in range(3)
    }


def test_empty_export_includes_header(spark, tmp_path):
    exports.export_table(make_df(spark, SCHEMA, []), tmp_path)
    assert read_file_tree(tmp_path) == {"part-000000.csv": b"text,id,time\n"}


def test_read_csv_rejects_wrong_column_order(spark, tmp_path):
    write_file_tree(tmp_path, {"sheet.csv": b"b,a\n1,2\n"})
    with pytest.raises(Exception, match="header"):
        exports.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_export_per_run_partitions_and_sorts_rows(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "if(id % 10 = 0, 'small', 'large') AS run_id", "-id AS turn", "id"
    )
    exports.export_per_run(df, "turn", tmp_path, "ids.csv")
    small_ids, large_ids = (
        [int(row["id"]) for row in read_csv_rows(tmp_path / run_id / "ids.csv")]
        for run_id in ("small", "large")
    )
    assert small_ids == list(range(290, -1, -10)) and large_ids == [
        row_id for row_id in range(299, 0, -1) if row_id % 10
    ]
    assert len(list((tmp_path / "large/ids.csv").iterdir())) > 1

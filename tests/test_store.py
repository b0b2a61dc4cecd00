"""Tests for the table store, the shared directory and single-file operations."""

import shutil
import sys
from types import SimpleNamespace

import pytest

from leafline.plans.history import compact, unused_folders
from leafline.schemas import Table
from leafline.sources import filesystem, partitions, shared
from tests.builders import read_file_tree, make_df, write_file_tree

NOTES = Table(
    "notes",
    {"id": "bigint", "text": "string"},
    key=("id",),
    numbered=True,
    by_id_range=True,
)
OTHER_TABLE = Table("other", NOTES.columns, key=("id",))


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES, rows).coalesce(1)


def test_temporary_tables_are_deleted_on_exit(spark):
    with shared.temporary_tables(spark) as materialize:
        files = materialize(spark.range(3)).inputFiles()
        assert all(map(filesystem.exists, files))
    assert not any(map(filesystem.exists, files))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_root_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared.get_shared_root(mock_spark)


def test_move_is_idempotent_and_never_overwrites(tmp_path):
    write_file_tree(tmp_path, {"a": b"a", "b": b"b"})
    for _ in range(2):
        filesystem.move_idempotent(f"{tmp_path}/a", f"{tmp_path}/done/a")
    with pytest.raises(FileExistsError):
        filesystem.move_idempotent(f"{tmp_path}/b", f"{tmp_path}/done/a")
    with pytest.raises(FileNotFoundError):
        filesystem.move_idempotent(f"{tmp_path}/c", f"{tmp_path}/done/c")
    assert read_file_tree(tmp_path) == {"done/a": b"a", "b": b"b"}


def test_exclusive_create_works_without_hard_links(tmp_path, monkeypatch):
    def raise_unsupported(*_):
        raise OSError("made up: this mount has no hard links")

    monkeypatch.setattr("os.link", raise_unsupported)
    filesystem.write_text(f"{tmp_path}/once", "first", replace=False)
    with pytest.raises(FileExistsError):
        filesystem.write_text(f"{tmp_path}/once", "second", replace=False)
    assert read_file_tree(tmp_path) == {"once": b"first"}

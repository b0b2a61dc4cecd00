"""Test settings loading and the CLI commands end to end, from initialization to purging history."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import leafline
from leafline.cli import main
from leafline.plans.views import VIEWS
from leafline.settings import Settings
from leafline.sources.tables import read_lineage
from tests.builders import read_file_tree, write_file_tree
from tests.images import NOT_AN_IMAGE, png


def test_settings_precedence_is_environment_then_file_then_defaults(tmp_path):
    lines = [
        'store_dir = "../db"',
        'outputs_dir = "hdfs://host/out"',
        "low_confidence_threshold = 0.7",
    ]
    write_file_tree(tmp_path, {"etc/site.toml": "\n".join(lines).encode()})
    environment = {
        "LEAFLINE_CONFIG": str(tmp_path / "etc/site.toml"),
        "LEAFLINE_LOW_CONFIDENCE_THRESHOLD": "0.8",
        "LEAFLINE_USE_STUB_MODEL": "No",
        "LEAFLINE_SUPPORTED_EXTENSIONS": ".png, .JPG",
    }
    expected_dirs = {
        "store_dir": str(tmp_path.resolve() / "db"),
        "outputs_dir": "hdfs://host/out",
    }
    assert Settings.load(environment=environment) == Settings(
        0.8, (".png", ".JPG"), False, **expected_dirs
    )


@pytest.mark.parametrize(
    "line",
    [
        "treshold = 0.5",
        "low_confidence_threshold = 60",
        'supported_extensions = ["jpg"]',
        'supported_extensions = [".WebP"]',
        'inbox_dir = "/in"',
    ],
)
def test_invalid_settings_exit_with_error(tmp_path, line):
    write_file_tree(tmp_path, {"site.toml": line.encode()})
    with pytest.raises(SystemExit, match="2"):
        main(["--config", str(tmp_path / "site.toml"), "init"])


def test_package_runs_as_module():
    environment = os.environ | {
        "PYTHONPATH": str(Path(leafline.__file__).parent.parent)
    }
    assert b"import-sheet" in subprocess.check_output(
        [sys.executable, "-m", "leafline", "--help"], env=environment
    )


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner configured for ``tmp_path`` that checks the exit status and returns stdout, parsed if JSON."""
    write_file_tree(
        tmp_path,
        {
            "site.toml": b'storage_root = "images"\nstore_dir = "store"\noutputs_dir = "outputs"'
        },
    )

    def run_command(*args, status=0):
        assert (
            main(["--config", str(tmp_path / "site.toml"), *map(str, args)], spark)
            == status
        )
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith(("{", "[", "null")) else stdout

    return run_command


def test_end_to_end_workflow(command, tmp_path):
    images = {
        "pepper_healthy.jpg": png(),
        "img_5.jpg": png(),
        "broken.jpg": NOT_AN_IMAGE,
    }
    write_file_tree(tmp_path / "images/inbox", images)
    command("init")
    assert command("report") is None
    assert (
        command("predict", tmp_path / "images/inbox/pepper_healthy.jpg")[0][
            "predicted_class"
        ]
        == "healthy"
    )
    assert (
        command("predict", "inbox/broken.jpg", status=1)[0]["error"]
        == "Invalid image file: inbox/broken.jpg"
    )

    external_path = (
        write_file_tree(tmp_path / "images_elsewhere", {"rust.jpg": png()}) / "rust.jpg"
    )
    assert command("predict", external_path)[0]["predicted_class"] == "rust"
    run = command("run")
    assert (run["total_files"], run["successful_files"]) == (3, 2)
    assert read_file_tree(tmp_path / "images/processed") == images
    assert command("report")["report_markdown"].endswith(
        f"outputs/reports/{run['run_id']}_report.md"
    )
    report_files = read_file_tree(tmp_path / "outputs/reports")
    command("report-all")
    assert read_file_tree(tmp_path / "outputs/reports") == report_files
    assert len(json.loads(report_files[f"{run['run_id']}_summary.json"])["plots"]) == 5
    assert b"/disease_counts.csv" in report_files[f"{run['run_id']}_report.md"]
    assert "leaf_spot" in command("show", "disease_counts", "--run-id", run["run_id"])
    assert "58.00%" in command("search", "IMG_[0-9]", "--class", "leaf_spot")
    command(
        "sql",
        "SELECT filename FROM files WHERE file_id = ?",
        2,
        "--csv",
        tmp_path / "answer",
    )
    assert read_file_tree(tmp_path / "answer") == {
        "part-000000.csv": b"filename\nimg_5.jpg\n"
    }

    assert command("export-sheet", tmp_path / "sheet") == {"written": True}
    assert command("import-sheet", tmp_path / "sheet") == {}
    assert command("decide", 1, "rust")["outcome"] == "applied"
    assert command("decide", 1, "scab", status=1)["outcome"] == "not_pending"
    assert command("export-sheet", tmp_path / "sheet") == {
        "written": False
    } and not read_file_tree(tmp_path / "sheet")
    assert command("backfill-flags") == {"flags_added": 0}
    assert (
        command("file-corrections") == {"filed": 1}
        and (tmp_path / "images/corrected/rust/img_5.jpg").exists()
    )
    assert "last_change_at" in command("uploads", "pending")

    assert command("run", "--paths", external_path)["successful_files"] == 1
    assert (
        tmp_path / "images/processed/rust.jpg"
    ).exists() and not external_path.exists()

    assert command("purge-failed-files") == {"run_files": 1}
    command("purge-runs", "--before", "2999-01-01")
    assert run["run_id"] not in command("show", "runs") and "/run_files/" in command(
        "unused-folders"
    )


def test_commands_on_imported_history(command, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    command("init", "--history", data_dir)
    assert "merged" not in command("merge-history", data_dir)
    command("ingest-outputs", data_dir / "model_outputs.parquet")
    command("ingest-arrivals", data_dir, "--interval-seconds", 3600, "--run-once")
    assert "stale_low_mark" in command("audit-predictions", "--rows", 1000)
    assert "macro_f1" in command("evaluate-models", data_dir / "model_outputs.parquet")
    assert "review_share" in command("advise-thresholds")
    assert "hour_start" in command("monitor", "model_health", data_dir)

    command("schedule", "report", "--run-once")
    assert len(list((tmp_path / "outputs/plots").iterdir())) == 1
    command("report-all")
    assert (
        len(list((tmp_path / "outputs/plots").iterdir())) > 1
        and len(read_file_tree(tmp_path / "outputs/history")) == 5
    )


@pytest.mark.parametrize("view", VIEWS)
def test_every_view_can_be_shown(spark, data_root, view):
    VIEWS[view](read_lineage(spark, str(data_root / "sf0.001"))).show(1)

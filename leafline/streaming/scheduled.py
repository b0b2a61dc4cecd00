"""Scheduled jobs that process the inbox as a single batch run or export a report for the latest run."""

from __future__ import annotations

import json
import logging

from pyspark.sql.streaming import StreamingQuery

from leafline.functions.times import new_run_id
from leafline.plans.batch import BatchJob, FinishedRun
from leafline.plans.reporting import export_run_report
from leafline.sources import filesystem
from leafline.sources.store import TableStore
from leafline.streaming.triggers import run_periodically

logger = logging.getLogger(__name__)

DEFAULT_INTERVAL_SECONDS = 30


def schedule_inbox(
    job: BatchJob,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    *,
    run_once: bool = False,
) -> StreamingQuery | None:
    """Process the inbox periodically, or once immediately if ``run_once``. An empty inbox still records a run."""
    state_dir = f"{job.store.root}/streams/inbox_schedule"
    if run_once:
        run_cycle(job, state_dir)
        return None
    return run_periodically(
        job.spark,
        interval_seconds,
        lambda cycle: run_cycle(job, state_dir, cycle),
        f"{state_dir}/ticks",
    )


def run_cycle(job: BatchJob, state_dir: str, cycle: int | None = None) -> FinishedRun:
    """Resume any interrupted runs that had already moved files, then process the inbox.

    The run ID is persisted before the run starts, so a cycle retried after a restart reuses the same run.
    """
    state_file = f"{state_dir}/cycle.json"
    state = {"cycle": None, "run_ids": []}
    if filesystem.exists(state_file):
        state = json.loads(filesystem.read_text(state_file))
    is_retry = cycle is not None and cycle == state["cycle"]
    run_id = state["run_ids"].pop() if is_retry else new_run_id()

    unfinished_run_ids = []
    for previous_run_id in filter(job.needs_finishing, state["run_ids"]):
        try:
            job.run_folder(run_id=previous_run_id)
        except Exception:
            logger.exception("Run %s is still unfinished", previous_run_id)
            unfinished_run_ids.append(previous_run_id)
    filesystem.write_text(
        state_file,
        json.dumps({"cycle": cycle, "run_ids": [*unfinished_run_ids, run_id]}),
    )
    return job.run_folder(run_id=run_id)


def schedule_report(
    store: TableStore,
    outputs_dir: str,
    interval_seconds: float,
    *,
    run_once: bool = False,
) -> StreamingQuery | None:
    """Export a report for the latest run periodically, or once immediately if ``run_once``."""

    def export_report(_: int) -> None:
        export_run_report(store.lineage(), outputs_dir)

    if run_once:
        export_report(0)
        return None
    return run_periodically(
        store.spark,
        interval_seconds,
        export_report,
        f"{store.root}/streams/report_schedule",
    )

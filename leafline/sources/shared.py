"""The cluster's shared checkpoint directory, where intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leafline.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Evaluates a DataFrame once and returns a DataFrame that reads the stored result.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a session that runs in one process may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if configured_dir is None and _is_cluster(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _create_process_temp_dir())
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, truncating its lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, by default in the shared directory.

    This costs more to write than a checkpoint, but suits data that is read often or joined. Reads
    benefit from column pruning, and since Spark knows the actual size, it can broadcast a small
    table without first starting to shuffle the other side of the join.
    """
    spark = rows.sparkSession
    location = f"{parent or get_shared_root(spark)}/table-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield an ``as_table`` materializer whose tables are deleted when the context exits."""
    with filesystem.temporary_folder(get_shared_root(spark)) as temp_dir:
        yield partial(as_table, parent=temp_dir)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use every core.

    A cluster may still be scaling up, so its shuffle partition count is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        max(cores, int(shuffle_partitions))
        if _is_cluster(spark) and shuffle_partitions.isdigit()
        else cores
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores, since Spark cannot estimate per-row cost."""
    return rows.repartition(get_target_parallelism(rows.sparkSession), *keys)


def _create_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="leafline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _is_cluster(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] != "local"

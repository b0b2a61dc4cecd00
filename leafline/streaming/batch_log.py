"""An append-only Parquet table for streaming output, with one partition per non-empty micro-batch."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leafline.schemas import Table
from leafline.sources import filesystem
from leafline.sources.lookups import get_bloom_filter_options


class BatchLog:
    def __init__(self, spark: SparkSession, parent: str, table: Table) -> None:
        self.spark = spark
        self.table = table
        self.parent = parent
        self.folder = f"{parent}/{table.name}"

    def append(self, df: DataFrame, batch_id: int) -> DataFrame | None:
        """Write a micro-batch idempotently and return its stored rows, or ``None`` if there are none.

        The batch is evaluated once. A batch replayed after a restart is still evaluated, because Spark's
        state store requires it, but the originally written rows are kept.
        """
        partition = f"batch_id={batch_id}"
        with filesystem.temporary_folder(self.parent) as staging_dir:
            batch_df = self.table.conform(df).withColumn("batch_id", lit(batch_id))
            batch_df.write.options(**get_bloom_filter_options(self.table)).parquet(
                staging_dir, partitionBy="batch_id"
            )
            if filesystem.exists(
                f"{staging_dir}/{partition}"
            ) and not filesystem.exists(f"{self.folder}/{partition}"):
                filesystem.rename(
                    f"{staging_dir}/{partition}", f"{self.folder}/{partition}"
                )
        return self.read_batches([batch_id])

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame | None:
        """Read the given micro-batches without listing other partitions. Return ``None`` if they have no rows."""
        folders = list(
            filter(
                filesystem.exists,
                (f"{self.folder}/batch_id={batch_id}" for batch_id in batch_ids),
            )
        )
        return self._read(folders) if folders else None

    def read(self) -> DataFrame:
        """Read all rows written so far, including their ``batch_id``."""
        filesystem.make_dir(self.folder)
        return self._read([self.folder])

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.load(
            folders,
            "parquet",
            f"{self.table.schema}, batch_id bigint",
            basePath=self.folder,
        )

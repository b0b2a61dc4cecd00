"""Helpers that create scratch table stores and output directories for queries that write data."""

from __future__ import annotations

from pyspark.sql import SparkSession

from leafline.plans.batch import BatchJob
from leafline.plans.history import load_history
from leafline.schemas import STORAGE_ENTRIES, Table
from leafline.sources.shared import scratch_dir
from leafline.sources.storage import ImageStorage, TableStorage
from leafline.sources.store import TableStore
from leafline.sources.tables import read_table


def load_table_storage(spark: SparkSession, data_dir: str) -> TableStorage:
    return TableStorage(read_table(spark, data_dir, STORAGE_ENTRIES))


def create_outputs_dir(spark: SparkSession) -> str:
    return scratch_dir(spark, "outputs")


def create_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch_dir(spark, "store")).create()


def create_store_with_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> TableStore:
    """Create a store seeded with copies of the given lineage tables from ``data_dir``."""
    return load_history(
        create_store(spark),
        {table: read_table(spark, data_dir, table) for table in tables},
    )


def create_batch_job(spark: SparkSession, storage: ImageStorage) -> BatchJob:
    return BatchJob(storage, create_store(spark), create_outputs_dir(spark))

"""Readers for a data directory that holds one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafline.schemas import Lineage, Table


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, so no files are opened for schema inference."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_lineage(spark: SparkSession, data_dir: str) -> Lineage:
    return Lineage.load(lambda table: read_table(spark, data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, **options: str
) -> DataFrame:
    """Read a table as a stream that also picks up part files added later.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` splits a backlog into micro-batches.
    """
    # The file source rejects a plain file path, but a glob pattern matches either a file or a directory.
    pattern = f"{data_dir}/{{{table.name}.parquet}}"
    return spark.readStream.schema(table.schema).options(**options).parquet(pattern)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema, built so the optimizer can prune its joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`"
        for name, data_type in table.columns.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")

"""Helpers for building and inspecting small test DataFrames and directory trees."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafline.plans.history import load_history
from leafline.schemas import LINEAGE_TABLES, STORAGE_ENTRIES, Lineage, Table

NOON = datetime(2026, 3, 1, 12)


def at(seconds: float = 0, days: int = 0) -> datetime:
    return NOON + timedelta(days=days, seconds=seconds)


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings, filling missing fields with null."""
    schema = _to_struct_type(table_or_ddl)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def values(rows: DataFrame, *columns) -> list:
    """Collect rows in order as tuples, or as scalars if there is only one column."""
    collected = (rows.select(*columns) if columns else rows).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in collected]


def sorted_values(rows: DataFrame, *columns) -> list:
    """Return ``values`` sorted by ``repr``, for comparing unordered results."""
    return sorted(values(rows, *columns), key=repr)


def make_lineage(spark: SparkSession, **rows: Iterable[tuple | Mapping]) -> Lineage:
    """Build the five lineage tables from rows keyed by ``Lineage`` field name."""
    tables = zip(
        ("runs", "files", "predictions", "errors", "flags"), LINEAGE_TABLES, strict=True
    )
    return Lineage(
        *(make_df(spark, table, rows.get(name, [])) for name, table in tables)
    )


def make_storage_entry(path: str, content: bytes | None, **overrides) -> dict:
    """Build a ``STORAGE_ENTRIES`` row."""
    assert overrides.keys() <= STORAGE_ENTRIES.columns.keys()
    size = len(content or b"")
    return {
        "path": path,
        "kind": "file",
        "size_bytes": size,
        "modified_at": NOON,
        "content": content,
    } | overrides


def append_part_file(
    data_dir: Path, table: Table, rows: Iterable[tuple | Mapping]
) -> None:
    """Append a Parquet part file to a streaming source table."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(_to_struct_type(table), rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a query that stopped after processing its last micro-batch but before committing it."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def write_file_tree(root: Path, files: Mapping[str, bytes]) -> Path:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return root


def read_file_tree(root: Path) -> dict[str, bytes]:
    return {
        file.relative_to(root).as_posix(): file.read_bytes()
        for file in root.rglob("*")
        if file.is_file()
    }


def _to_struct_type(table_or_ddl: Table | str) -> StructType:
    return StructType.fromDDL(
        table_or_ddl.schema if isinstance(table_or_ddl, Table) else table_or_ddl
    )


def _to_arrow_table(schema: StructType, rows: Iterable[tuple | Mapping]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))

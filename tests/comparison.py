"""Compare Spark results with DuckDB reference queries over the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def query_duckdb(data_dir, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(
    result: DataFrame, data_dir, sql: str, ignored_columns=()
) -> list[dict]:
    """Assert that ``result`` matches the SQL query, which must select every column except ``ignored_columns``.

    Row order is checked if the query's last line starts with ORDER BY. Returns the collected rows so that
    callers can check the ignored columns separately.
    """
    columns, expected = query_duckdb(data_dir, sql)
    assert columns == [name for name in result.columns if name not in ignored_columns]
    rows = [row.asDict(recursive=True) for row in result.collect()]
    actual = [tuple(row[name] for name in columns) for row in rows]
    if not sql.splitlines()[-1].startswith("ORDER BY"):
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    return rows


def _sort_key(row: tuple) -> tuple:
    floats = [round(value, 9) for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-13)
    return type(got) is type(wanted) and got == wanted

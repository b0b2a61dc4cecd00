"""Arrow and NumPy helpers for executor-side processing that keep task memory independent of input size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

# Odd constants from the SplitMix64 generator: its increment and its two finalizer multipliers.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for values in columns[1:]:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each item, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    indices = (starts + lengths - lengths.cumsum()).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. Inverse of ``bytes_of``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def items_of(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flattened values and offsets. Inverse of ``items_of``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _row_offsets(values: pa.Array) -> np.ndarray:
    return (items_of if pa.types.is_list(values.type) else bytes_of)(values)[1]


def slice_batches(
    batches: Iterable[pa.RecordBatch], size_col: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that ``size_col`` holds about ``target_size`` bytes or items each. Rows are never split."""
    for batch in batches:
        for start, length in zip(
            *find_runs(_row_offsets(batch[size_col])[:-1] // target_size)
        ):
            yield batch.slice(start, length)


def slice_batches_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str, size_col: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Like ``slice_batches``, for rows already grouped by ``key_col``. Groups are never split."""
    buffer: list[pa.RecordBatch] = []
    buffered_size, last_key = 0, None
    for batch in batches:
        keys = batch[key_col].to_numpy()
        offsets = _row_offsets(batch[size_col])
        slice_start = 0
        for start, stop in pairwise([*find_runs(keys)[0].tolist(), len(keys)]):
            if buffered_size >= target_size and keys[start] != last_key:
                yield pa.concat_batches(
                    [*buffer, batch.slice(slice_start, start - slice_start)]
                )
                buffer, buffered_size, slice_start = [], 0, start
            buffered_size = buffered_size + offsets[stop] - offsets[start]
            last_key = keys[start]
        buffer.append(batch.slice(slice_start))
    if last_key is not None:
        yield pa.concat_batches(buffer)


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    fields: Mapping[str, str],
    at_once: int,
) -> DataFrame:
    """Add the columns in ``fields`` (name to DDL type) by applying ``compute`` to slices of ``input_col``.

    Each slice holds about ``at_once`` bytes or items, and its results are emitted immediately.
    An output field replaces any existing column of the same name.
    """
    output_names = {name.lower() for name in fields}
    aliased_schema = df.toDF(*(f"carried_{i}" for i in range(len(df.columns)))).schema
    passthrough_cols = {
        field.name: name
        for field, name in zip(aliased_schema, df.columns)
        if name.lower() not in output_names
    }
    result_schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "argument", at_once):
            yield pa.record_batch(
                [*batch.columns[:-1], *compute(batch["argument"])],
                names=[*passthrough_cols, *fields],
            )

    return (
        df.select("*", input_col)
        .toDF(*aliased_schema.names, "argument")
        .select(*passthrough_cols, "argument")
        .mapInArrow(
            append_columns,
            StructType(
                [*(aliased_schema[name] for name in passthrough_cols), *result_schema]
            ),
        )
        .toDF(*passthrough_cols.values(), *fields)
    )


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that runs it once per Python worker rather than once per task."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create

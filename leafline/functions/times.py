"""Timestamp and run id helpers.

All timestamps are ``timestamp_ntz`` values in UTC. Spark's ``date_format`` and ``date_trunc`` convert
through the session time zone and shift timestamps that fall in its daylight-saving gap, so these helpers
avoid them and are independent of the session time zone.
"""

from __future__ import annotations

import secrets
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    make_dt_interval,
    nullif,
    pmod,
    regexp_extract,
    replace,
    rpad,
    substring_index,
    timestamp_add,
    when,
)

MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1)
_ISO_LOCAL_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A({_ISO_LOCAL_PATTERN})(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def add_micros(time: Column | str, micros: Column | int) -> Column:
    return timestamp_add("MICROSECOND", lit(micros), time)


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def unix_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return micros_between(time_literal(_EPOCH), time)


def from_unix_micros(micros: Column) -> Column:
    return add_micros(time_literal(_EPOCH), micros)


def unix_seconds(time: Column) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (time - time_literal(_EPOCH)).cast("bigint")


def from_unix_seconds(seconds: Column) -> Column:
    return from_unix_micros(seconds * MICROS_PER_SECOND)


def floor_time(time: Column, seconds: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the Unix epoch."""
    remainder = pmod(unix_micros(time), seconds * MICROS_PER_SECOND)
    return add_micros(time, -remainder)


def ceil_time(time: Column, seconds: int) -> Column:
    """Round a timestamp up to a multiple of ``seconds`` since the Unix epoch."""
    return add_micros(
        time,
        pmod(micros_between(time, time_literal(_EPOCH)), seconds * MICROS_PER_SECOND),
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 string ending in ``Z``, an offset or no zone (assumed UTC). Return null if invalid."""
    local_time = nullif(
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), lit("")
    ).try_cast("timestamp_ntz")
    sign = text.substr(-6, 1)
    offset_minutes = text.substr(-6, 3).try_cast("int") * 60 + concat(
        sign, text.substr(-2, 2)
    ).try_cast("int")
    return local_time - make_dt_interval(
        mins=when(sign.isin("+", "-"), offset_minutes).otherwise(0)
    )


def iso_text(time: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss.SSSSSS+00:00``, omitting fractional seconds if they are zero."""
    text = time.cast("string")
    return _to_iso_utc(when(text.contains("."), rpad(text, 26, "0")).otherwise(text))


def iso_seconds(time: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss+00:00``, truncating fractional seconds."""
    return _to_iso_utc(substring_index(time.cast("string"), ".", 1))


def _to_iso_utc(text: Column) -> Column:
    return concat(replace(text, lit(" "), lit("T")), lit("+00:00"))


def digit_stamp(time: Column) -> Column:
    """Format as ``yyyyMMddHHmmssSSSSSS``."""
    return rpad(_remove_chars(time.cast("string"), "-: ."), 20, "0")


def run_prefix(time: Column) -> Column:
    """Format as ``run_<yyyyMMdd>T<HHmmss>Z``, the prefix that makes run ids sort chronologically."""
    return concat(
        lit("run_"),
        _remove_chars(replace(iso_seconds(time), lit("+00:00"), lit("Z")), "-:"),
    )


def _remove_chars(text: Column, chars: str) -> Column:
    return reduce(replace, map(lit, chars), text)


def new_run_id() -> str:
    """Generate a run id from the current UTC time and eight random hex digits."""
    return f"run_{utc_now():%Y%m%dT%H%M%SZ}_{secrets.token_hex(4)}"

"""Plan destination paths for attempted files before any of them is moved or copied.

The first file with a given name keeps it, unless the name already exists at the destination. The others
are renamed to ``<stem>_<yyyyMMddHHmmssSSSSSS><suffix>``, each with a distinct microsecond offset.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from leafline.functions import paths
from leafline.functions.times import add_micros, digit_stamp, time_literal
from leafline.settings import Settings

# Adds a boolean ``taken`` column: whether the row's ``name`` already exists at the destination.
CollisionMarker = Callable[[DataFrame], DataFrame]

_NUM_SALT_BUCKETS = 1024
_TIMESTAMPED_NAME_PATTERN = r"_\d{20}(?:\.[^.]++)?\z"


def number_duplicate_names(files: DataFrame) -> DataFrame:
    """Add ``namesake``: 0 for the first movable file with each name, and a distinct number for each duplicate.

    ``files`` has one row per ``path`` and is ranked by ``ordinal``, then path. Cameras reuse a few
    names heavily, so each name is salted into buckets that are ranked independently to avoid skew.
    Only the first row of each bucket is then compared to find the first overall.
    """
    window = Window.orderBy("is_locked", "ordinal", "path")
    name = paths.filename("path")
    salt = pmod(xxhash64("path"), _NUM_SALT_BUCKETS)
    rank = col("rank_in_slice")
    ranked = files.withColumn(
        "rank_in_slice",
        row_number().over(window.partitionBy(name, salt)).cast("bigint"),
    )
    is_first = row_number().over(window.partitionBy(name, when(rank > 1, salt))) == 1
    duplicate_index = when((rank == 1) & is_first, 0).otherwise(
        rank * _NUM_SALT_BUCKETS + salt
    )
    return ranked.withColumn("namesake", duplicate_index).drop("rank_in_slice")


def plan_moves(
    files: DataFrame, mark_taken: CollisionMarker, processed_dir: str, now: datetime
) -> DataFrame:
    """Add a unique ``name``, plus ``renamed`` and ``destination``, which are both null for locked files.

    Files from a single folder can skip ``number_duplicate_names``: their ``namesake`` is always 0.
    """
    timestamp = digit_stamp(add_micros(time_literal(now), col("namesake")))
    timestamped = files.withColumn(
        "stamped", concat(paths.stem("path"), lit("_"), timestamp, paths.suffix("path"))
    )
    # Each original name is looked up for only one file, so a common name cannot skew the lookup.
    candidate_name = when(col("namesake") == 0, paths.filename("path")).otherwise(
        col("stamped")
    )
    final_name = when(col("taken"), col("stamped")).otherwise(col("name"))
    return mark_taken(timestamped.withColumn("name", candidate_name)).select(
        *files.drop("namesake").columns,
        "name",
        expr("if(is_locked, NULL, taken OR namesake > 0) AS renamed"),
        when(~col("is_locked"), paths.join_path(processed_dir, final_name)).alias(
            "destination"
        ),
    )


def stamps_are_free(moves: DataFrame, mark_taken: CollisionMarker) -> bool:
    """Check that no timestamped name collides with an existing or planned file. On a collision, replan later."""
    names = moves.select("renamed", paths.filename("destination").alias("name"))
    renamed = names.filter("renamed")
    already_timestamped = names.filter(
        ~col("renamed") & col("name").rlike(_TIMESTAMPED_NAME_PATTERN)
    )
    checked = mark_taken(renamed).join(
        already_timestamped.select("name", lit(True).alias("kept")), "name", "left"
    )
    return checked.filter("taken OR kept").count() == 0


def plan_copies(moves: DataFrame, settings: Settings, *, archive: bool) -> DataFrame:
    """Add ``review_path`` for low-confidence images and, if ``archive`` is set, ``archive_path`` for moved files."""
    review_path = paths.join_path(settings.review_dir, "run_id", "name")
    archive_path = paths.join_path(settings.archive_dir, paths.filename("destination"))
    return moves.withColumns(
        {
            "review_path": when(col("is_low_confidence"), review_path),
            "archive_path": when(isnotnull("destination") & lit(archive), archive_path),
        }
    )

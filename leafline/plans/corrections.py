"""Write reviewer corrections back by copying each labelled image to ``<corrected>/<label>/``.

That folder is the input to ``training``. The job only copies files, never overwrites them, and skips images
whose content already exists under their label, so it is idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from leafline.functions import paths
from leafline.models.classifiers import HASH_CLASSES
from leafline.operators.keyed import aggregate_by_key
from leafline.operators.review_outcomes import get_latest_human_labels
from leafline.operators.validation import is_valid, validate
from leafline.schemas import Lineage, Table
from leafline.settings import Settings
from leafline.sources.changes import TableChange
from leafline.sources.filesystem import FILE
from leafline.sources.folders import FolderStorage
from leafline.sources.shared import Materializer, as_table, temporary_tables
from leafline.sources.store import TableStore, retry_on_conflict

BAD_LABEL = "bad_label"
MISSING = "missing"
AMBIGUOUS = "ambiguous"
PRESENT = "present"
FILED = "filed"
COPY_FAILED = "copy_failed"

CORRECTIONS = Table(
    "corrections",
    {"file_id": "bigint"}
    | dict.fromkeys(
        ["label", "source_path", "outcome", "destination", "copy_sha256"], "string"
    ),
    key=("file_id",),
    by_id_range=True,
)

# On a name collision, truncate the stem so the suffix still fits even at four bytes per character.
_MAX_STEM_LENGTH = 48


def write_back_corrections(
    store: TableStore,
    storage: FolderStorage,
    corrected_dir: str = Settings.corrected_dir,
    settings: Settings = Settings(),
    labels: Sequence[str] = HASH_CLASSES,
) -> DataFrame:
    """Copy each labelled image to its label folder, then record and return its ``outcome``.

    Outcomes in order of precedence: ``bad_label`` (not in ``labels``), ``missing`` (no valid image in the
    processed folder or at the original path), ``ambiguous`` (another file record references the same path) and
    ``present``. Otherwise the outcome is ``filed``, with the copy's verified checksum, or ``copy_failed``.
    """
    with temporary_tables(store.spark) as keep:
        resolved = keep(
            _resolve_source_files(store.lineage(), storage, settings, labels, keep)
        )
        sources = keep(
            storage.with_sha256(
                resolved.filter(isnull("outcome")), "source_path", "sha256"
            )
        )
        copy_plan = keep(_with_destinations(sources, storage, corrected_dir, keep))
        copied = keep(storage.copy(copy_plan, "source_path", "destination"))
        hashed_copies = storage.with_sha256(copied, "destination", "copy_sha256")
        is_verified = col("copy_sha256") == col("sha256")
        result_columns = {
            name: when(is_verified, col(name))
            for name in ("destination", "copy_sha256")
        }
        result_columns["outcome"] = coalesce(
            "outcome", when(is_verified, FILED).otherwise(COPY_FAILED)
        )
        rejected = resolved.filter(isnotnull("outcome"))
        outcomes = as_table(
            CORRECTIONS.conform(
                hashed_copies.withColumns(result_columns).unionByName(rejected, True)
            )
        )
    _upsert_outcomes(store, outcomes)
    return outcomes


def _resolve_source_files(
    lineage: Lineage,
    storage: FolderStorage,
    settings: Settings,
    labels: Sequence[str],
    keep: Materializer,
) -> DataFrame:
    """Return labelled files with ``source_path`` and ``size_bytes``, plus an ``outcome`` if they cannot be copied."""
    processed_path = concat(
        lit(paths.folder_prefix(settings.processed_dir)), "filename"
    )
    exploded_paths = posexplode(
        array_distinct(array_compact(array(processed_path, "original_path")))
    ).alias("turn", "path")
    file_paths = lineage.files.select("file_id", exploded_paths)
    labelled = keep(
        get_latest_human_labels(lineage.flags)
        .join(lineage.files, "file_id", "left_semi")
        .toDF("file_id", "label")
    )

    # Skip non-canonical paths: the file system would normalize them and could match the wrong file.
    candidates = keep(
        file_paths.join(labelled, "file_id", "left_semi").filter(
            storage.resolve("path") == col("path")
        )
    )
    images = validate(
        storage.images_at(aggregate_by_key(candidates, ["path"])),
        settings.supported_extensions,
    ).filter(is_valid())
    reference_counts = aggregate_by_key(
        file_paths, ["path"], count("*").alias("claims")
    )
    matched = candidates.join(
        images.select("path", "size_bytes").join(reference_counts, "path"), "path"
    )
    first_match = F.min(
        struct("turn", col("path").alias("source_path"), "size_bytes", "claims")
    ).alias("first")
    sources = aggregate_by_key(matched, ["file_id"], first_match).select(
        "file_id", "first.*"
    )
    outcome = (
        when(~col("label").isin(*labels), BAD_LABEL)
        .when(isnull("source_path"), MISSING)
        .when(col("claims") > 1, AMBIGUOUS)
    )
    return labelled.join(sources, "file_id", "left").withColumn("outcome", outcome)


def _with_destinations(
    sources: DataFrame, storage: FolderStorage, corrected_dir: str, keep: Materializer
) -> DataFrame:
    """Mark each source ``present`` or assign it an unused ``destination``. Only files of matching size are hashed."""
    entries = keep(
        storage.entries_in(corrected_dir, depth=2).withColumn(
            "label", paths.filename(paths.folder("path"))
        )
    )
    sizes = aggregate_by_key(sources, ["label", "size_bytes"])
    size_matches = storage.with_sizes(entries.filter(col("kind") == FILE)).join(
        sizes, sizes.columns, "left_semi"
    )
    existing_hashes = aggregate_by_key(
        storage.with_sha256(size_matches, "path", "sha256"), ["label", "sha256"]
    )
    classified = sources.drop("outcome").join(
        existing_hashes.withColumn("outcome", lit(PRESENT)),
        existing_hashes.columns,
        "left",
    )

    filename = paths.filename("source_path")
    targets = keep(
        classified.withColumn("path", paths.join_path(corrected_dir, "label", filename))
    )
    first_id_per_path = aggregate_by_key(
        targets.filter(isnull("outcome")), ["path"], F.min("file_id").alias("first_id")
    )
    stem = paths.stem(filename).substr(1, _MAX_STEM_LENGTH)
    random_token = lit(secrets.token_hex(6))
    fallback_name = concat(
        concat_ws("_", stem, "file_id", random_token), paths.suffix(filename)
    )
    destination = when(col("file_id") == col("first_id"), col("path")).when(
        isnull("outcome"), paths.join_path(corrected_dir, "label", fallback_name)
    )
    available_paths = first_id_per_path.join(entries, "path", "left_anti")
    return targets.join(available_paths, "path", "left").withColumn(
        "destination", destination
    )


@retry_on_conflict
def _upsert_outcomes(store: TableStore, outcomes: DataFrame) -> None:
    """Upsert changed outcomes. ``present`` never overwrites a ``filed`` record for the same file and label."""
    snapshot = store.snapshot()
    existing = snapshot.read(CORRECTIONS)
    already_filed = existing.filter(col("outcome") == FILED).select(
        "file_id", "label", lit(PRESENT).alias("outcome")
    )
    with temporary_tables(store.spark) as keep:
        changed = keep(
            outcomes.subtract(existing).join(
                already_filed, already_filed.columns, "left_anti"
            )
        )
        store.commit(
            snapshot,
            [TableChange(CORRECTIONS, changed, remove=[changed.select("file_id")])],
        )

"""Exact deduplication of documents, within a batch and against a historical corpus.

The history's distinct digests are stored in a bucketed index. Each bucket is one row containing a
minimal perfect hash and, per slot, the full digest and the key of its canonical document. A lookup
takes one probe, and texts are read only to verify matches.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nvl2,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from leafline.llm.batches import bytes_of
from leafline.llm.documents import (
    DOC_KEY_COLUMNS,
    DocumentTable,
    doc_id_from_key,
    join_doc_metadata,
)
from leafline.llm.frames import choose_num_partitions, stored, work_tables
from leafline.llm.perfect_hash import PerfectHash

# Hashes a normalised text to a 32-byte digest.
DigestFn = Callable[[Column], Column]

INDEX_SCHEMA = (
    "bucket int, buckets int, bits binary, level_sizes array<long>, slots binary"
)
_SLOT_DTYPE = np.dtype([("digest", "<u8", 4), ("doc_order", "<i8"), ("doc_key", "<i8")])
_BUCKETS_PER_TASK = 4


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space and treat null as empty. The regex skips single spaces."""
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def build_history_index(
    history: DataFrame,
    *,
    bucket_size: int = 100_000,
    digest: DigestFn = sha256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a digest index of the history, to be saved as a table and reused for later batches.

    For each digest, the document with the smallest id is canonical. An empty history produces an empty index.
    """
    corpus = DocumentTable(history, id_col, text_col)
    num_buckets = _BUCKETS_PER_TASK * choose_num_partitions(
        corpus.spark, history.count(), _BUCKETS_PER_TASK * bucket_size
    )

    def build_bucket(key: tuple[pa.Scalar], canonical_docs: pa.Table) -> pa.Table:
        digests = _words(canonical_docs["digest"])
        perfect_hash = PerfectHash.over(digests)
        slots = np.empty(len(digests), _SLOT_DTYPE)
        slot_indices = perfect_hash.slots(digests)
        slots["digest"][slot_indices] = digests
        for name in DOC_KEY_COLUMNS:
            slots[name][slot_indices] = canonical_docs[name].to_numpy()
        metadata = {
            "bucket": np.int32([key[0].as_py()]),
            "buckets": np.int32([num_buckets]),
        }
        payload = {
            "bits": [perfect_hash.bits],
            "level_sizes": [perfect_hash.level_sizes],
            "slots": [slots.tobytes()],
        }
        return pa.table(metadata | payload)

    return (
        corpus.texts.groupBy(digest(normalise_whitespace(col("text"))).alias("digest"))
        .agg(F.min(struct(*DOC_KEY_COLUMNS)).alias("winner"))
        .select(_digest_bucket(num_buckets), "digest", "winner.*")
        .groupBy("bucket")
        .applyInArrow(build_bucket, INDEX_SCHEMA)
    )


def find_exact_duplicates(
    docs: DataFrame,
    history: DataFrame,
    index: DataFrame | None = None,
    *,
    digest: DigestFn = sha256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Map each row to the canonical document for its whitespace-normalised text.

    A text whose digest is in the ``history``'s ``index`` maps to the indexed document if the two match
    byte for byte. That document may also appear in ``docs``. All other texts are grouped by content, and
    the smallest id is kept. A digest collision or a stale index entry therefore never drops a text.

    Returns per row: ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with this text), ``kept``,
    ``digest`` and ``in_history``. Null text is treated as empty, null ids sort last, and only one of
    several rows with the same id and text is kept. Empty input produces empty output. A very long text
    costs one hash, and is compared only if its digest occurs more than once.
    """
    corpus = DocumentTable(docs, id_col, text_col)
    history_corpus = DocumentTable(history, id_col, text_col)
    content = normalise_whitespace(col("text")).alias("content")
    with work_tables(corpus.spark) as materialize:
        if index is None:
            index = materialize(
                build_history_index(
                    history, digest=digest, id_col=id_col, text_col=text_col
                )
            )
        hashed_df = materialize(
            corpus.rows.select(
                *DOC_KEY_COLUMNS, "doc_id", digest(content).alias("digest")
            )
        )
        digests_df = hashed_df.groupBy("digest").agg(
            count("*").alias("rows"), F.min("doc_key").alias("only_key")
        )
        is_unique = (col("rows") == 1) & (
            coalesce("doc_key", "only_key") == col("only_key")
        )
        lookup_df = materialize(
            _lookup_in_index(digests_df, index).withColumn("is_alone", is_unique)
        )

        # Fetch texts only for rows that share a digest and for the history documents they match.
        shared_digests_df = lookup_df.filter(~col("is_alone"))
        candidate_keys_df = (
            hashed_df.join(shared_digests_df, "digest", "left_semi")
            .select(*DOC_KEY_COLUMNS, "digest")
            .dropDuplicates(DOC_KEY_COLUMNS)
        )
        row_key = struct(
            *DOC_KEY_COLUMNS, monotonically_increasing_id().alias("row_number")
        ).alias("claim")
        candidates_df = materialize(
            join_doc_metadata(corpus.rows, candidate_keys_df).select(
                "doc_id", "digest", content, row_key
            )
        )
        canonical_df = (
            join_doc_metadata(history_corpus.texts, shared_digests_df)
            .dropDuplicates(DOC_KEY_COLUMNS)
            .select("digest", content, *DOC_KEY_COLUMNS)
        )
        groups_df = materialize(
            candidates_df.groupBy("digest", "content")
            .agg(count("*").alias("group_size"), F.min("claim").alias("first"))
            .join(canonical_df, ["digest", "content"], "left")
        )

        in_history = isnotnull("doc_order").alias("in_history")
        keep_id = nvl2(
            "doc_order",
            doc_id_from_key(struct(*DOC_KEY_COLUMNS)),
            doc_id_from_key(col("first")),
        )
        is_kept = (col("claim") == col("first")) & col("doc_id").eqNullSafe(keep_id)
        resolved_df = candidates_df.join(groups_df, ["digest", "content"]).select(
            "doc_id",
            keep_id.alias("keep_id"),
            "group_size",
            is_kept.alias("kept"),
            "digest",
            in_history,
        )
        unique_df = hashed_df.select("doc_id", "digest").join(
            lookup_df.filter("is_alone"), "digest"
        )
        return stored(
            resolved_df.union(
                unique_df.select(
                    "doc_id", "doc_id", lit(1), lit(True), "digest", in_history
                )
            )
        )


def _digest_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("digest"), lit(num_buckets)).cast("int").alias("bucket")


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return bytes_of(digests.combine_chunks())[0].view("<u8").reshape(len(digests), 4)


def _lookup_in_index(digests_df: DataFrame, index: DataFrame) -> DataFrame:
    """Add the ``DOC_KEY_COLUMNS`` of each digest's canonical document, or nulls if the digest is not indexed."""

    def probe_bucket(queries: pa.Table, bucket: pa.Table) -> pa.Table:
        digests = _words(queries["digest"])
        probed_slots = np.zeros(len(digests), _SLOT_DTYPE)
        is_member = np.zeros(len(digests), bool)
        for entry in bucket.to_pylist():
            slot_indices = PerfectHash(entry["bits"], entry["level_sizes"]).slots(
                digests
            )
            probed_slots = np.frombuffer(entry["slots"], _SLOT_DTYPE)[slot_indices]
            is_member = (slot_indices >= 0) & (probed_slots["digest"] == digests).all(
                axis=1
            )
        for name in DOC_KEY_COLUMNS:
            queries = queries.append_column(
                name, pa.array(probed_slots[name].copy(), mask=~is_member)
            )
        return queries.drop_columns(["bucket", "part"])

    # Salt the buckets so that a batch much larger than the history probes each one in several groups.
    num_buckets = index.agg(coalesce(F.max("buckets"), lit(1))).first()[0]
    num_salts = -(
        -choose_num_partitions(digests_df.sparkSession, digests_df.count(), 500_000)
        // num_buckets
    )
    salt = pmod(F.hash("digest"), lit(num_salts)).alias("part")
    replicated_index = index.withColumn(
        "part", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return (
        digests_df.select("*", _digest_bucket(num_buckets), salt)
        .groupBy("bucket", "part")
        .cogroup(replicated_index.groupBy("bucket", "part"))
        .applyInArrow(
            probe_bucket,
            "digest binary, rows long, only_key long, doc_order long, doc_key long",
        )
    )

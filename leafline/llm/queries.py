"""Predefined queries over the corpus operators, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and ``embeddings.parquet``
(vec_id, embedding). Tokenizer files are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
Queries that can be expressed in SQL are followed by a DuckDB reference query, and the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    size,
    zeroifnull,
)

from leafline.llm.alignment import TokenizerAlignment
from leafline.llm.exact import find_exact_duplicates
from leafline.llm.frames import stored
from leafline.llm.jaccard import JaccardJoin
from leafline.llm.language import fit_language_model, identify_languages
from leafline.llm.line_chunks import remove_repeated_chunks
from leafline.llm.mixing import emit_copies, plan_mix
from leafline.llm.neighbours import find_nearest_neighbours
from leafline.llm.ngram_model import fit_and_score
from leafline.llm.pieces import encode_pieces
from leafline.llm.sentence_spans import remove_repeated_spans
from leafline.llm.substrings import remove_repeated_substrings
from leafline.llm.token_files import read_token_files, write_token_files
from leafline.sources.shared import scratch_dir

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"

# Source weights cycle through 5, 2, 1. The total budget is 1.5x the corpus, with at most two passes over a source.
DEFAULT_MIX_OPTIONS = {"weights": (5, 2, 1), "total_factor": 1.5, "max_repeats": 2.0}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"


def crc32_sql(number_expr: str) -> str:
    """Return a DuckDB expression that computes the CRC-32 of a number's decimal string bit by bit."""
    bits = f"flatten([[ascii(digit) >> place & 1 FOR place IN range(8)] FOR digit IN split({number_expr}::VARCHAR, '')])"
    step = f"lambda crc, low: xor(crc >> 1, (xor(crc, low) & 1) * {0xEDB88320})"
    return f"xor(list_reduce({bits}, {step}, {0xFFFFFFFF}), {0xFFFFFFFF})"


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin(shingle_words=3, threshold=0.9).groups(
        read_documents(spark, data_dir)
    )


JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    output_cols = ["doc_id", "size", "source_size", "target"]
    plan = plan_mix(read_documents(spark, data_dir), **DEFAULT_MIX_OPTIONS)
    plan = stored(
        plan.select(
            *output_cols, "source", "copies", monotonically_increasing_id().alias("row")
        )
    )
    emitted = emit_copies(plan).groupBy("row").agg(F.sum("size").alias("taken"))
    return plan.join(emitted, "row", "left").select(
        *output_cols, zeroifnull("taken").alias("taken"), "source", "copies"
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with flags for sentencepiece library parity and round-trip decoding."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    encoded = encode_pieces(
        docs,
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
        check_parity=True,
        check_round_trip=True,
    )
    return encoded.select(
        "doc_id",
        array_size("token_ids").alias("n_tokens"),
        "token_ids",
        "has_parity",
        "round_trips",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalised text.

    The lower half of the id range is indexed as the history, and all documents are looked up in it.
    The history's canonical documents have the smallest ids, so the result matches deduplicating the whole table.
    """
    docs = read_documents(spark, data_dir)
    min_id, max_id = docs.agg(
        zeroifnull(F.min("doc_id")), zeroifnull(F.max("doc_id"))
    ).first()
    matches = find_exact_duplicates(
        docs, history=docs.filter(col("doc_id") <= (min_id + max_id) // 2)
    )
    return matches.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id) = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files to shared storage, read them back and summarise each document."""
    output_dir = scratch_dir(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        get_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        end_id=2,
    )
    read_back = read_token_files(spark, output_dir, packed=True)
    return read_back.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-sentence spans that occur earlier in the corpus.

    Duplicate passages with fewer sentences but at least 200 bytes are also removed, and are counted separately.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_spans(docs, long_passage_bytes=200).drop("removed_spans")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 50-byte substrings that occur in a document with a smaller id."""
    return remove_repeated_substrings(
        read_documents(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        col("n_bytes").cast("long"),
        (col("n_bytes") - length("kept_bytes")).cast("long").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens and report how common those links are."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    aligner = TokenizerAlignment(
        spark,
        *(
            get_tokenizer_path(n, tokenizer_dir)
            for n in (BYTE_TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE)
        ),
    )
    return aligner.summarize(docs, aligner.count_links(docs)).drop("text")


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model. The 20% of documents marked ``held_out`` are excluded from training."""
    is_held_out = (
        (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1).alias("held_out")
    )
    docs = read_documents(spark, data_dir)
    model, scores = fit_and_score(docs.filter(~is_held_out), docs.filter(is_held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


# Reference query for the columns of ``ngram_scores`` that are derived from exact counts.
WORD_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, {crc32_sql("doc_id")} % 5 = 1 AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       fsum(log10((coalesce(n, 0) + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens
"""

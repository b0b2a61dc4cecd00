"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return the ``documents`` schema; other columns are dropped. Empty input produces empty output at every
stage, and very long texts are never truncated.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, when

from leafline.llm.documents import WORD_PATTERN
from leafline.llm.frames import stored, work_tables
from leafline.llm.jaccard import JaccardJoin
from leafline.llm.language import fit_language_model, identify_languages
from leafline.llm.line_chunks import remove_repeated_chunks
from leafline.llm.mixing import emit_copies, plan_mix
from leafline.llm.pieces import encode_pieces
from leafline.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    DEFAULT_MIX_OPTIONS,
    read_documents,
    get_tokenizer_path,
)
from leafline.session import session_builder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the labelled documents and drop those matching no known language.

    Texts that are null or contain no letters are dropped. A null label only excludes the row from training.
    Duplicate rows are either all kept or all dropped.
    """
    docs = docs.select(COLUMNS)
    return (
        identify_languages(docs, fit_language_model(docs))
        .filter(~col("rejected"))
        .select(COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that already occur earlier in the corpus, and drop documents left blank as a result.

    Null, empty and blank texts pass through unchanged. Null ids sort last, and duplicate rows get the same result.
    """
    is_changed = col("lines_removed") > 0
    return (
        remove_repeated_chunks(docs.select(COLUMNS))
        .filter(~is_changed | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
        .select(COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the first document of each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 on 5-word shingles. Null and blank texts never
    match and are kept. Null ids sort last, and duplicate rows are reduced to one.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the default source mix. Copies keep the original document id.

    A null source forms its own group, a null text counts as zero words, and duplicate rows count separately.
    """
    return emit_copies(plan_mix(docs.select(COLUMNS), **DEFAULT_MIX_OPTIONS)).select(
        COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row with SentencePiece and check that the token ids decode back to the original text.

    Null text yields null ids and empty text yields an empty array. Duplicate rows are each encoded.
    """
    encoded_df = encode_pieces(
        docs.select(COLUMNS),
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        check_round_trip=True,
    )
    n_tokens = array_size("token_ids").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "round_trips"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    *initial_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    docs = read_documents(spark, sf_dir)
    with work_tables(spark) as materialize:
        for stage in initial_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        docs = stored(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = ArgumentParser(
        description="Turn documents into the token ids of a training mix."
    )
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("destination", help="a new folder for the ids, as Parquet")
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.data_dir).write.parquet(
        args.destination
    )


if __name__ == "__main__":
    main()

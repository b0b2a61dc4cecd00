from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from leafline.llm import queries
from tests.llm.corpora import replace_random_words, sorted_tuples, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages_sequentially(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        docs = spark.read.parquet(str(folder / name))
        yield docs


def test_each_stage_takes_effect(spark, corpus, tmp_path):
    english_texts = {
        row["text"][:60]: row["text"]
        for row in corpus
        if row["lang"] == "en" and 2000 < len(row["text"] or "") < 5000
    }
    first, second, *rest = (
        " ".join(text.split())
        for text in english_texts.values()
        if len(set(text.split())) > 200
    )
    two_lines = f"{second[:900]}\n{second[900:]}"
    texts = [
        None,
        "",
        "葉の病気" * 200,
        first,
        replace_random_words(first, 0, 1),
        two_lines,
        two_lines,
        *rest[:20],
        " ".join(rest[21:] * 8),
    ]
    rows = [
        (n, text, None if n == 2 else "en", [None, "web"][n % 2], len(text or ""))
        for n, text in enumerate(texts)
    ]
    rows += [rows[7], (None, rest[20], None, None, None)]
    table(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))

    *stage_dfs, tokens_df = run_stages_sequentially(
        spark, queries.read_documents(spark, str(tmp_path)), tmp_path
    )
    assert all(
        docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes for docs in stage_dfs
    )
    filtered_ids, line_deduped_ids, deduped_ids, mixed_ids = (
        [row.doc_id for row in docs.collect()] for docs in stage_dfs
    )
    assert {row[0] for row in rows} - set(filtered_ids) == {0, 1, 2}
    assert set(filtered_ids) - set(line_deduped_ids) == {6}
    assert (
        3 in deduped_ids
        and 4 not in deduped_ids
        and None in deduped_ids
        and len(deduped_ids) == len(set(deduped_ids))
    )
    assert len(texts[-1]) > 1_000_000 and len(texts) - 1 in deduped_ids
    assert set(mixed_ids) <= set(deduped_ids) and len(mixed_ids) > len(deduped_ids)

    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    decoded = [
        (row.doc_id, reference_tokenizer.decode(row.token_ids))
        for row in tokens_df.collect()
    ]
    assert sorted_tuples(decoded) == sorted_tuples(
        stage_dfs[-1].select("doc_id", "text").collect()
    )
    assert sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == sorted_tuples(tokens_df.collect())


def test_empty_table(spark, tmp_path):
    assert all(
        docs.isEmpty()
        for docs in run_stages_sequentially(spark, table(spark, [], SCHEMA), tmp_path)
    )

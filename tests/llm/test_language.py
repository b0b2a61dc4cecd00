import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leafline.llm import language, queries
from leafline.llm.language import NgramCounter, fit_language_model, identify_languages
from tests.llm.corpora import assert_columns_preserved, table


@pytest.fixture(scope="module")
def model_without_spanish(spark, corpus_dir):
    return fit_language_model(
        queries.read_documents(spark, corpus_dir).filter("lang != 'es'"),
        clustered_per_language=200,
    )


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    predictions = sorted(queries.document_languages(spark, corpus_dir).collect())
    assert [row.held_out for row in predictions] == [
        zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in corpus
    ]
    assert [row.lang_pred == "und" for row in predictions] == [
        not any(map(str.isalpha, row["text"] or "")) for row in corpus
    ]
    assert all(0 <= row.score <= 1 for row in predictions)
    eval_pairs = [
        (row, doc["lang"])
        for row, doc in zip(predictions, corpus)
        if row.held_out and doc["text"] and doc["lang"]
    ]
    assert np.mean([row.lang_pred == lang for row, lang in eval_pairs]) > 0.97
    assert np.mean([row.rejected for row, _ in eval_pairs]) < 0.02


def test_unknown_language_is_rejected(spark, corpus_dir, model_without_spanish):
    docs = queries.read_documents(spark, corpus_dir).dropna()
    rejections = identify_languages(docs, model_without_spanish).selectExpr(
        "lang", "int(rejected) AS n"
    )
    rejection_rates = dict(rejections.groupBy("lang").avg("n").collect())
    assert rejection_rates.pop("es") > 0.9
    assert max(rejection_rates.values()) < 0.02


def test_edge_case_rows(spark, corpus, model_without_spanish):
    german = " ".join(row["text"] or "" for row in corpus if row["lang"] == "de")
    # Synthetic noise text.
    noise = "".join(random.Random(0).choices("qxzjkvw ", k=2000))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ́"),
        (4, noise),
        (5, "葉の病気" * 50),
        (None, german * 5),
        *[(6, german[:400].upper())] * 2,
    ]
    result = identify_languages(
        table(spark, rows, "Score long, text string"), model_without_spanish
    )
    actual = [
        (row.lang_pred, row.rejected)
        for row in result.select("lang_pred", "rejected").collect()
    ]
    assert actual[:3] == [("und", True)] * 3
    assert all(lang != "und" and rejected for lang, rejected in actual[3:5])
    assert actual[5:] == [("de", False)] * 3
    assert "Score" not in result.columns
    assert_columns_preserved(result)


def test_long_text_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    counter = NgramCounter(3)
    texts = pa.array(["".join(random.Random(0).choices("abcé ,", k=150_000))])
    [(features, counts)] = counter.count(texts)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 999)
    [(chunked_features, chunked_counts)] = counter.count(texts)
    assert (features == chunked_features).all() and (counts == chunked_counts).all()
    assert (
        counts.sum()
        == 3 * (len(" ".join(texts[0].as_py().replace(",", " ").split())) + 2) - 3
    )


def test_scores_match_tf_idf_cosine_similarity(spark):
    training = [
        ("dry leaf", "en"),
        ("a dry root", "en"),
        ("das blatt", "de"),
        ("das laub", "de"),
    ]

    def count_ngrams(text):
        return Counter(
            f" {text} "[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(text) + 3 - size)
        )

    def l2_normalise(weights):
        return Counter(
            {
                gram: weight / np.linalg.norm(list(weights.values()))
                for gram, weight in weights.items()
            }
        )

    def vectorise(text):
        doc_freq = Counter(gram for doc, _ in training for gram in count_ngrams(doc))
        return l2_normalise(
            {
                gram: n**0.5 * (np.log(5 / (1 + doc_freq[gram])) + 1)
                for gram, n in count_ngrams(text).items()
            }
        )

    def predict_language(text):
        sums = {
            lang: sum(
                (vectorise(doc) for doc, label in training if label == lang), Counter()
            )
            for _, lang in training
        }
        similarities = {
            lang: sum(
                l2_normalise(sums[lang])[gram] * weight
                for gram, weight in vectorise(text).items()
            )
            for lang in sums
        }
        return max(similarities, key=similarities.get), pytest.approx(
            max(similarities.values()), abs=1e-6
        )

    model = fit_language_model(
        table(spark, training, "text string, lang string"), centroids_per_language=1
    )
    texts = ["dry dry leaves", "blau das", "zebra"]
    result = identify_languages(table(spark, list(enumerate(texts))), model).select(
        "lang_pred", "score"
    )
    assert list(map(tuple, result.collect())) == list(map(predict_language, texts))


def test_handles_hundreds_of_languages_and_breaks_ties(spark):
    # Synthetic languages, each with its own two-letter alphabet.
    rows = [(chr(0x4E00 + i) * 3 + chr(0x6000 + i), f"lang{i}") for i in range(600)]
    docs = table(
        spark, [*rows, ("same", "y"), ("same", "x")], "text string, lang string"
    )
    result = identify_languages(docs, fit_language_model(docs)).select("lang_pred")
    assert [lang for (lang,) in result.collect()] == [lang for _, lang in rows] + [
        "x",
        "x",
    ]
    with pytest.raises(ValueError, match="raise model_bytes"):
        fit_language_model(docs.limit(3), model_bytes=100)


def test_fits_on_single_valid_example(spark):
    docs = table(
        spark,
        [("green leaves", "en"), ("123", "xx"), (None, "yy")],
        "text string, lang string",
    )
    assert fit_language_model(docs).languages == ["en"]


def test_empty_table(spark):
    empty_df = table(spark, [], "text string, lang string")
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    result = identify_languages(table(spark, [(1, "words"), (2, None)]), model).select(
        "lang_pred", "score", "rejected"
    )
    assert list(map(tuple, result.collect())) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]

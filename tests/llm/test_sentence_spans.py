import re
from itertools import product

from pyspark.sql.functions import lit, regexp_extract_all

from leafline.llm import queries
from leafline.llm.sentence_spans import SENTENCE_PATTERN, remove_repeated_spans
from tests.llm.corpora import (
    assert_columns_preserved,
    sorted_tuples,
    order,
    random_text,
    table,
)


def extract_sentences(text):
    return re.findall(SENTENCE_PATTERN, text or "", re.ASCII)


def brute_force(rows):
    """Remove every three-sentence window that duplicates an earlier one."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: order(row[0])):
        sentences, removed_indices = extract_sentences(text), set()
        for start in range(len(sentences) - 2):
            window = tuple(
                sentence.encode().strip() for sentence in sentences[start : start + 3]
            )
            removed_indices.update(range(start, start + 3) if window in seen else ())
            seen.add(window)
        deduped_text = "".join(
            sentence
            for index, sentence in enumerate(sentences)
            if index not in removed_indices
        )
        results[doc_id, text] = (doc_id, text and deduped_text, len(removed_indices))
    return sorted_tuples(results[row] for row in rows)


def brute_force_with_long_passages(rows):
    """Like ``brute_force``, but also match one or two sentences that reach 200 bytes, adding adjacent context if needed."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        stripped, removed_indices = [
            sentence.encode().strip() for sentence in extract_sentences(text)
        ], set()
        for start, length in product(range(len(stripped)), (1, 2, 3)):
            window, before, after = (
                tuple(stripped[start : start + length]),
                stripped[:start][-1:],
                stripped[start + length :][:1],
            )
            bytes_needed = 200 - sum(map(len, window)) if length < 3 else 0
            spans = (
                {(window,)}
                if bytes_needed <= 0
                else {
                    (context[-bytes_needed:], window)
                    for context in before
                    if len(context) >= bytes_needed
                }
            )
            spans |= {
                (window, context[:bytes_needed])
                for context in after
                if 0 < bytes_needed <= len(context)
            }
            if len(window) == length:
                removed_indices.update(
                    range(start, start + length) if spans & seen else ()
                )
                seen |= spans
        deduped_text = "".join(
            sentence
            for index, sentence in enumerate(extract_sentences(text))
            if index not in removed_indices
        )
        results.append((doc_id, text and deduped_text, len(removed_indices)))
    return sorted_tuples(results)


def make_passage(seed, n_sentences, words=6):
    return "".join(
        f"{random_text(seed * 100_000 + index, words)}. "
        for index in range(n_sentences)
    )


def outcome(result_df):
    return sorted_tuples(
        result_df.select("doc_id", "text", "sentences_removed").collect()
    )


def test_sentence_splitting_is_lossless(spark):
    expected = [
        " Pi is 3.14, e.g.so. ",
        'He said "Stop!" ',
        "Really?!\n\n",
        "a line\n",
        "葉です。",
        "…and on",
    ]
    actual = (
        spark.range(1)
        .select(regexp_extract_all(lit("".join(expected)), lit(SENTENCE_PATTERN), 0))
        .first()[0]
    )
    assert actual == expected


def test_removes_only_later_duplicates_of_a_passage(spark, many_partitions):
    shared = make_passage(1, 5)
    pair = make_passage(2, 2)
    long_sentence = make_passage(3, 1, words=60)
    rows = [
        (2, make_passage(4, 2) + shared.replace(". ", ".\n") + make_passage(5, 1)),
        (1, shared + make_passage(6, 2) + pair + long_sentence + "Yes. No. Maybe. "),
        (3, make_passage(7, 1) + pair + make_passage(8, 1) + "Yes. No. Maybe. "),
        (4, make_passage(9, 1) + long_sentence + make_passage(10, 1)),
        (5, make_passage(11, 3) + make_passage(12, 1) + make_passage(11, 3)),
    ]
    assert outcome(remove_repeated_spans(table(spark, rows))) == brute_force(rows)
    result_df = remove_repeated_spans(table(spark, rows), long_passage_bytes=200)
    assert sorted_tuples(
        result_df.select(
            "doc_id", "text", "in_repeated_runs", "in_long_passages"
        ).collect()
    ) == [
        (1, rows[1][1], 0, 0),
        (2, make_passage(4, 2) + make_passage(5, 1), 5, 0),
        (3, make_passage(7, 1) + pair + make_passage(8, 1), 3, 0),
        (4, make_passage(9, 1) + make_passage(10, 1), 0, 1),
        (5, make_passage(11, 3) + make_passage(12, 1), 3, 0),
    ]


def test_removes_duplicate_passages_of_very_short_sentences(spark):
    short_sentences = make_passage(1, 60, words=1)
    rows = [
        (1, short_sentences),
        (2, make_passage(2, 1) + short_sentences + make_passage(3, 1)),
    ]
    rows += [(doc_id, "Buy now. Click here. Sign up. Log in.") for doc_id in (3, 4)]
    expected = [
        (1, short_sentences, 0),
        (2, make_passage(2, 1) + make_passage(3, 1), 60),
        (*rows[2], 0),
        (4, "", 4),
    ]
    assert outcome(remove_repeated_spans(table(spark, rows))) == expected


def test_removes_only_complete_sentences_when_duplicate_starts_or_ends_mid_sentence(
    spark,
):
    prefix = f"{random_text(1, 40)}. "
    middle = make_passage(2, 1)
    suffix = random_text(3, 40)
    rows = [
        (1, f"One {prefix}{middle}{suffix} ends."),
        (2, f"Two {prefix}{middle}Other."),
        (3, f"Own. {middle}{suffix} stops."),
    ]
    rows.append((4, f"{random_text(4, 40)}. {middle}{random_text(5, 40)}."))
    assert outcome(
        remove_repeated_spans(table(spark, rows), long_passage_bytes=200)
    ) == [
        (1, rows[0][1], 0),
        (2, f"Two {prefix}Other.", 1),
        (3, f"Own. {suffix} stops.", 1),
        (4, rows[3][1], 0),
    ]


def test_edge_case_rows(spark):
    long_text = make_passage(1, 20_000)
    text = make_passage(2, 4)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, long_text),
        (5, "New. " + long_text),
        (6, text),
        (6, text),
        (None, text),
    ]
    rows += [
        (None, make_passage(3, 4)),
        (7, "a.b" * 100_000),
        (8, "." * 100_000),
        (9, make_passage(4, 1) * 9),
    ]
    result_df = remove_repeated_spans(table(spark, rows))
    assert outcome(result_df) == brute_force(rows)
    assert_columns_preserved(result_df)


def test_empty_table(spark):
    assert remove_repeated_spans(table(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    rows = [(row["doc_id"], row["text"]) for row in corpus]
    result_df = queries.sentence_span_dedup(spark, corpus_dir)
    expected_counts = [
        (doc_id, n_removed) for doc_id, _, n_removed in brute_force(rows)
    ]
    assert sorted_tuples(
        result_df.select("doc_id", "in_repeated_runs").collect()
    ) == sorted_tuples(expected_counts)
    assert outcome(result_df) == brute_force_with_long_passages(rows)

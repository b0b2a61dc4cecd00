import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leafline.llm import queries
from leafline.llm.substrings import remove_repeated_substrings
from leafline.llm.suffix_array import build_suffix_arrays
from tests.llm.corpora import (
    assert_columns_preserved,
    replace_random_words,
    sorted_tuples,
    order,
    random_text,
    table,
)

TEXTS = st.lists(st.sampled_from([b"\0", b"a", b"ab", b"\xff"]), max_size=40).map(
    b"".join
)


def brute_force(rows, width):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    contents = [(text or "").encode() for _, text in rows]
    first_seen = {}
    for (doc_id, _), content in sorted(
        zip(rows, contents), key=lambda pair: order(pair[0][0])
    ):
        for offset in range(len(content) - width + 1):
            first_seen.setdefault(content[offset : offset + width], order(doc_id))
    for (doc_id, _), content in zip(rows, contents):
        removed_mask, sort_key = bytearray(len(content)), order(doc_id)
        for offset in range(len(content) - width + 1):
            if first_seen[content[offset : offset + width]] < sort_key:
                removed_mask[offset : offset + width] = b"\1" * width
        kept_bytes = b"".join(
            content[slice(*match.span())] for match in re.finditer(b"\0+", removed_mask)
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"\1+", removed_mask)
        ], kept_bytes


def assert_matches_brute_force(spark, rows, width, **options):
    result_df = remove_repeated_substrings(
        table(spark, rows), min_bytes=width, **options
    )
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result_df.collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(brute_force(rows, width))
    return result_df


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_suffix_arrays_match_naive_sort(texts):
    expected, base = [], 0
    for text in texts:
        expected += [
            base + offset
            for _, offset in sorted(
                (text[offset:], offset) for offset in range(len(text))
            )
        ]
        base += len(text)
    assert (
        build_suffix_arrays(
            np.frombuffer(b"".join(texts), np.uint8), np.array(list(map(len, texts)))
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(("width", "shard_bytes"), [(1, 100), (12, 1 << 17), (13, 40)])
def test_two_letter_alphabet_matches_brute_force(spark, width, shard_bytes):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(spark, rows, width, shard_bytes=shard_bytes)


def test_deduplicates_common_passage_across_shards(spark, many_partitions):
    passage = random_text(0, 60)
    rows = [
        (
            900 - seed,
            f"{random_text(seed, seed % 9)} {replace_random_words(passage, seed, seed % 3)} {random_text(seed + 999, 5)}",
        )
        for seed in range(1, 200)
    ]
    assert_matches_brute_force(spark, rows, 50, shard_bytes=2000)


def test_edge_case_rows(spark):
    long_text = random_text(1, 40_000)
    line = random_text(2, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, replace_random_words(long_text, 1, 30)),
        (5, line[:49]),
        (6, line[:50]),
        (7, line[:51]),
    ]
    rows += [
        (8, random_text(3, 30) * 2),
        (8, random_text(3, 30) * 2),
        (8, random_text(3, 20)),
        (None, random_text(3, 25)),
        (None, random_text(4, 30)),
    ]
    rows += [
        (9, "z" * 70_000),
        (10, "z" * 300),
        (11, random_text(5, 30) + "é"),
        (12, random_text(5, 30) + "è!"),
    ]
    result_df = assert_matches_brute_force(spark, rows, 50)
    texts = dict(
        result_df.filter("doc_id IN (1, 2, 10, 12)").select("doc_id", "text").collect()
    )
    assert texts == {1: None, 2: "", 10: "", 12: "�!"}
    assert_columns_preserved(result_df)


def test_empty_table(spark):
    assert remove_repeated_substrings(table(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = []
    for doc_id, removed_spans, kept_bytes in brute_force(
        [(row["doc_id"], row["text"]) for row in corpus], 50
    ):
        n_removed = sum(stop - start for start, stop in removed_spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(removed_spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted_tuples(
        queries.suffix_array_dedup(spark, corpus_dir).collect()
    ) == sorted_tuples(expected)

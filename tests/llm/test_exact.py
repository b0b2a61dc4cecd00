import hashlib
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, length

from leafline.llm import queries
from leafline.llm.exact import (
    find_exact_duplicates,
    build_history_index,
    normalise_whitespace,
    sha256,
)
from leafline.llm.perfect_hash import PerfectHash
from tests.llm.corpora import sorted_tuples, order, random_text, table


def collect_dedup_decisions(df):
    return sorted_tuples(
        df.select("doc_id", "keep_id", "group_size", "kept", "in_history").collect()
    )


@pytest.mark.parametrize("count", [0, 1, 2, 20_000])
def test_hash_is_perfect_and_minimal(count):
    keys = (
        np.random.default_rng(count)
        .integers(2**63, size=(count + 100, 4))
        .astype(np.uint64)
    )
    perfect_hash = PerfectHash.over(keys[:count])
    assert sorted(perfect_hash.slots(keys[:count])) == list(range(count))
    assert perfect_hash.slots(keys[count:]).max() < count
    assert 8 * len(perfect_hash.bits) < 3.2 * count + 100


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.over(np.zeros((2, 4), np.uint64))


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    texts = ["a b", "a  b", "a\tb", " \v\f a\r\n", "a \nb", "a b", "\n", ""]
    result = spark.createDataFrame([(text,) for text in texts], "text string").select(
        normalise_whitespace(col("text"))
    )
    assert [row[0] for row in result.collect()] == [
        re.sub("[ \t-\r]+", " ", text) for text in texts
    ]


def test_persisted_index_deduplicates_new_batch(spark, tmp_path):
    history = table(
        spark, [(50, "old text"), (51, "old  text"), (52, "other"), (53, "withdrawn")]
    )
    build_history_index(history).write.parquet(str(tmp_path / "index"))
    batch = table(
        spark,
        [
            (1, "old\ntext"),
            (2, "new"),
            (3, "new"),
            (4, "alone"),
            (5, "withdrawn"),
            (52, "other"),
        ],
    )
    result = find_exact_duplicates(
        batch,
        history.filter("doc_id != 53"),
        spark.read.parquet(str(tmp_path / "index")),
    )
    assert collect_dedup_decisions(result) == sorted_tuples(
        [
            (1, 50, 1, False, True),
            (2, 2, 2, True, False),
            (3, 2, 2, False, False),
            (4, 4, 1, True, False),
            (5, 5, 1, True, False),
            (52, 52, 1, True, True),
        ]
    )


def test_digest_collisions_do_not_drop_distinct_texts(spark):
    history = table(spark, [(1, "aa")])
    batch = table(spark, [(2, "aa"), (3, "bb"), (4, "bb"), (5, "ccc"), (6, "ddd")])
    result = find_exact_duplicates(
        batch, history, digest=lambda text: sha256(length(text).cast("string"))
    )
    assert dict(result.select("doc_id", "keep_id").collect()) == {
        2: 1,
        3: 3,
        4: 3,
        5: 5,
        6: 6,
    }


def test_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, long_text),
        (5, long_text),
        (6, long_text + "!"),
        (7, "x"),
        (7, "x"),
        (7, "y"),
        (None, "y"),
        (None, "z"),
    ]
    result = find_exact_duplicates(table(spark, rows), table(spark, rows[:4]))
    existing = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
    ]
    new = [
        (6, 6, 1, True),
        (7, 7, 2, True),
        (7, 7, 2, False),
        (7, 7, 2, True),
        (None, 7, 2, False),
        (None, None, 1, True),
    ]
    assert collect_dedup_decisions(result) == sorted_tuples(
        [*((*row, True) for row in existing), *((*row, False) for row in new)]
    )


def test_dedup_with_history_matches_brute_force(spark):
    rng = random.Random(0)
    ids = [*range(300), 2**63 - 1, None]
    rows = [
        (doc_id, "".join(rng.choices(["a", "A", "é", " ", "\t", "\r\n"], k=4)))
        for doc_id in ids[:-2]
    ]
    rows += [(doc_id, "the last two") for doc_id in ids[-2:]]
    normalised = [(doc_id, re.sub("[ \t-\r]+", " ", text)) for doc_id, text in rows]
    expected = []
    for doc_id, text in normalised:
        keep_id, *duplicate_ids = sorted(
            (other_id for other_id, other_text in normalised if other_text == text),
            key=order,
        )
        expected.append(
            (
                doc_id,
                keep_id,
                1 + len(duplicate_ids),
                doc_id == keep_id,
                hashlib.sha256(text.encode()).digest(),
            )
        )
    result = find_exact_duplicates(table(spark, rows), table(spark, rows[:90])).drop(
        "in_history"
    )
    assert sorted_tuples(
        (*row[:-1], bytes(row.digest)) for row in result.collect()
    ) == sorted_tuples(expected)


def test_empty_tables(spark):
    empty_df = table(spark, [])
    docs = table(spark, [(1, "a"), (2, "a")])
    assert find_exact_duplicates(empty_df, docs).isEmpty()
    assert collect_dedup_decisions(find_exact_duplicates(docs, empty_df)) == [
        (1, 1, 2, True, False),
        (2, 1, 2, False, False),
    ]


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert sorted_tuples(
        queries.exact_copies(spark, corpus_dir).collect()
    ) == sorted_tuples(expected)

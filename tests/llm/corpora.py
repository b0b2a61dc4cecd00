"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import col, lit

# Column names that collide with the operators' internal columns or require escaping.
CONFLICTING_COLUMNS = [
    "doc_key",
    "doc_order",
    "start",
    "count",
    "digest",
    "cuts",
    "owner",
    "carried_0",
    "argument",
    "a.b",
    "x`y",
]


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with up to three partitions, adding each conflicting column with its name as its value."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result):
    columns = [col("`" + name.replace("`", "``") + "`") for name in CONFLICTING_COLUMNS]
    assert [list(row) for row in result.select(columns).distinct().collect()] == [
        CONFLICTING_COLUMNS
    ]


def words(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def random_text(seed, num_words, vocab_size=5000):
    return " ".join(words(seed, num_words, vocab_size))


def replace_random_words(text, seed, num_edits):
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def order(doc_id):
    """Return a sort key that orders null IDs last."""
    return float("inf") if doc_id is None else doc_id


def sorted_tuples(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out

"""Test the n-gram model against a Counter-based reference implementation."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from leafline.llm import queries
from leafline.llm.count_codes import LogFrequencyFilter
from leafline.llm.ngram_model import (
    Smoothing,
    fit_and_score,
    fit_ngram_model,
    score_texts,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpora import order, random_text, table

# Oversized so that lookups in these tests produce no false positives.
HIGH_PRECISION_FILTER = LogFrequencyFilter(bits_per_entry=2048)


def tokens_of(text):
    return [
        "<start>",
        *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
        "<end>",
    ]


def brute_force(training, rows, max_order=3, smoothing=Smoothing()):
    """Yield (id, token count, known token count, base score, score) per row, with counts quantised to powers of two."""
    counts = Counter()
    for tokens in map(tokens_of, training):
        counts.update(
            tuple(tokens[i : i + n])
            for n in range(1, max_order + 1)
            for i in range(len(tokens) - n + 1)
        )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != ("<start>",)
    ]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def estimate_count(ngram):
        if len(ngram) == 1 or not counts[ngram]:
            return counts[ngram]
        lower_bound = 2 ** (counts[ngram].bit_length() - 1)
        return min(
            (3 * lower_bound - 1) / 2,
            estimate_count(ngram[:-1]),
            estimate_count(ngram[1:]),
        )

    def estimate_probability(ngram, length):
        if length == 1:
            return (counts[ngram[-1:]] + 0.5) / smoothed_total
        context_count = estimate_count(ngram[-length:-1])
        weight = (
            smoothing.most_weight
            * context_count
            / (context_count + smoothing.half_count)
        )
        return weight * estimate_count(ngram[-length:]) / (context_count or 1) + (
            1 - weight
        ) * estimate_probability(ngram, length - 1)

    for doc_id, text in rows:
        tokens = tokens_of(text)
        ngrams = [
            tuple(tokens[max(stop - max_order, 0) : stop])
            for stop in range(2, len(tokens) + 1)
        ]
        scores = (
            sum(math.log10(estimate_probability(ngram, length)) for ngram in ngrams)
            for length in (1, max_order)
        )
        yield doc_id, len(ngrams), sum(
            counts[ngram[-1:]] > 0 for ngram in ngrams
        ), *scores


def chain(seed, length, vocab_size=300):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng = random.Random(seed)
    word_id = seed % vocab_size
    words = []
    for _ in range(length):
        words.append(f"w{(word_id := (7 * word_id + rng.randrange(3)) % vocab_size)}")
    return " ".join(words)


def scored(spark, rows, model):
    score_rows = score_texts(table(spark, rows), model).drop("perplexity").collect()
    return sorted(map(tuple, score_rows), key=lambda row: order(row[0]))


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    codec = LogFrequencyFilter()
    rng = np.random.default_rng(0)
    keys = rng.permutation(200_000).astype(np.uint32)
    counts = rng.zipf(2.0, 100_000)
    levels = np.append(
        [int(count).bit_length() for count in counts], np.zeros(100_000, int)
    )
    head, cutoff, tail = codec.split(keys[:100_000], counts, head_bytes=20_000)
    head_levels = codec.in_heads(
        np.frombuffer(head, np.uint64),
        np.array([cutoff]),
        np.zeros(len(keys), int),
        keys,
    )
    estimated_levels = np.where(
        head_levels, head_levels, codec.in_tail(np.frombuffer(tail, np.uint64), keys)
    )
    assert len(head) == 20_000 and cutoff > 2 and len(tail) <= 2 * levels.sum()
    assert (estimated_levels >= levels).all() and (
        estimated_levels > levels
    ).mean() < 0.01
    assert (head_levels[levels < cutoff - 1] > 0).mean() < 0.0002


@pytest.mark.parametrize("base", [1.2, 2, 10])
def test_quantisation_error_ratio_is_bounded_by_base(base):
    codec = LogFrequencyFilter(base)
    counts = np.array([*range(1, 3000), 2**40, 2**62])
    ratios = codec.counts_of(codec.codes_of(counts).astype(codec.code_type)) / counts
    assert 1 / base < ratios.min() and ratios.max() < base


@pytest.mark.parametrize(
    ("broadcast_bytes", "longest"), [(64 << 20, 3), (2000, 3), (0, 4)]
)
def test_scores_are_independent_of_broadcast_size(spark, broadcast_bytes, longest):
    training = [
        *(chain(seed, 60) for seed in range(40)),
        "hot " * 1500,
        "Twice ÜBER",
        "Twice ÜBER",
        None,
    ]
    rows = [
        (1, None),
        (2, " \t"),
        (3, "TWICE über\vÜber"),
        (4, "hot hot"),
        (4, "hot hot"),
        (5, training[0]),
    ]
    rows += [
        (6, chain(99, 20_000)),
        (7, random_text(1, 300, 600)),
        (None, "w1 w7 unseen w49"),
    ]
    docs = table(spark, list(enumerate(training)))
    model = fit_ngram_model(
        docs,
        longest,
        quantised=HIGH_PRECISION_FILTER,
        broadcast_bytes=broadcast_bytes,
        shard_tokens=200,
    )
    assert {counts.is_all_broadcast for counts in model.counts} == {
        broadcast_bytes > 2000
    }
    assert scored(spark, rows, model) == [
        pytest.approx(row) for row in brute_force(training, rows, longest)
    ]


@pytest.mark.parametrize("n_training", [0, 30, 44])
def test_fit_and_score_excludes_held_out_texts_from_training(spark, n_training):
    rows = [
        (0, None),
        (1, "w1 w7"),
        (1, "w1 w7"),
        *((n, chain(n, 60)) for n in range(2, 42)),
        (None, "w1 unseen"),
    ]
    splits = table(spark, rows[:n_training]), table(spark, rows[n_training:])
    model, scores = fit_and_score(
        *splits, quantised=HIGH_PRECISION_FILTER, broadcast_bytes=2000, shard_tokens=200
    )
    actual = sorted(
        map(tuple, scores.drop("perplexity").collect()), key=lambda row: order(row[0])
    )
    expected = brute_force([text for _, text in rows[:n_training]], rows)
    assert model.n_texts == n_training and actual == [
        pytest.approx(row) for row in expected
    ]


def test_broadcast_size_stays_bounded_as_model_grows(spark):
    def measure_model_bytes(n_texts):
        docs = table(
            spark, [(doc_id, random_text(doc_id, 500)) for doc_id in range(n_texts)]
        )
        bigrams = fit_ngram_model(
            docs, 2, broadcast_bytes=4096, shard_tokens=1000
        ).counts[1]
        return (
            bigrams.heads.value.words.nbytes,
            bigrams.tails.selectExpr("sum(length(tail))").first()[0],
        )

    (small_broadcast_bytes, small_tail_bytes), (
        large_broadcast_bytes,
        large_tail_bytes,
    ) = measure_model_bytes(30), measure_model_bytes(120)
    assert (
        max(small_broadcast_bytes, large_broadcast_bytes) <= 4096
        and large_tail_bytes > 3.5 * small_tail_bytes
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    training = [chain(seed, 200) for seed in range(100)]
    held_out_text = chain(1000, 400)
    rows = [
        (1, held_out_text),
        (2, " ".join(random.Random(0).sample(held_out_text.split(), 400))),
    ]
    actual = scored(
        spark, rows, fit_ngram_model(table(spark, list(enumerate(training))))
    )
    (*_, base_score, ordered_score), (*_, shuffled_base_score, shuffled_score) = actual
    assert (
        ordered_score > base_score / 2
        and shuffled_score < base_score == pytest.approx(shuffled_base_score)
    )
    assert actual == [
        pytest.approx(row, rel=0.01) for row in brute_force(training, rows)
    ]


def test_empty_tables(spark):
    model = fit_ngram_model(table(spark, []))
    assert (
        scored(spark, [(1, "two words")], model) == [(1, 3, 0, 0.0, 0.0)]
        and scored(spark, [], model) == []
    )


def test_query_matches_sql_and_brute_force(spark, corpus_dir, corpus):
    result = queries.ngram_scores(spark, corpus_dir)
    rows = assert_matches_sql(
        result, corpus_dir, queries.WORD_SCORES_SQL, ["score", "perplexity"]
    )
    rows_by_id = {row["doc_id"]: row for row in rows}
    training = [
        row["text"] for row in corpus if not rows_by_id[row["doc_id"]]["held_out"]
    ]
    held_out = [
        (row["doc_id"], row["text"])
        for row in corpus
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    expected = {doc_id: score for doc_id, *_, score in brute_force(training, held_out)}
    error = sum(
        abs(rows_by_id[doc_id]["score"] - score) for doc_id, score in expected.items()
    )
    assert error < -0.002 * sum(expected.values())

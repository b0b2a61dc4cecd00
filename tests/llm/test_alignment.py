"""Test tokenizer alignment against a reference that runs both libraries on full texts and matches byte offsets."""

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leafline.llm import alignment, queries
from leafline.llm.alignment import PairIndex, TokenizerAlignment
from leafline.llm.token_pairs import TokenAligner
from tests.llm.corpora import (
    assert_columns_preserved,
    sorted_tuples,
    get_query_plan,
    random_text,
    table,
)

FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "\t",
    "\0",
    "'s",
    "the",
    "ing",
    "é",
    "葉",
    "🌿",
    "12",
    "!",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


def files():
    return [
        queries.get_tokenizer_path(name)
        for name in (queries.BYTE_TOKENIZER_FILE, queries.SENTENCEPIECE_MODEL_FILE)
    ]


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(files()[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=files()[1])


@cache
def aligner():
    return TokenAligner(Path(files()[0]).read_text(), Path(files()[1]).read_bytes())


def token_counts_by_offset(tokens):
    return {
        end: count for count, end in enumerate(accumulate(map(len, tokens), initial=0))
    }


def get_alignment_groups(text):
    """Return the A and B token IDs of each alignment group. Byte-level tokens have one character per byte."""
    a_tokenizer, b_tokenizer = libraries()
    b_ids = b_tokenizer.encode(text or "")
    pieces = [
        (b_tokenizer.id_to_piece(token_id), b_tokenizer.is_byte(token_id))
        for token_id in b_ids
    ]
    b_bytes = [
        bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        for piece, is_byte in pieces
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return []
    encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    a_ids = encoded.ids
    a_ends = token_counts_by_offset(encoded.tokens)
    b_ends = token_counts_by_offset(b_bytes)
    spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    return [
        (a_ids[a_ends[start] : a_ends[stop]], b_ids[b_ends[start] : b_ends[stop]])
        for start, stop in spans
    ]


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    ).encode()


def get_alignment_links(groups):
    return [(a_ids[-1], b_ids[-1]) for a_ids, b_ids in groups]


def count_links(texts):
    counts = Counter(
        link
        for text in texts
        for link in get_alignment_links(get_alignment_groups(text))
    )
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return counts, {
        link for link, count in counts.items() if count == max_counts[link[1]]
    }


def brute_force(rows):
    counts, best_links = count_links(text for _, text in rows)
    for doc_id, text in rows:
        groups = get_alignment_groups(text)
        links, token_counts = get_alignment_links(groups), (
            sum(len(group[side]) for group in groups) for side in (0, 1)
        )
        digest = hashlib.sha256(written(groups)).hexdigest() if groups else ""
        n_best = sum(link in best_links for link in links)
        count_sum = sum(map(counts.get, links))
        yield doc_id, *token_counts, len(groups), len(links), n_best, count_sum, digest


@pytest.fixture(scope="module")
def tokenizers(spark):
    return TokenizerAlignment(spark, *files())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "▁"]), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_groups_end_at_shared_token_boundaries(texts):
    actual = aligner().written_out(aligner().align(pa.array(texts)))
    assert [text.tobytes() for text in actual] == [
        written(get_alignment_groups(text)) for text in texts
    ]


def test_pair_index_returns_sentinel_for_missing_pairs():
    pairs = np.random.default_rng(0).permutation(20_000) << 20
    index = PairIndex.over(pairs[:5000])
    assert sorted(index.slots(pairs[:5000])) == list(range(5000)) and set(
        index.slots(pairs[5000:])
    ) == {5000}


def test_multilevel_tree_aggregation_handles_edge_case_rows(
    spark, tokenizers, monkeypatch
):
    monkeypatch.setattr(alignment, "_FAN_IN", 2)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "twice"),
        (4, "twice"),
        (None, "".join(FRAGMENTS)),
        (6, "no▁space"),
    ]
    rows += [
        (7, random_text(1, 100_000)),
        *((doc_id, random_text(doc_id, 30)) for doc_id in range(10, 40)),
    ]
    docs = table(spark, rows).repartition(7)
    result = tokenizers.summarize(docs, tokenizers.count_links(docs))
    assert sorted_tuples(
        result.select("doc_id", *result.columns[-7:]).collect()
    ) == sorted_tuples(brute_force(rows))
    assert_columns_preserved(result)


def test_link_counts_apply_to_another_corpus(spark, tokenizers, capsys):
    training_texts = ["Brown spots on the leaves", "the leaves curl, the stems wilt"]
    text = "the leaves show mildew 🌿"
    counts, (expected_counts, best_links) = tokenizers.count_links(
        table(spark, list(enumerate(training_texts)))
    ), count_links(training_texts)
    expected_rows = sorted_tuples(
        (*link, count, link in best_links) for link, count in expected_counts.items()
    )
    assert sorted_tuples(counts.as_table(spark).collect()) == expected_rows

    aligned = tokenizers.align(table(spark, [(1, text)]), counts)
    groups = get_alignment_groups(text)
    row = aligned.first()
    for side, (ids, ends) in enumerate(
        [(row.a_ids, row.a_group_ends), (row.b_ids, row.b_group_ends)]
    ):
        assert [ids[start:stop] for start, stop in pairwise([0, *ends])] == [
            group[side] for group in groups
        ]
    assert (
        row.link_counts
        == [expected_counts[link] for link in get_alignment_links(groups)]
        and 0 in row.link_counts
    )
    assert row.link_is_best == [
        link in best_links for link in get_alignment_links(groups)
    ]
    assert "Exchange" not in get_query_plan(aligned, capsys)


def test_handles_empty_input(spark, tokenizers):
    counts = tokenizers.count_links(table(spark, []).limit(0))
    assert (
        counts.as_table(spark).isEmpty()
        and tokenizers.summarize(table(spark, []), counts).isEmpty()
    )
    assert (
        tokenizers.summarize(table(spark, [(1, "leaf")]), counts).first().count_sum == 0
    )


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = brute_force([(row["doc_id"], row["text"]) for row in corpus])
    assert sorted_tuples(
        queries.tokenizer_alignment(spark, corpus_dir).collect()
    ) == sorted_tuples(expected)

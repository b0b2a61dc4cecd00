from itertools import accumulate, compress, pairwise

import pytest
import xxhash
from pyspark.sql.functions import lit, transform

from leafline.llm import line_chunks, queries
from leafline.llm.line_chunks import remove_repeated_chunks
from tests.llm.corpora import (
    assert_columns_preserved,
    sorted_tuples,
    order,
    random_text,
    table,
)


def get_chunk_bounds(lines, min_lines):
    hashes = [xxhash.xxh64_intdigest(line, seed=42) for line in lines]
    rolling_hashes = [
        (curr ^ (prev << 1 | prev >> 63)) % 2**64 ^ 2**63
        for prev, curr in pairwise([0, *hashes])
    ]
    boundaries = [
        i
        for i in range(min_lines, len(lines) - min_lines + 1)
        if all(
            rolling_hashes[i - 1] < rolling_hashes[j]
            for j in range(i - min_lines, i + min_lines - 1)
            if j != i - 1
        )
    ]
    return list(pairwise([0, *boundaries, len(lines)]))


def brute_force(rows, min_lines=2):
    """Deduplicate without chunking: drop the lines of each repeated window, except those in its first occurrence."""
    first_seen, results = {}, {}
    for doc_id, text in sorted(set(rows), key=lambda row: order(row[0])):
        all_lines = (text or "").split("\n")
        is_nonblank = [bool(line.encode().strip()) for line in all_lines]
        nonblank_lines, removed = list(compress(all_lines, is_nonblank)), set()
        for start in range(len(nonblank_lines) - min_lines + 1):
            positions = {(len(results), i) for i in range(start, start + min_lines)}
            removed |= {
                i
                for _, i in positions
                - first_seen.setdefault(
                    tuple(nonblank_lines[start : start + min_lines]), positions
                )
            }
        retained_lines = [
            line
            for line, n in zip(all_lines, accumulate(is_nonblank), strict=True)
            if max(n - 1, 0) not in removed
        ]
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            (text or "").count("\n") + 1 - len(retained_lines),
        )
    return sorted_tuples(results[row] for row in rows)


def lines(seed, count):
    return "\n".join(random_text(seed * 100_000 + i, 4) for i in range(count))


def outcome(result):
    return sorted_tuples(result.select("doc_id", "text", "lines_removed").collect())


def test_removes_duplicate_block_at_any_offset(spark, many_partitions):
    block = lines(0, 40)
    rows = [
        (offset, f"{lines(offset, offset)}\n{block}\n{lines(50 + offset, 2)}")
        for offset in range(1, 12)
    ]
    actual = outcome(remove_repeated_chunks(table(spark, rows)))
    assert actual == brute_force(rows)
    assert all(removed == (0 if doc_id == 1 else 40) for doc_id, _, removed in actual)
    assert outcome(
        remove_repeated_chunks(table(spark, rows), min_lines=3)
    ) == brute_force(rows, 3)


def test_chunks_match_first_and_windows_remove_only_edge_lines(spark):
    rows = [
        (offset, f"{lines(offset, offset)}\n{lines(0, 60)}\n{lines(50 + offset, 2)}")
        for offset in range(1, 12)
    ]
    seen, expected = set(), []
    for doc_id, text in rows:
        chunks = [
            tuple(text.split("\n")[start:stop])
            for start, stop in get_chunk_bounds(text.split("\n"), 2)
        ]
        in_chunks = sum(len(chunk) for chunk in chunks if chunk in seen)
        expected.append((doc_id, in_chunks, 60 * (doc_id > 1) - in_chunks))
        seen.update(chunks)
    result = remove_repeated_chunks(table(spark, rows)).select(
        "doc_id", "in_chunks", "at_edges"
    )
    assert sorted(map(tuple, result.collect())) == expected and all(
        row[1] >= 48 for row in expected[1:]
    )


@pytest.mark.parametrize("least", [2, 3])
def test_removes_short_duplicate_blocks_regardless_of_context(spark, least):
    rows, expected = [], []
    for size in range(2, 7):
        for copy_index in range(12):
            doc_id = size * 100 + copy_index
            prefix = lines(doc_id, 1 + copy_index % 5)
            suffix = lines(1000 + doc_id, 1 + copy_index % 3)
            rows.append((doc_id, f"{prefix}\n{lines(size, size)}\n{suffix}"))
            expected.append(
                (doc_id, f"{prefix}\n{suffix}", size)
                if copy_index and size >= least
                else (*rows[-1], 0)
            )
    assert outcome(
        remove_repeated_chunks(table(spark, rows), min_lines=least)
    ) == sorted_tuples(expected)


def test_keeps_first_occurrence_of_self_overlapping_block(spark):
    rows = [(1, "a\na\na\na\na"), (2, "b\nc\nb\nc\nb"), (3, "a\na\na")]
    assert outcome(remove_repeated_chunks(table(spark, rows))) == [
        (1, "a\na", 3),
        (2, "b\nc", 3),
        (3, "", 3),
    ]


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    original_blocks = line_chunks._blocks

    def make_colliding_blocks(*args):
        return transform(
            original_blocks(*args), lambda block: block.withField("block_hash", lit(0))
        )

    monkeypatch.setattr(line_chunks, "_blocks", make_colliding_blocks)
    rows = [(1, "a\nb\nc"), (2, "d\nb\nc\ne")]
    assert outcome(remove_repeated_chunks(table(spark, rows))) == [
        (1, "a\nb\nc", 0),
        (2, "d\ne", 2),
    ]


def test_duplicate_document_with_blank_lines_is_emptied(spark):
    separators = ["\n\n", "\n\n\n", "\n \t\n", "\r\n\r\n"]
    texts = [
        lines(size, size).replace("\n", separators[size % 4]) for size in range(2, 30)
    ]
    texts = ["\n" * (n % 3) + text + "\n" * (n % 5) for n, text in enumerate(texts)]
    rows = [*enumerate(texts), *enumerate(texts, 100)]
    expected = [
        (n, text, 0) if n < 100 else (n, "", text.count("\n") + 1) for n, text in rows
    ]
    assert outcome(remove_repeated_chunks(table(spark, rows))) == sorted_tuples(
        expected
    )


def test_blank_lines_are_removed_with_preceding_line(spark):
    rows = [
        (1, "a\n\nb"),
        (2, "\nc\n\na\n\nb\n\n\nd\n"),
        (3, "a\nb\ne"),
        (4, "a\n\n"),
        (5, "a\n\n"),
    ]
    expected = [
        (1, "a\n\nb", 0),
        (2, "\nc\n\nd\n", 5),
        (3, "e", 2),
        (4, "a\n\n", 0),
        (5, "a\n\n", 0),
    ]
    assert (
        outcome(remove_repeated_chunks(table(spark, rows)))
        == expected
        == brute_force(rows)
    )


def test_edge_case_rows(spark):
    long_text = lines(1, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, "\n\n"),
        (5, "one line"),
        (6, "one line"),
        (7, "a\nb"),
        (7, "a\nb"),
    ]
    rows += [
        (8, "a\nb"),
        (9, "a\nB"),
        (10, "a\r\nb"),
        (None, "a\nb"),
        (None, "c\nd"),
        (11, long_text),
        (12, "new\n" + long_text),
    ]
    rows += [(13, lines(2, 30) + "\n" + lines(2, 30)), (14, "same\n" * 50)]
    result = remove_repeated_chunks(table(spark, rows))
    assert outcome(result) == brute_force(rows)
    assert {
        (7, "a\nb", 0),
        (8, "", 2),
        (None, "", 2),
        (6, "one line", 0),
        (1, None, 0),
    } <= set(outcome(result))
    assert_columns_preserved(result)


def test_empty_table(spark):
    assert remove_repeated_chunks(table(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = brute_force([(row["doc_id"], row["text"]) for row in corpus])
    assert outcome(queries.line_chunk_dedup(spark, corpus_dir)) == expected

import io
import json
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leafline.llm import queries
from leafline.llm.batches import to_list_array
from leafline.llm.byte_level import ByteLevelWordCache
from leafline.llm.seekable import (
    DOCUMENT_DTYPE,
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from leafline.llm.token_files import read_token_files, word_cache, write_token_files
from leafline.llm.word_cache import WordCache, get_safe_separators
from tests.llm.corpora import random_text, table

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "the",
    "é",
    "葉",
    "🌿",
    "12",
    "!",
    "<|endoftext|>",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
]
LENGTHS = [3, 250, 1, 46, 700]


@cache
def tokenizer(name=queries.BYTE_TOKENIZER_FILE):
    return Tokenizer.from_file(queries.get_tokenizer_path(name))


def ids_of(text, name=queries.BYTE_TOKENIZER_FILE):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def make_small_token_file():
    """Build a token file with documents 0 to 4 and token IDs 0 to 999, in frames of 100 tokens."""
    sink = io.BytesIO()
    documents = np.array(
        [(doc_id, False, length) for doc_id, length in enumerate(LENGTHS)],
        DOCUMENT_DTYPE,
    )
    writer = TokenFileWriter(sink, id_bytes=2, frame_tokens=100, level=1)
    writer.add(documents[:2], np.arange(253))
    writer.add(documents[2:], np.arange(253, 1000))
    writer.finish()
    return bytearray(sink.getvalue())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_word_cache_matches_tokenizer(texts):
    encoder = WordCache(
        tokenizer(), get_safe_separators(["<|endoftext|>"]), capacity=200
    )
    for batch in (texts, texts[::-1]):
        assert to_list_array(*encoder.encode(pa.array(batch))).to_pylist() == list(
            map(ids_of, batch)
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *".,ÿþßΩя"]), max_size=60).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_byte_level_cache_matches_tokenizer(texts):
    encoder = ByteLevelWordCache(
        tokenizer(), get_safe_separators(["<|endoftext|>"]), capacity=200
    )
    for batch in (texts, texts[::-1]):
        assert to_list_array(*encoder.encode(pa.array(batch))).to_pylist() == list(
            map(ids_of, batch)
        )


def test_byte_level_cache_matches_tokenizer_on_european_scripts():
    texts = [
        f"{char} a{char}b\n{char}{char}. {char}," for char in map(chr, range(0x600))
    ]
    encoder = word_cache(tokenizer().to_str())
    assert isinstance(encoder, ByteLevelWordCache)
    assert to_list_array(*encoder.encode(pa.array(texts))).to_pylist() == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize(
    "change", ["added word", "merge of a parting byte", "whole words first"]
)
def test_incompatible_tokenizer_falls_back_to_per_word_encoding(change):
    config = json.loads(tokenizer().to_str())
    model = config["model"]
    if change == "merge of a parting byte":
        model["vocab"]["fÿ"], model["merges"] = len(model["vocab"]), [
            ["f", "ÿ"],
            *model["merges"],
        ]
    elif change == "whole words first":
        model["vocab"]["Ġmildewed"], model["ignore_merges"] = len(model["vocab"]), True
    modified_tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "a mildewed leaf"
    modified_tokenizer.add_tokens(["dew"] if change == "added word" else [])
    ids, _ = word_cache(modified_tokenizer.to_str()).encode(pa.array([text]))
    assert (
        not ByteLevelWordCache.suits(modified_tokenizer)
        and ids.tolist()
        == modified_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_standard_zstd_reader_returns_only_token_ids():
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(make_small_token_file(), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(content, "<u2").tolist() == list(range(1000))


def test_reads_and_validates_only_frames_of_requested_document():
    content = make_small_token_file()
    # Flip a bit to corrupt the first frame.
    content[40] ^= 1
    reader = TokenFileReader(io.BytesIO(content))
    assert reader.tokens(3).tolist() == list(range(254, 300))
    assert reader.tokens(4).tolist() == list(range(300, 1000))
    with pytest.raises(CorruptTokenFileError, match="Frame 0"):
        reader.tokens(1)


@pytest.mark.parametrize("kept", [0, 5, -1])
def test_rejects_truncated_file(kept):
    with pytest.raises(CorruptTokenFileError):
        TokenFileReader(io.BytesIO(make_small_token_file()[:kept]))


@pytest.mark.parametrize(
    ("name", "end_id"),
    [(queries.BYTE_TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)],
)
def test_edge_case_rows_round_trip(spark, tmp_path, name, end_id):
    rows = [
        (-1, None),
        (0, ""),
        (3, "twice"),
        (3, "twice"),
        (7, random_text(1, 100_000)),
        (8, "葉 🌿"),
        (None, "no id"),
    ]
    output_dir = str(tmp_path)
    tokenizer_path = queries.get_tokenizer_path(name)
    write_token_files(
        table(spark, rows[::-1]),
        output_dir,
        tokenizer_path,
        end_id=end_id,
        frame_tokens=64,
        file_tokens=10,
    )
    token_lists = [[*ids_of(text, name), end_id] for _, text in rows]
    offsets = accumulate(map(len, token_lists), initial=0)
    expected = [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, offsets, token_lists)
    ]
    assert (
        list(map(tuple, read_token_files(spark, output_dir).orderBy("start").collect()))
        == expected
    )
    assert list(
        map(
            tuple,
            read_token_files(spark, output_dir, [8, 0, 99]).orderBy("start").collect(),
        )
    ) == [expected[1], expected[5]]
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, rows), output_dir, tokenizer_path, end_id=end_id)


def test_empty_table_ignores_orphaned_task_files(spark, tmp_path):
    (tmp_path / "part-00000000-000000-lost.tokens.zst").write_bytes(
        make_small_token_file()
    )
    write_token_files(
        table(spark, []),
        str(tmp_path),
        queries.get_tokenizer_path(queries.BYTE_TOKENIZER_FILE),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_matches_the_tokenizers_library(spark, corpus_dir, corpus):
    token_arrays = [np.array([*ids_of(row["text"]), 2], "<u4") for row in corpus]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(corpus, offsets, token_arrays)
    ]
    assert (
        sorted(map(tuple, queries.token_file_round_trip(spark, corpus_dir).collect()))
        == expected
    )

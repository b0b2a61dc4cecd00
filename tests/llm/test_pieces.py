import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from leafline.llm import queries
from leafline.llm.piece_model import SPACE_MARKER, USER_DEFINED, SentencePieceModel
from leafline.llm.pieces import SentencePieceCodec, decode_pieces, encode_pieces
from tests.llm.corpora import assert_columns_preserved, random_text, table

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "the",
    "ing",
    "Leaf",
    "é",
    "葉",
    "🌿",
    "▁",
    "<s>",
    "<0x41>",
    "12",
    "...",
    "ﬁ",
    " ",
    "\0",
    "\N{COMBINING ACUTE ACCENT}",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=6,
)


def model_path():
    return queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


def encode_message_field(field_number, payload):
    """Encode a length-delimited protobuf field. Appending it to a model overrides the settings it contains."""
    length_prefix, size = bytearray(), len(payload)
    while size > 127:
        length_prefix.append(size & 127 | 128)
        size >>= 7
    return bytes([field_number << 3 | 2, *length_prefix, size]) + payload


def normalising(normaliser):
    """Serialise the normaliser's spec with the dummy prefix and extra-whitespace removal enabled."""
    return encode_message_field(
        3, normaliser.serialized_normalizer_spec() + b"\x18\x01\x20\x01\x28\x01"
    )


def to_unigram_model(model):
    """Serialise the model's pieces as a unigram model with byte fallback and synthetic log probabilities."""
    rng = random.Random(0)
    entries = (
        encode_message_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, rng.uniform(-14, -4), 0x18, piece_type)
        for piece, piece_type in zip(model.pieces, model.kinds)
    )
    return b"".join(
        encode_message_field(1, entry) for entry in entries
    ) + encode_message_field(2, b"\x18\x01\x98\x02\x01")


@cache
def variant(name, user_defined=()):
    """Return our codec and the reference sentencepiece processor for the base vocabulary with the named settings."""
    base_proto = Path(model_path()).read_bytes()
    model_proto = {
        "as given": base_proto,
        "no dummy prefix": base_proto + encode_message_field(3, b"\x18\x00"),
        "normalising": base_proto
        + normalising(SentencePieceNormalizer(rule_name="nmt_nfkc")),
        "unigram": to_unigram_model(SentencePieceModel.parse(base_proto)),
    }[name]
    model_proto += b"".join(
        encode_message_field(
            1, encode_message_field(1, piece.encode()) + bytes([0x18, USER_DEFINED])
        )
        for piece in user_defined
    )
    return SentencePieceCodec(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.mark.parametrize(
    "name", ["as given", "no dummy prefix", "normalising", "unigram"]
)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(texts=TEXTS)
def test_codec_matches_sentencepiece_library(name, texts):
    codec, reference = variant(name)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("rule_name", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_uses_longest_match_and_preserves_combining_marks(rule_name):
    reference = SentencePieceNormalizer(rule_name=rule_name)
    rng = random.Random(0)
    model = SentencePieceModel.parse(
        Path(model_path()).read_bytes() + normalising(reference)
    )
    characters = "aE <\n\r\x7f\xa0²™ﬁＡｶﾞ葉🌿\u0301\u0302\u0323\u0338\u1100\u1161\u11a8\u200d\ufe0f"
    texts = ["".join(rng.choices(characters, k=rng.randrange(9))) for _ in range(5000)]
    texts.append("".join(map(chr, [*range(0xD800), *range(0xE000, 0x30000)])))
    normalised = [
        text.replace(" ", SPACE_MARKER)
        for text in model.normalise(pa.array(texts)).to_pylist()
    ]
    assert normalised == list(map(reference.normalize, texts))


# Synthetic user-defined pieces covering shared prefixes, embedded spaces and characters that normalisation changes.
MARKERS = ("<turn>", "<turn>!", "<end▁of▁turn>", "[ﬁn]", "\n\n")


@pytest.mark.parametrize("name", ["as given", "normalising", "unigram"])
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    parts=st.lists(
        st.sampled_from(FRAGMENTS)
        | st.sampled_from([*MARKERS, "<end of turn>", "<turn"]),
        max_size=12,
    )
)
def test_user_defined_pieces_are_not_split(name, parts):
    (codec, reference), text = variant(name, MARKERS), "".join(parts)
    ids = codec.encode(pa.array([text, "a<turn>b"]))
    assert (
        ids[0].as_py() == reference.encode(text)
        and reference.piece_to_id("<turn>") in ids[1].as_py()
    )
    assert codec.decode(ids)[0].as_py() == reference.decode(reference.encode(text))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8))
def test_decoding_arbitrary_ids_matches_sentencepiece_library(ids):
    codec, reference = variant("as given")
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


def test_rejects_unsupported_and_truncated_models():
    model_proto = Path(model_path()).read_bytes()
    with pytest.raises(ValueError, match="word or character"):
        SentencePieceModel.parse(model_proto + encode_message_field(2, b"\x18\x03"))
    with pytest.raises(ValueError, match="cut short"):
        SentencePieceModel.parse(model_proto[:-3])


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "größer\n葉 🌿"),
        (4, "twice"),
        (4, "twice"),
        (5, random_text(1, 200_000)),
    ]
    docs = table(spark, rows).withColumnRenamed("doc_id", "Token_IDs")
    encoded = encode_pieces(
        docs, model_path(), check_parity=True, check_round_trip=True
    )
    result = decode_pieces(encoded, model_path())
    assert "Token_IDs" not in result.columns
    actual = result.collect()
    assert [(row.decoded_text, row.has_parity, row.round_trips) for row in actual] == [
        (text, True, True) for _, text in rows
    ]
    assert [row.token_ids for row in actual[:2]] == [None, []]
    assert_columns_preserved(result)


def test_empty_table(spark):
    assert decode_pieces(
        encode_pieces(table(spark, []), model_path()), model_path()
    ).isEmpty()


def test_query_matches_sentencepiece_library(spark, corpus_dir, corpus):
    reference = variant("as given")[1]
    result = queries.sentencepiece_ids(spark, corpus_dir).toArrow().sort_by("doc_id")
    assert result["token_ids"].to_pylist() == [
        None if row["text"] is None else reference.encode(row["text"]) for row in corpus
    ]
    assert all(result["has_parity"].to_pylist()) and all(
        result["round_trips"].to_pylist()
    )

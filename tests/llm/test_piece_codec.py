"""Test parity with the ``sentencepiece`` library. The small models are synthetic."""

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starmart.llm import piece_codec, queries
from starmart.llm import piece_model as schema
from starmart.llm.piece_codec import PieceCodec
from starmart.llm.piece_model import PieceModel
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import assert_same_rows, table


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return PieceModel.load(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@pytest.fixture(scope="module")
def original(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def encode_varint(value):
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
    )


def field(number, value):
    if isinstance(value, float):
        return encode_varint(number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(number * 8) + encode_varint(value)
    return encode_varint(number * 8 + 2) + encode_varint(len(value)) + value


def make_small_model(algorithm, byte_fallback, dummy_prefix=True, nfkc=False):
    rng = random.Random(1)
    stems = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    pieces = [("<unk>", 0.0, schema.UNKNOWN), ("<s>", 0.0, schema.CONTROL)]
    pieces += [("</s>", 0.0, schema.CONTROL), ("[SEP]", 0.0, schema.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, schema.BYTE) for byte in range(256 * byte_fallback)
    ]
    texts = ["▁", *"<>0x41s", *stems, *(f"▁{stem}" for stem in stems)]
    pieces += [(text, rng.uniform(-12, -2), schema.NORMAL) for text in texts]
    normalizer = (
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        * nfkc
    )
    normalizer += field(3, dummy_prefix) + field(4, nfkc) + field(5, True)
    return b"".join(
        [
            *(
                field(1, field(1, p[0].encode()) + field(2, p[1]) + field(3, p[2]))
                for p in pieces
            ),
            field(2, field(3, algorithm) + field(35, byte_fallback)),
            field(3, normalizer),
        ]
    )


def test_query_ids_match_sentencepiece(spark, medium_dir, corpus, original):
    expected = zip(corpus, original.encode(list(corpus.values())))
    assert_same_rows(
        queries.piece_encodings(spark, medium_dir),
        [(id_, ids, True, True, len(ids)) for id_, ids in expected],
    )


def test_encodes_and_decodes_edge_case_texts_and_duplicate_rows(spark, model, original):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))
    encoded = docs.union(docs).select(
        "doc_id", piece_codec.encode("text", model).alias("ids")
    )

    expected = original.encode([text or "" for text in EDGE_CASE_TEXTS])
    assert_same_rows(
        encoded.withColumn("text", piece_codec.decode("ids", model)),
        2 * [(id_, ids, original.decode(ids)) for id_, ids in enumerate(expected)],
    )


def test_handles_empty_input_and_null_or_out_of_range_ids(spark, model):
    assert (
        make_documents(spark, [])
        .select(piece_codec.encode_verified("text", model))
        .collect()
        == []
    )

    ids_df = table(
        spark, "ids array<bigint>", [(None,), ([],), ([-1],), ([None, 2**40],)]
    )
    decoded = ids_df.select(piece_codec.decode(col("ids"), model))
    assert_same_rows(decoded, [("",), ("",), (" ⁇ ",), (" ⁇  ⁇ ",)])


def test_space_runs_with_tied_scores_match_sentencepiece(codec, original):
    texts = [
        f"{start}{' ' * count}{end}"
        for count in range(70)
        for start in "x "
        for end in "a\n"
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == original.encode(texts)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(" ▁\nthe.é") | st.characters(codec="utf-8")), min_size=1
    )
)
def test_any_text_has_parity_and_round_trips_unless_it_contains_space_marker(
    codec, original, texts
):
    assert codec.encode_verified(pa.array(texts)).to_pylist() == [
        {
            "ids": original.encode(text),
            "has_parity": True,
            "round_trips": "▁" not in text,
        }
        for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)))
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, original, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        original.decode(ids)
    ]


@pytest.mark.parametrize(
    "algorithm", [schema.UNIGRAM, schema.BPE], ids=["unigram", "bpe"]
)
@pytest.mark.parametrize(
    "byte_fallback, dummy_prefix, nfkc", [*product([False, True], repeat=3)]
)
def test_model_variants_match_sentencepiece(
    algorithm, byte_fallback, dummy_prefix, nfkc
):
    serialized = make_small_model(algorithm, byte_fallback, dummy_prefix, nfkc)
    reference = SentencePieceProcessor(model_proto=serialized)
    codec = PieceCodec(PieceModel.parse(serialized))
    texts = [
        "",
        " ",
        "abcab cab",
        "  bca \t acb  ",
        "ａｂ ﬁ zzé語a",
        "ab[SEP] c[SEP]",
        "<s> <0x41>",
    ]

    encoded = codec.encode_verified(pa.array(texts))

    assert encoded.field("ids").to_pylist() == reference.encode(texts)
    assert all(encoded.field("has_parity").to_pylist())
    assert codec.decode(encoded.field("ids")).to_pylist() == reference.decode(
        reference.encode(texts)
    )


def test_parity_check_flags_texts_affected_by_incorrect_model_rebuild(monkeypatch):
    monkeypatch.setattr(piece_codec, "_bpe", piece_codec._build_unigram_model)
    codec = PieceCodec(
        PieceModel.parse(serialized := make_small_model(schema.BPE, True))
    )
    texts = [f"c {''.join(letters)}" for letters in product("abc", repeat=4)]

    encoded = codec.encode_verified(pa.array(texts)).to_pylist()

    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    parity_flags = [row["has_parity"] for row in encoded]
    assert parity_flags == [row["ids"] == ids for row, ids in zip(encoded, expected)]
    assert set(parity_flags) == {True, False}


@pytest.mark.parametrize("serialized", [b"\x0a\x7f cut short", field(2, field(3, 4))])
def test_rejects_corrupt_and_unsupported_models(serialized):
    with pytest.raises(ValueError):
        PieceModel.parse(serialized)

import random
import struct
import time
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from gigsheet.llm.corpus import read_corpus
from gigsheet.llm.files import read_vocabulary
from gigsheet.llm.piece_coding import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_documents,
    encode_documents,
)
from gigsheet.llm.piece_model import BYTE, NORMAL, UNKNOWN, USER_DEFINED, parse_model
from tests.llm.samples import documents, make_edge_case_rows, with_colliding_columns
from tests.support.compare import assert_same_rows, get_final_plan, collect_sorted_rows


def field(number, value):
    """Encode a protobuf field whose value or length fits in a single-byte varint."""
    tag = number << 3 | (2 if isinstance(value, bytes) else 0)
    tag_bytes = bytes([tag] if tag < 0x80 else [tag & 0x7F | 0x80, tag >> 7])
    return tag_bytes + (
        bytes([len(value)]) + value if isinstance(value, bytes) else bytes([value])
    )


def make_synthetic_model(
    is_bpe, byte_fallback, remove_extra_whitespaces, extra_pieces=()
):
    """Build a serialised model of random pieces over a small alphabet.

    The BPE ranks include ties and do not follow merge order.
    """
    rng = random.Random(is_bpe)
    ngrams = [
        "".join(letters) for n in (2, 3, 4) for letters in product("abc▁", repeat=n)
    ]
    pieces = [("<unk>", 0, UNKNOWN), *extra_pieces]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    for text in [
        "a",
        "b",
        "▁",
        *rng.sample(ngrams[:16], 10),
        *rng.sample(ngrams[16:], 120),
    ]:
        pieces.append((text, -rng.randint(1, 20 if is_bpe else 9000) / 256, NORMAL))
    entries = (
        field(
            1,
            field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    trainer_spec = field(3, 2 if is_bpe else 1) + field(35, byte_fallback)
    return (
        b"".join(entries)
        + field(2, trainer_spec)
        + field(3, field(4, remove_extra_whitespaces))
    )


@cache
def codecs(*made_up):
    model_proto = (
        make_synthetic_model(*made_up)
        if made_up
        else read_vocabulary(None, DEFAULT_MODEL)
    )
    return PieceCodec(parse_model(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("=-. ▁\naeinrst", max_size=80), min_size=1))
def test_encode_and_decode_match_sentencepiece(texts):
    codec, reference = codecs()
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    decoded = [text.decode() for text in codec.decode(ids).to_pylist()]
    assert decoded == [reference.decode(row) if row else "" for row in ids.to_pylist()]


@pytest.mark.parametrize("options", list(product([False, True], repeat=3)))
def test_synthetic_unigram_and_bpe_models_match_sentencepiece(options):
    codec, reference = codecs(*options)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aaabbbcc  é", k=rng.randrange(40))) for _ in range(1500)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize("options", list(product([False, True], repeat=3)))
def test_user_defined_pieces_match_sentencepiece(options):
    symbols = ("<m>", "<m>>", "<é>", "\n", "\n\n\t", "c<")
    codec, reference = codecs(
        *options, tuple((symbol, 0, USER_DEFINED) for symbol in symbols)
    )
    rng = random.Random(3)
    fragments = [*"aaabbbcc  é<m>", *symbols]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).cast(pa.string()).to_pylist() == reference.decode(
        ids.to_pylist()
    )


@pytest.mark.parametrize(
    ("is_bpe", "squeezes"), [(False, True), (True, True), (True, False)]
)
def test_character_map_is_applied_before_encoding(is_bpe, squeezes):
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=squeezes,
    )
    model_proto = make_synthetic_model(
        is_bpe, True, squeezes, [("<B>", 0, USER_DEFINED)]
    )
    model_proto += normalizer.serialized_model_proto()
    model = parse_model(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(4)
    fragments = [*"abcABＣ  \t\xa0▁ﬁe\u0301\u0302\x01¨\u1100\u1161", "<B>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts.append("".join(map(chr, range(1, 0xD800))))
    assert model.character_map
    assert PieceCodec(model).encode(pa.array(texts)).to_pylist() == reference.encode(
        texts
    )


@pytest.mark.parametrize("letters", ["ACGT", "a", "="])
def test_encodes_one_megabyte_word_within_time_limit(letters, record_property):
    codec, reference = codecs()
    word = "".join(random.Random(5).choices(letters, k=1_000_003))
    start_time = time.process_time()
    ids = codec.encode(pa.array([word]))
    record_property("seconds", seconds := time.process_time() - start_time)
    assert ids.to_pylist() == [reference.encode(word)] and seconds < 30


@pytest.mark.parametrize("is_bpe", [False, True])
def test_long_word_encoding_is_independent_of_block_boundaries(is_bpe, monkeypatch):
    monkeypatch.setattr("gigsheet.llm.piece_transducer._BLOCK", 7)
    monkeypatch.setattr("gigsheet.llm.piece_transducer._MIN_ALONE", 0)
    codec, reference = codecs(is_bpe, True, False)
    rng = random.Random(6)
    for text in ("".join(rng.choices("aaabbbcc é", k=size)) for size in range(1, 90)):
        assert codec.encode(pa.array([text])).to_pylist() == [reference.encode(text)]


@pytest.mark.parametrize("piece", [("ab▁ab", 0, 5), ("a  b", 0, USER_DEFINED)])
def test_rejects_unsupported_pieces(piece):
    with pytest.raises(ValueError, match="not supported"):
        parse_model(make_synthetic_model(True, False, False, [piece]))


def test_documents_round_trip_without_shuffle(spark, tiny_dir):
    rows = (
        collect_sorted_rows(read_corpus(spark, tiny_dir, "documents"), "doc_id", "text")
        + make_edge_case_rows()
    )
    encoded_df = encode_documents(documents(spark, rows))
    reference = codecs()[1]
    expected_ids = [reference.encode(text or "") for _, text in rows]
    expected = [
        (i, len(ids), ids, "▁" not in (text or ""))
        for (i, text), ids in zip(rows, expected_ids)
    ]
    assert_same_rows(encoded_df.collect(), expected)
    decoded_df = decode_documents(with_colliding_columns(encoded_df))
    assert_same_rows(
        decoded_df.collect(), [(i, (text or "").replace("▁", " ")) for i, text in rows]
    )
    assert "Exchange" not in get_final_plan(decoded_df)


def test_handles_edge_case_ids_and_invalid_utf8(spark):
    lead_byte_id = codecs()[1].piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, *codecs()[1].encode("hi"), 2],
        [None, 10**6],
        [lead_byte_id],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, ids array<int>"
    ).coalesce(1)
    assert collect_sorted_rows(decode_documents(encoded_df)) == list(
        enumerate(["", "", "hi", " ⁇  ⁇ ", "\ufffd"])
    )
    # These bytes are deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert encode_documents(malformed_df).first().ids == codecs()[1].encode("a\ufffd")


def test_empty_input(spark):
    assert encode_documents(documents(spark, [])).collect() == []

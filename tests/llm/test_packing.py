import random
import zlib
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gigsheet.llm.corpus import read_corpus
from gigsheet.llm.files import read_vocabulary
from gigsheet.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from gigsheet.llm.queries import pack_sequences
from gigsheet.llm.token_ids import DEFAULT_VOCABULARY, Vocabulary
from tests.llm.samples import documents, make_edge_case_rows, make_words
from tests.support.compare import assert_same_rows, collect_sorted_rows


@cache
def tokenizers(name, specials_as_text):
    reference = Tokenizer.from_buffer(read_vocabulary(None, name))
    if specials_as_text:
        reference.encode_special_tokens = True
    return (
        reference,
        Vocabulary(read_vocabulary(None, name), 1, specials_as_text).encoder(),
    )


def reference_token_ids(text, name=DEFAULT_VOCABULARY, specials_as_text=False):
    reference, _ = tokenizers(name, specials_as_text)
    return [*reference.encode(text or "", add_special_tokens=False).ids, 1]


VOCABULARIES = (DEFAULT_VOCABULARY, "word_bpe_49k.json")
EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from([*"  \n\x85\xa0\x1c'sé1!", "<|", "<|endoftext|>"])
)


@pytest.mark.parametrize("options", list(product(VOCABULARIES, [False, True])))
@settings(deadline=None)
@given(texts=st.lists(st.text() | EDGE_CASE_FRAGMENTS.map("".join), min_size=1))
@example(texts=["a <|endoftext|> b", "<|endoftext|>" * 2])
@example(texts=["x<|endof", "text|>"])
@example(texts=["a" + " " * 150_000 + "b"])
@example(texts=["".join(f"{chr(code)}'s a{chr(code)}  " for code in range(0x3001))])
def test_token_ids_match_tokenizers_library(options, texts):
    ids, offsets = tokenizers(*options)[1](pa.array(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        reference_token_ids(t, *options) for t in texts
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_each_token_once_and_fills_sequences(spark):
    rows = make_edge_case_rows() + [(i, "the very same text") for i in range(300)]
    packed_df = pack_documents(documents(spark, rows), length=100)
    position, rebuilt_docs, sort_keys = 0, [], []
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
            sort_keys.append((piece.curve_key, piece.doc_id))
        assert (piece.sequence_id, piece.offset) == divmod(position, 100)
        assert piece.offset + piece.length <= 100 and piece.start == len(
            rebuilt_docs[-1][2]
        )
        rebuilt_docs[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    assert_same_rows(
        rebuilt_docs,
        [
            (i, len(reference_token_ids(text)), reference_token_ids(text))
            for i, text in rows
        ],
    )
    assert sort_keys == sorted(sort_keys)

    sequences = (
        assemble_sequences(packed_df, length=100, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    padding = 0 if (position % 100).bit_count() == 1 else -position % 100
    assert (
        token_stream
        == [token for *_, ids in rebuilt_docs for token in ids] + [7] * padding
    )


def test_packing_groups_by_topic_and_is_independent_of_partitioning(spark):
    topics = [make_words(topic, 30) for topic in range(8)]
    rng = random.Random(0)
    docs = documents(
        spark, [(i, " ".join(rng.choices(topics[i % 8], k=200))) for i in range(240)]
    )
    pieces = pack_documents(docs).orderBy("sequence_id", "offset").collect()
    doc_order = [piece.doc_id for piece in pieces if piece.start == 0]
    assert sum(a % 8 == b % 8 for a, b in pairwise(doc_order)) > 0.8 * len(doc_order)
    assert_same_rows(pack_documents(docs.repartition(3)).collect(), pieces)


def test_checksums_match_piece_token_ids(spark, tiny_dir):
    texts = dict(
        collect_sorted_rows(read_corpus(spark, tiny_dir, "documents"), "doc_id", "text")
    )
    for piece in pack_sequences(spark, tiny_dir).collect():
        ids = reference_token_ids(texts[piece.doc_id])[
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))


def test_empty_input(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).collect() == []

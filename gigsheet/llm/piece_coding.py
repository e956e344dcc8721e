"""SentencePiece encoding and decoding for DataFrames, using shortest paths through a transducer.

The model is compiled once and broadcast; its size is proportional to the vocabulary. No shuffle is
needed. Each task normalises a few megabytes of text at a time and searches once per distinct word.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from gigsheet.llm.arrays import (
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    chunks,
    encode_by_segment,
)
from gigsheet.llm.corpus import select_texts
from gigsheet.llm.files import read_vocabulary
from gigsheet.llm.piece_model import (
    BYTE,
    CONTROL,
    UNKNOWN,
    Piece,
    PieceModel,
    parse_model,
)
from gigsheet.llm.piece_normaliser import WORD_MARK, Normaliser
from gigsheet.llm.piece_transducer import PieceTransducer
from gigsheet.llm.shipping import broadcast_with_code

DEFAULT_MODEL = "piece_bpe_32k.model"

_CHUNK_BYTES = 6 << 20


def _surface_bytes(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes.fromhex(piece.text[3:5])
    if piece.kind == UNKNOWN:
        return " ⁇ ".encode()
    return b"" if piece.kind == CONTROL else piece.text.replace(WORD_MARK, " ").encode()


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model's normaliser and vocabulary."""

    def __init__(self, model: PieceModel):
        self._normaliser = Normaliser(model)
        self._transducer = PieceTransducer(model)
        self._adds_prefix = model.adds_prefix
        self._surfaces = pa.array(map(_surface_bytes, model.pieces), pa.large_binary())
        self._opens_word = np.array(
            [piece.text.startswith(WORD_MARK) for piece in model.pieces]
        )
        self._unknown_id = [piece.kind for piece in model.pieces].index(UNKNOWN)
        spans_words = re.compile(f"[^{WORD_MARK}]{WORD_MARK}").search
        self._splits_at_words = not any(
            spans_words(piece.text) for piece in model.pieces
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode valid UTF-8 texts as lists of token ids."""
        data, offsets = self._normaliser.compose(
            *get_bytes_and_offsets(texts.cast(pa.string()).fill_null(""))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        return encode_by_segment(data, offsets, is_boundary, self._encode_words)

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        escaped = data.tobytes().decode().replace(" ", WORD_MARK)
        code_points = np.frombuffer(escaped.encode("utf-32-le"), "<i4")
        char_offsets = np.searchsorted(np.flatnonzero(data & 0xC0 != 0x80), offsets)
        return self._transducer.shortest_paths(code_points, char_offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids to bytes."""
        id_lists = id_lists.fill_null([])
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        list_offsets = id_lists.offsets.to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, piece_offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        offsets = piece_offsets[list_offsets - list_offsets[0]]
        if self._adds_prefix:
            starts = offsets[:-1][np.diff(offsets) > 0]
            first_ids = ids[np.searchsorted(piece_offsets, starts, "right") - 1]
            prefix_idx = starts[self._opens_word[first_ids]]
            data = np.delete(data, prefix_idx)
            offsets = offsets - np.searchsorted(prefix_idx, offsets)
        return to_binary_array(data, offsets)


def _broadcast_codec(df: DataFrame, model_path: str | None) -> Broadcast:
    model = parse_model(read_vocabulary(model_path, DEFAULT_MODEL))
    return broadcast_with_code(df.sparkSession, PieceCodec(model))


def encode_documents(docs: DataFrame, *, model_path: str | None = None) -> DataFrame:
    """Encode each row as ``(doc_id, n_tokens, ids, is_lossless)``, without BOS or EOS tokens.

    ``is_lossless`` is true if the ids decode to the original text, which normalisation may prevent.
    Null and empty texts have no ids, long texts are not truncated, and invalid UTF-8 is replaced
    with U+FFFD. Ties between equal-weight paths go to the longer final piece. Rows with a null or
    duplicate ``doc_id`` are kept, other columns are ignored, and an empty input returns no rows.
    """
    codec = _broadcast_codec(docs, model_path)

    def encode(batches: Batches) -> Batches:
        for chunk in chunks(batches, size=_CHUNK_BYTES):
            ids = codec.value.encode(chunk["text"])
            original = chunk["text"].cast(pa.binary()).fill_null(b"")
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "ids": ids,
                    "is_lossless": pc.equal(codec.value.decode(ids), original),
                }
            )

    schema = "doc_id long, n_tokens long, ids array<int>, is_lossless boolean"
    return (
        select_texts(docs)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(encode, schema)
    )


def decode_documents(encoded: DataFrame, *, model_path: str | None = None) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, text)``, ignoring other columns.

    A null list decodes to an empty string, and control tokens produce no output. Null and
    out-of-vocabulary ids decode as the unknown token. Invalid UTF-8 is replaced with U+FFFD.
    """
    codec = _broadcast_codec(encoded, model_path)
    decode = arrow_udf(lambda ids: codec.value.decode(ids), "binary")
    text = make_valid_utf8(decode(col("ids").cast("array<int>")).cast("string"))
    return encoded.select("doc_id", text.alias("text"))

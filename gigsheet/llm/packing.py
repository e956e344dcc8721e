"""Packs documents into training sequences so that similar documents are adjacent.

Each document's bag of tokens is reduced to a few dimensions by a hash-based random sign projection.
Documents are range-sorted by their Hilbert curve index in that space, concatenated, and split every
``length`` tokens. Only the last sequence needs padding. The sort and cumulative sum shuffle only a
few numbers per document; the token ids are computed once and shuffled once.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from gigsheet.llm.arrays import (
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    chunks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from gigsheet.llm.corpus import select_texts
from gigsheet.llm.files import read_vocabulary
from gigsheet.llm.shipping import broadcast_with_code
from gigsheet.llm.token_ids import TOKENIZE_CHUNK_BYTES, DEFAULT_VOCABULARY, Vocabulary
from gigsheet.operators.ordered import OrderedGroups, sum_before
from gigsheet.sources.scratch import materialize

_PIECE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    curve_key long, ids binary"""
_KEY_BITS = 60
_DOCUMENTS_PER_SLICE = 1000


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = coords.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: each output bit is the running parity.
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


def _compute_curve_keys(
    ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    points = np.empty((len(offsets) - 1, projection.shape[1]))
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        tokens, counts = np.unique(ids[start:end], return_counts=True)
        points[row] = np.sqrt(counts / (end - start)) @ projection.take(tokens, axis=0)
    # The token vectors have unit norm, so each projected coordinate is roughly standard normal.
    bits = min(20, _KEY_BITS // projection.shape[1])
    quantiles = (1 + np.tanh(0.8 * points)) / 2
    return hilbert_keys(np.floor(quantiles * ((1 << bits) - 1)), bits)


def _tokenize(vocabulary: Broadcast, dimensions: int, batches: Batches) -> Batches:
    encode = vocabulary.value.encoder()
    hashes = mix64(
        np.arange(1, vocabulary.value.size * dimensions + 1, dtype=np.uint64)
    )
    projection = np.where(hashes >> np.uint64(63), 1.0, -1.0).reshape(-1, dimensions)
    for chunk in chunks(batches, size=TOKENIZE_CHUNK_BYTES):
        ids, offsets = encode(chunk["text"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "doc_tokens": np.diff(offsets),
                "curve_key": _compute_curve_keys(ids, offsets, projection),
                "ids": to_binary_array(ids, offsets),
            }
        )


def _split_into_pieces(id_type: np.dtype, length: int, batches: Batches) -> Batches:
    for chunk in chunks(batches, "ids"):
        doc_starts = chunk["ids_before"].to_numpy()
        doc_lengths = chunk["doc_tokens"].to_numpy()
        n_pieces = (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
        rows = np.repeat(np.arange(len(chunk)), n_pieces)
        sequence_ids = concat_ranges(doc_starts // length, n_pieces)
        piece_starts = np.maximum(sequence_ids * length, doc_starts[rows])
        piece_lengths = (
            np.minimum((sequence_ids + 1) * length, (doc_starts + doc_lengths)[rows])
            - piece_starts
        )
        ids = get_bytes_and_offsets(chunk["ids"])[0].view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "start": piece_starts - doc_starts[rows],
                "length": piece_lengths,
                "doc_tokens": doc_lengths[rows],
                "sequence_id": sequence_ids,
                "offset": piece_starts % length,
                "curve_key": chunk["curve_key"].take(rows),
                "ids": to_binary_array(ids, lengths_to_offsets(piece_lengths)),
            }
        )


def pack_documents(
    docs: DataFrame,
    *,
    tokenizer_path: str | None = None,
    length: int = 2048,
    end_id: int = 1,
    dimensions: int = 4,
    specials_as_text: bool = False,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Each document is encoded as its token ids followed by ``end_id``, and every token belongs to
    exactly one piece. A piece holds ``length`` tokens from position ``start`` of a document with
    ``doc_tokens`` tokens, and is placed at ``offset`` in sequence ``sequence_id``. Offsets and
    sequence ids are zero-based and contiguous. ``ids`` stores the tokens as little-endian uint32.
    A special token's string in a text is encoded as that token, unless ``specials_as_text`` is set.

    Null and empty texts encode to just ``end_id``, and long texts span as many sequences as needed.
    Ties on the curve key are broken by ``doc_id``. Duplicate rows and rows with a null id are all
    packed, invalid UTF-8 is replaced with U+FFFD, other columns are ignored, and an empty input
    returns no rows.
    """
    content = read_vocabulary(tokenizer_path, DEFAULT_VOCABULARY)
    vocabulary = Vocabulary(content, end_id, specials_as_text)
    tokenize = partial(
        _tokenize, broadcast_with_code(docs.sparkSession, vocabulary), dimensions
    )
    tokenized = materialize(
        select_texts(docs)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(
            tokenize, "doc_id long, doc_tokens long, curve_key long, ids binary"
        )
        .withColumn("row", monotonically_increasing_id())
    )
    doc_sizes = tokenized.drop("ids")
    curve_order = OrderedGroups(
        doc_sizes, [], ["curve_key", "doc_id", "row"], _DOCUMENTS_PER_SLICE
    )
    doc_offsets = curve_order.scan(doc_sizes, ids_before=sum_before(col("doc_tokens")))
    with_offsets = tokenized.join(
        doc_offsets.select("row", "ids_before").hint("shuffle_hash"), "row"
    )
    return with_offsets.mapInArrow(
        partial(_split_into_pieces, vocabulary.id_type, length), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, *, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per sequence.

    Returns ``(sequence_id, n_tokens, doc_ids, offsets, ids)``. ``ids`` is padded to ``length``,
    unless ``n_tokens`` is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(
            ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
    )

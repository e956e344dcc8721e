"""Vectorized tokenization and 64-bit hashing of words and word n-grams.

A word is a run of bytes other than ASCII whitespace (space and 0x09 to 0x0D). Only A to Z are
lowercased.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gigsheet.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lowercase_texts(texts: pa.Array, suffix: str) -> pa.Array:
    """Lowercase each text and append ``suffix``, treating nulls as empty strings."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    return pc.binary_join_element_wise(lowercased, suffix, "")


class TokenizedTexts:
    """A batch of tokenized texts. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        # Space padding separates the texts and keeps an 8-byte read from any word in bounds.
        self._bytes, self._offsets = get_bytes_and_offsets(
            lowercase_texts(texts, " " * 8)
        )
        is_whitespace = (self._bytes == 0x20) | (self._bytes - np.uint8(0x09) <= 4)
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._offsets)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return self._ends - self._starts

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed over 8-byte blocks."""
        lengths = self.lengths()
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))

        def hash_blocks(
            word_idx: np.ndarray | slice, byte_offsets: np.ndarray
        ) -> np.ndarray:
            masks = _LOW_BYTE_MASKS.take(lengths[word_idx] - byte_offsets, mode="clip")
            values = uint64_view[self._starts[word_idx] + byte_offsets] & masks
            return mix64(values + (byte_offsets + 1).view(np.uint64) * _HASH_MULTIPLIER)

        hashes = hash_blocks(slice(None), np.zeros(1, np.int64)) + lengths.view(
            np.uint64
        )
        [long_idx] = np.nonzero(lengths > 8)
        n_extra = (lengths[long_idx] - 1) >> 3
        extra_hashes = hash_blocks(
            np.repeat(long_idx, n_extra),
            concat_ranges(np.ones_like(long_idx), n_extra) << 3,
        )
        hashes[long_idx] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(n_extra)[:-1]
        )
        return hashes

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the lowercased bytes of the words at ``indices``."""
        starts = self._starts[indices]
        lengths = self._ends[indices] - self._starts[indices]
        return to_binary_array(
            self._bytes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def byte_range(self, text_idx: int, start: int, end: int) -> tuple[int, int]:
        """Return the byte range of words ``start:end``, relative to the start of their text."""
        first = self.bounds[text_idx]
        offset = self._offsets[text_idx]
        return int(self._starts[first + start] - offset), int(
            self._ends[first + end - 1] - offset
        )


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash of each n-gram of ``width`` words, in time independent of width."""
    n_grams = len(word_hashes) - width + 1
    if n_grams < 1:
        return word_hashes[:0]
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.cumprod(np.full(len(word_hashes), _HASH_MULTIPLIER)),
        out=prefix_sums[1:],
    )
    return mix64(
        (prefix_sums[width:] - prefix_sums[:n_grams])
        * np.cumprod(np.full(n_grams, _HASH_MULTIPLIER_INVERSE))
    )

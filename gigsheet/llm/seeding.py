"""Generates seeds, the join keys used to find candidate duplicate passages.

All texts are seeded with their word k-mers. Each k-mer links to the first document containing it,
which may hold only part of a passage. Heavily duplicated regions are therefore reseeded with keys
that a partial copy lacks: passage-length n-grams, and single words anchored to a nearby partial copy.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gigsheet.llm.arrays import (
    SMALL_CHUNK_BYTES,
    Batches,
    get_bytes_and_offsets,
    chunks,
    mix64,
    concat_ranges,
)
from gigsheet.llm.seed_links import SEED_DTYPE
from gigsheet.llm.words import TokenizedTexts, hash_ngrams

# A word hash, as stored in alignments and regions.
WORD_DTYPE = np.dtype("<u4")
# A span of a region's words that first occurs elsewhere, at ``source_start`` in ``source_id``.
ANCHOR_DTYPE = np.dtype(
    [("start", "<i4"), ("end", "<i4"), ("source_id", "<i8"), ("source_start", "<i4")]
)

_ANCHORS_PER_SIDE = 4
# Two occurrences of a word share a key if edits shifted it by much less than this many words.
_BAND_WORDS = 16
_NO_KEY = np.iinfo(np.uint64).max


class PassageSearch(NamedTuple):
    """Thresholds for passage matching, and the seed length derived from them.

    A passage has at least ``min_words`` words and an alignment identity of at least
    ``min_identity``. Seeds are n-grams of ``seed_words`` words, a length chosen so that every
    passage contains at least one exact match.
    """

    min_words: int = 50
    min_identity: float = 0.8

    def min_shared(self, width: int) -> int:
        """Return the minimum number of unedited ``width``-grams in a passage, counting overlaps."""

        def count_intact_ngrams(alignment_length: int) -> int:
            n_edits = math.floor(alignment_length * (1 - self.min_identity) + 1e-9)
            return alignment_length - width + 1 - n_edits * width

        if width * (1 - self.min_identity) > 1 - 1e-9:
            return 0
        return min(
            map(count_intact_ngrams, range(self.min_words, 2 * self.min_words + 1))
        )

    @property
    def seed_words(self) -> int:
        """The longest seed length that guarantees a match in every passage; four by default."""
        return max(
            (k for k in range(1, self.min_words) if self.min_shared(k) > 0), default=0
        )


def _build_seeds(
    keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    seeds = np.empty(len(keys), SEED_DTYPE)
    for name, values in zip(
        SEED_DTYPE.names, (keys.view(np.int64), doc_ids, starts, length)
    ):
        seeds[name] = values
    return seeds


def text_seeds(search: PassageSearch, batches: Batches) -> Iterator[np.ndarray]:
    """Yield ``SEED_DTYPE`` records for all k-mers of texts long enough to contain a passage."""
    width = search.seed_words
    for chunk in chunks(batches, size=SMALL_CHUNK_BYTES):
        words = TokenizedTexts(chunk["text"])
        word_counts = np.diff(words.bounds)
        n_kmers = np.where(word_counts >= search.min_words, word_counts - width + 1, 0)
        keys = hash_ngrams(words.hashes(), width)[
            concat_ranges(words.bounds[:-1], n_kmers)
        ]
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), n_kmers)
        yield _build_seeds(
            keys, doc_ids, concat_ranges(np.zeros_like(n_kmers), n_kmers), width
        )


class _Regions:
    """The hashed ``words`` of a batch of regions, flattened into a single array."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = get_bytes_and_offsets(batch["words"])
        self._rows = batch
        self._words = data.view(WORD_DTYPE).astype(np.uint64)
        self._bounds = offsets // WORD_DTYPE.itemsize
        self._row_of = np.repeat(np.arange(len(batch)), np.diff(self._bounds))

    def _seeds_at(
        self, positions: np.ndarray, keys: np.ndarray, length: int
    ) -> np.ndarray:
        rows = self._row_of[positions]
        doc_ids, starts = (
            self._rows[name].to_numpy()[rows] for name in ("doc_id", "start")
        )
        return _build_seeds(
            keys[positions], doc_ids, starts + positions - self._bounds[rows], length
        )

    def runs(self, length: int) -> np.ndarray:
        """Return a seed for every n-gram of ``length`` words.

        Seeds in ``is_settled`` regions get length zero, so they only serve as sources for later
        documents.
        """
        positions = concat_ranges(self._bounds[:-1], np.diff(self._bounds) - length + 1)
        seeds = self._seeds_at(
            positions, hash_ngrams(mix64(self._words), length), length
        )
        seeds["length"][
            np.asarray(self._rows["is_settled"])[self._row_of[positions]]
        ] = 0
        return seeds

    def _anchored_keys(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield each word's key relative to a preceding anchor, then to a following anchor.

        The key hashes the anchor's source, the word, and its approximate position in the source.
        The minimum key over the nearest anchors is used, so two texts tend to pick the same anchor.
        Anchors on the same diagonal as the word's own anchor are skipped, because their source
        already contains the word.
        """
        data, offsets = get_bytes_and_offsets(self._rows["anchors"])
        anchors = data.view(ANCHOR_DTYPE)
        positions = np.arange(len(self._words))
        rows = np.repeat(
            np.arange(len(self._rows)), np.diff(offsets) // ANCHOR_DTYPE.itemsize
        )
        starts, ends = (self._bounds[rows] + anchors[name] for name in ("start", "end"))
        source_hashes = mix64(anchors["source_id"].astype(np.uint64))
        shifts = anchors["source_start"] - starts
        diagonals = source_hashes + shifts.view(np.uint64)

        n_ended, n_started = (
            np.searchsorted(edges, positions, "right") for edges in (ends, starts)
        )
        own_diagonals = np.where(n_ended < n_started, diagonals[n_started - 1], _NO_KEY)
        for nearest, step, edges in ((n_ended - 1, -1, ends), (n_started, 1, starts)):
            min_keys = np.full(len(positions), _NO_KEY)
            active = positions
            for rank in range(_ANCHORS_PER_SIDE):
                anchor_idx = nearest[active] + rank * step
                i = anchor_idx.clip(0, len(anchors) - 1)
                is_near = (i == anchor_idx) & (rows[i] == self._row_of[active])
                is_near &= np.abs(edges[i] - active) < max_distance
                active, i = active[is_near], i[is_near]
                words = self._words[active]
                bands = ((active + shifts[i]).view(np.uint64) + words) // np.uint64(
                    _BAND_WORDS
                )
                keys = mix64(source_hashes[i] + (words << np.uint64(32)) + bands)
                keys[diagonals[i] == own_diagonals[active]] = _NO_KEY
                min_keys[active] = np.minimum(min_keys[active], keys)
            yield min_keys

    def anchored_words(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield two seeds for each word near an anchor, one per side.

        If only one side has anchors, the second seed's key also includes the next word. Among many
        near-duplicates, most single words have already occurred at roughly the same position.
        """
        left_keys, right_keys = self._anchored_keys(max_distance)
        for keys in (left_keys, right_keys):
            yield self._seeds_at(np.flatnonzero(keys != _NO_KEY), mix64(keys), 1)
        [one_sided] = np.nonzero((left_keys == _NO_KEY) != (right_keys == _NO_KEY))
        yield self._seeds_at(
            one_sided,
            mix64(np.minimum(left_keys, right_keys) + np.roll(self._words, -1)),
            1,
        )


def region_seeds(search: PassageSearch, batches: Batches) -> Iterator[np.ndarray]:
    """Yield anchored-word seeds for regions with anchors, and passage-length n-grams otherwise."""
    for chunk in chunks(batches, "words", SMALL_CHUNK_BYTES):
        if len(unanchored := chunk.filter(chunk["anchors"].is_null())):
            yield _Regions(unanchored).runs(search.min_words)
        if len(anchored := chunk.filter(chunk["anchors"].is_valid())):
            yield from _Regions(anchored).anchored_words(search.min_words)

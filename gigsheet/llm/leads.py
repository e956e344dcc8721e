"""Generates candidates from a document's seed links: chains to align and regions to reseed."""

from collections.abc import Iterable, Iterator
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from gigsheet.llm.arrays import (
    Batches,
    to_binary_array,
    groups,
    lengths_to_offsets,
    concat_ranges,
    group_start_mask,
)
from gigsheet.llm.buckets import unpack_buckets
from gigsheet.llm.chaining import (
    MAX_GAP,
    Match,
    find_collinear_chains,
    merge_matches,
    find_guaranteed_passages,
)
from gigsheet.llm.seed_links import LINK_DTYPE
from gigsheet.llm.seeding import ANCHOR_DTYPE, PassageSearch

SPAN_COLUMNS = ("doc_id", "source_id", "start", "end", "source_start", "source_end")
# Chain rows populate the source columns and ``matches``. Region rows leave those null and populate
# either ``anchors`` or ``is_settled``.
_CANDIDATE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(SPAN_COLUMNS, "int64")
    | {"matches": "binary", "anchors": "binary", "is_settled": "bool"}
)
CANDIDATE_SCHEMA = from_arrow_schema(_CANDIDATE_ARROW_SCHEMA)

_WORD_BITS = 32

Chain = tuple[int, int, list[Match]]


def _context_range(chain: list[Match], side: int, margin: int) -> tuple[int, int]:
    """Return a chain's word range plus ``margin`` in the document (side 0) or source (side 1)."""
    return max(chain[0][side] - margin, 0), chain[-1][side] + chain[-1][2] + margin


class _LinkIndex:
    """All links for a set of documents, sorted by position: ``doc_index << 32 | word_index``."""

    def __init__(self, links: np.ndarray, search: PassageSearch):
        self._doc_ids, doc_indices = np.unique(links["doc_id"], return_inverse=True)
        positions = doc_indices << _WORD_BITS | links["start"]
        order = np.argsort(positions)
        self._links = links.take(order)
        self._places = positions[order]
        self._sources = self._links["source_id"].copy()
        self._diagonals = self._places - self._links["source_start"]
        self._leads_back = self._sources < self._links["doc_id"]
        self._search = search
        self._width = search.seed_words
        self._min_seeds = search.min_shared(self._width)

    def _by_source(self, is_selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group the selected links to earlier documents by source, splitting at large gaps.

        Returns the row indices and the group id of each row.
        """
        rows = np.flatnonzero(is_selected & self._leads_back)
        rows = rows[np.argsort(self._sources[rows], kind="stable")]
        exceeds_gap = np.diff(self._places[rows], prepend=0) > MAX_GAP + self._width
        return rows, np.cumsum(group_start_mask(self._sources[rows]) | exceeds_gap) - 1

    def _chains(
        self, is_selected: np.ndarray, is_required: np.ndarray
    ) -> Iterator[Chain]:
        """Yield chains of the selected links, skipping weak chains next to a better one."""
        rows, group_ids = self._by_source(is_selected)
        links = self._links.take(rows)
        run_keys = self._places[rows] - np.arange(len(rows))
        is_run_start = group_start_mask(
            group_ids, self._diagonals[rows], links["length"], run_keys
        )
        first_idx, last_idx, run_ids = groups(is_run_start)
        fields = ("doc_id", "source_id", "start", "source_start")
        columns = [group_ids[first_idx], *(links[name][first_idx] for name in fields)]
        columns += [
            last_idx - first_idx + links["length"][first_idx],
            np.bincount(run_ids, is_required[rows]),
        ]

        bin_size = self._search.min_words
        min_matched = self._width + self._min_seeds // 2
        runs = zip(*(column.tolist() for column in columns))
        for (_, doc_id, source_id), group in groupby(runs, itemgetter(0, 1, 2)):
            group, covered_bins = list(group), set()
            matches, required_starts = [run[3:6] for run in group], {
                run[3] for run in group if run[6]
            }
            for chain in (
                find_collinear_chains(merge_matches(matches))
                if len(matches) > 1
                else [matches]
            ):
                bins = {start // bin_size for start, _, _ in chain}
                if (
                    not bins <= covered_bins
                    or sum(length for *_, length in chain) >= min_matched
                    or any(
                        not required_starts.isdisjoint(range(i, i + n))
                        for i, _, n in chain
                    )
                ):
                    covered_bins |= bins
                    yield doc_id, source_id, chain


class TextLinks(_LinkIndex):
    """Index of all k-mer links. A link is *settled* if it is in a passage guaranteed by a chain."""

    def __init__(self, links: np.ndarray, search: PassageSearch):
        super().__init__(links, search)
        self._proofs, self._others, spans = [], [], []
        for doc_id, source_id, chain in self._promising_chains():
            guaranteed = find_guaranteed_passages(chain, *search)
            (self._proofs if guaranteed else self._others).append(
                (doc_id, source_id, chain)
            )
            spans += [(doc_id, start, end) for start, end, *_ in guaranteed]
        start_rows, end_rows = self._rows_within(spans)
        self._is_open = np.ones(len(links), bool)
        self._is_open[concat_ranges(start_rows, end_rows - start_rows)] = False
        self._n_open_before = lengths_to_offsets(self._is_open)

    def _rows_within(self, spans: list[tuple[int, int, int]]) -> np.ndarray:
        """Return the row range of the links whose seeds are in each ``(doc_id, start, end)``."""
        doc_ids, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
        doc_offsets = np.searchsorted(self._doc_ids, doc_ids) << _WORD_BITS
        return np.searchsorted(
            self._places, [doc_offsets + starts, doc_offsets + ends - self._width + 1]
        )

    def _is_amid_others(self) -> np.ndarray:
        """Return a mask of the seeds in a ``min_words`` window at least half covered by seeds."""
        positions = self._places
        min_words = self._search.min_words
        coverage = np.cumsum(np.minimum(np.diff(positions, prepend=0), self._width))
        last_idx = (
            np.searchsorted(positions, positions + min_words - self._width, "right") - 1
        )
        is_dense = 2 * (coverage[last_idx] - coverage + self._width) >= min_words
        return np.maximum.accumulate(np.where(is_dense, last_idx, -1)) >= np.arange(
            len(positions)
        )

    def _promising_chains(self) -> Iterator[Chain]:
        """Yield chains where one source supplies at least half of a passage's minimum seed count.

        A single seed also qualifies if it occurs only twice and is surrounded by other shared
        seeds, because it may be the only link to the full copy.
        """
        is_distinctive = self._links["is_pair"] & self._is_amid_others()
        rows, group_ids = self._by_source(self._leads_back)
        is_selected = is_distinctive.copy()
        is_selected[rows[2 * np.bincount(group_ids)[group_ids] >= self._min_seeds]] = (
            True
        )
        return self._chains(is_selected, is_distinctive)

    def chains(self) -> list[Chain]:
        """Return the candidate chains that guarantee a passage or have an unsettled link nearby."""
        margin = self._search.min_words
        spans = [
            (doc_id, *_context_range(chain, 0, margin))
            for doc_id, _, chain in self._others
        ]
        start_rows, end_rows = self._rows_within(spans)
        has_unsettled = self._n_open_before[end_rows] > self._n_open_before[start_rows]
        return [*self._proofs, *compress(self._others, has_unsettled)]

    def _regions(
        self, starts: np.ndarray, ends: np.ndarray, **extra_columns: pa.Array
    ) -> pa.RecordBatch:
        doc_indices, word_starts = np.divmod(starts, 1 << _WORD_BITS)
        columns = dict.fromkeys(
            _CANDIDATE_ARROW_SCHEMA.names, pa.nulls(len(starts))
        ) | {
            "doc_id": self._doc_ids[doc_indices],
            "start": word_starts,
            "end": word_starts + ends - starts,
        }
        return pa.record_batch(columns | extra_columns).cast(_CANDIDATE_ARROW_SCHEMA)

    def _starts_of_runs(self, rows: np.ndarray) -> np.ndarray:
        run_keys = self._places[rows] - np.arange(len(rows))
        return group_start_mask(self._sources[rows], self._diagonals[rows], run_keys)

    def verbatim_regions(self) -> pa.RecordBatch:
        """Return regions that may hold a verbatim passage whose seeds all occur at least 3 times.

        Text that a single run of links identifies as a copy is skipped, since the earlier
        occurrence covers it.
        """
        rows = np.flatnonzero(~self._links["is_pair"])
        lag = self._search.min_words - self._width
        links = self._links.take(rows)
        positions = self._places[rows]
        is_first_occurrence = ~self._leads_back[rows] & (
            links["source_start"] == links["start"]
        )
        run_ids = np.cumsum(self._starts_of_runs(rows) | is_first_occurrence)
        is_all_shared = positions[lag:] - positions[:-lag] == lag
        [selected] = np.nonzero(is_all_shared & (run_ids[lag:] > run_ids[:-lag]))
        starts, rows = positions[selected], rows[selected]
        is_settled = self._n_open_before[rows + lag + 1] == self._n_open_before[rows]
        first_idx, last_idx, _ = groups(
            group_start_mask(starts - np.arange(len(starts)), is_settled)
        )
        ends = starts[last_idx] + self._search.min_words
        return self._regions(
            starts[first_idx], ends, is_settled=pa.array(is_settled[first_idx])
        )

    def crowded_regions(self) -> pa.RecordBatch:
        """Return regions that may hold a passage no chain guarantees, with link runs as anchors.

        The regions cover every ``min_words`` window with at least as many unsettled links as a
        passage's minimum seed count.
        """
        rows = np.flatnonzero(self._is_open)
        min_words = self._search.min_words
        positions = self._places[rows]
        window_ends = positions[self._min_seeds - 1 :] + self._width
        [dense_idx] = np.nonzero(
            window_ends - positions[: len(window_ends)] <= min_words
        )
        doc_offsets = positions[dense_idx] >> _WORD_BITS << _WORD_BITS
        starts = np.maximum(window_ends[dense_idx] - min_words, doc_offsets)
        ends = positions[dense_idx] + min_words
        first_idx, last_idx, _ = groups(starts > np.append(-1, ends)[:-1])
        starts, ends = starts[first_idx], ends[last_idx]

        first_idx, last_idx = np.searchsorted(
            positions, [starts, ends - self._width + 1]
        )
        rows = rows[concat_ranges(first_idx, last_idx - first_idx)]
        region_ids = np.repeat(np.arange(len(starts)), last_idx - first_idx)
        first_idx, last_idx, _ = groups(
            self._starts_of_runs(rows) | group_start_mask(region_ids)
        )
        rows = rows[first_idx]
        region_ids = region_ids[first_idx]
        anchors = np.empty(len(first_idx), ANCHOR_DTYPE)
        anchors["start"] = self._places[rows] - starts[region_ids]
        anchors["end"] = anchors["start"] + last_idx - first_idx + self._width
        for name in ("source_id", "source_start"):
            anchors[name] = self._links[name][rows]
        offsets = np.searchsorted(region_ids, np.arange(len(starts) + 1))
        return self._regions(starts, ends, anchors=to_binary_array(anchors, offsets))


class RegionLinks(_LinkIndex):
    """Index of the links from reseeded regions: anchored words and ``min_words``-word runs."""

    def chains(self) -> Iterator[Chain]:
        """Yield chains of long runs, and of word matches close together on the same diagonal."""
        min_words, min_identity = self._search
        is_selected = np.zeros(len(self._links), bool)
        lengths = self._links["length"]

        # Subsample overlapping long runs: a few cover the same words as all those in between.
        rows = np.flatnonzero(self._leads_back & (lengths == min_words))
        first_idx, last_idx, run_ids = groups(
            group_start_mask(self._places[rows] - np.arange(len(rows)))
        )
        is_selected[
            rows[(np.arange(len(rows)) - first_idx[run_ids]) % min_words == 0]
        ] = True
        is_selected[rows[last_idx]] = True

        rows = np.flatnonzero(self._leads_back & (lengths == 1))
        rows = rows[np.lexsort([self._diagonals[rows], self._sources[rows]])]
        gaps = np.diff(self._places[rows], prepend=0)
        is_close = (gaps > 0) & (gaps <= round(min_words * (1 - min_identity)) + 1)
        is_close &= ~group_start_mask(self._sources[rows], self._diagonals[rows])
        is_selected[rows[is_close | np.roll(is_close, -1)]] = True
        return self._chains(is_selected, lengths == min_words)


def _to_candidate_batch(chains: Iterable[Chain], margin: int) -> pa.RecordBatch:
    """Convert chains to rows with both context ranges, and matches relative to the range starts."""
    rows = []
    for doc_id, source_id, chain in chains:
        (start, end), (source_start, source_end) = (
            _context_range(chain, side, margin) for side in (0, 1)
        )
        matches = np.array(
            [(i - start, j - source_start, n) for i, j, n in chain], np.int32
        )
        span = (doc_id, source_id, start, end, source_start, source_end)
        rows.append(dict(zip(SPAN_COLUMNS, span), matches=matches.tobytes()))
    return pa.RecordBatch.from_pylist(rows, _CANDIDATE_ARROW_SCHEMA)


def text_leads(search: PassageSearch, batches: Batches) -> Batches:
    """Yield chains and regions as ``CANDIDATE_SCHEMA`` rows from bucketed k-mer links."""
    for links in unpack_buckets(batches, LINK_DTYPE):
        links = TextLinks(links, search)
        yield _to_candidate_batch(links.chains(), search.min_words)
        yield links.verbatim_regions()
        yield links.crowded_regions()


def region_leads(search: PassageSearch, batches: Batches) -> Batches:
    """Yield chains as ``CANDIDATE_SCHEMA`` rows from bucketed region links."""
    for links in unpack_buckets(batches, LINK_DTYPE):
        # Double the margin: a passage may span a whole partial copy, and its anchor may be distant.
        yield _to_candidate_batch(
            RegionLinks(links, search).chains(), 2 * search.min_words
        )

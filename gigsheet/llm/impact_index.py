"""An impact-ordered, score-at-a-time index over one shard of integer vectors.

Each dimension is a term, and a vector's component is its posting's impact. Impacts are quantised,
and postings with the same term and impact form a segment. A search adds whole segments to its score
accumulators, largest impacts first. The remaining contribution to a row's score is at most the
query's norm times the norm of the row's unread residual. A query terminates early once that bound
prunes all but a few top-k candidates, which are then rescored exactly in integer arithmetic.
"""

from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple, Self

import numpy as np

from gigsheet.llm.arrays import groups, group_start_mask
from gigsheet.llm.vectors import LONG_MAX

_LEVELS = 32
# Early termination is checked after reading the segments down to each of these impact levels.
_TIERS = (8, 6, 4, 3, 2, 1)
_RESCORE_FRACTION = 1 / 16
# Bounds the rounding error of the float32 accumulators, per dimension, for unit vectors.
_ROUNDING_TOLERANCE = 2.0**-21


class ImpactIndex(NamedTuple):
    """An inverted index whose postings are row indices, grouped into segments.

    Each segment is ``(impact, term, start, end)``, where the last two are offsets in ``postings``.
    ``unread`` holds, per tier and row, an upper bound on the norm of the residual after that tier,
    in units of the quantisation ``step``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    step: float
    segments: np.ndarray
    postings: np.ndarray
    unread: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        """Build an index from one or more vectors."""
        max_abs = np.abs(vectors, dtype=float).max(initial=0)
        norms = np.linalg.norm(vectors, axis=1)
        step = max(1.0, max_abs / _LEVELS)
        impacts = np.rint(scaled := vectors / step).astype(np.int8)
        tolerance = _ROUNDING_TOLERANCE * (vectors.shape[1] + 8) * norms / step
        residuals = (
            scaled - impacts * (np.abs(impacts) >= min_impact) for min_impact in _TIERS
        )
        residual_bounds = np.float32(
            [np.linalg.norm(r, axis=1) + tolerance for r in residuals]
        )

        rows, terms = np.nonzero(impacts)
        values = impacts[rows, terms]
        order = np.lexsort((terms, values, -np.abs(values)))
        rows = rows[order]
        terms = terms[order]
        values = values[order]
        first_idx, last_idx, _ = groups(group_start_mask(values, terms))
        segments = np.stack(
            [values[first_idx], terms[first_idx], first_idx, last_idx + 1], axis=1
        )
        postings = rows.astype(np.min_scalar_type(len(ids)))
        vectors = vectors.astype(np.int16 if max_abs < 1 << 15 else np.int64)
        return cls(ids, vectors, norms, step, segments, postings, residual_bounds)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize an index written by :meth:`to_bytes`."""
        return cls(**np.load(BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the index in NumPy's ``.npz`` format."""
        np.savez(buffer := BytesIO(), **self._asdict())
        return buffer.getvalue()

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield ``(query index, top-k candidate rows, number of postings read)`` for each query.

        ``thresholds`` are scores that k rows in other shards are known to reach. A query is skipped
        without reading any postings if no row here has a large enough norm to reach its threshold.
        """
        query_norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
        thresholds = thresholds / (query_norms * self.step)
        thresholds = (thresholds - _ROUNDING_TOLERANCE * np.abs(thresholds)).astype(
            np.float32
        )
        [active] = np.nonzero(thresholds <= self.lengths.max() / self.step)
        weights = np.ascontiguousarray(
            (queries / query_norms[:, None])[active].T, np.float32
        )
        scores = np.where(
            self.ids[:, None] == query_ids[active], *np.float32(["-inf", 0])
        )
        max_candidates = k + _RESCORE_FRACTION * len(self.ids)
        kth = max(0, len(self.ids) - k)
        tier_ends = np.searchsorted(
            -np.abs(self.segments[:, 0]), np.negative(_TIERS), "right"
        )
        tiers = zip(_TIERS, np.split(self.segments, tier_ends), self.unread)
        n_read = 0
        for min_impact, segments, residual_bounds in tiers:
            if not len(active):
                return
            for impact, term, start, n_read in segments.tolist():
                scores[self.postings[start:n_read]] += impact * weights[term]
            kth_lower_bound = np.partition(scores.T - residual_bounds, kth)[:, kth]
            is_candidate = scores + residual_bounds[:, None] >= np.maximum(
                kth_lower_bound, thresholds[active]
            )
            is_candidate &= np.isfinite(scores)
            is_done = (is_candidate.sum(axis=0) <= max_candidates) | (
                min_impact == _TIERS[-1]
            )
            for query_idx, row_mask in zip(
                active[is_done].tolist(), is_candidate.T[is_done]
            ):
                yield query_idx, np.flatnonzero(row_mask), n_read
            active = active[~is_done]
            scores = scores.compress(~is_done, 1)
            weights = weights.compress(~is_done, 1)

    def rescore(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top k among the given rows."""
        ids, vectors = self.ids[rows], self.vectors[rows]
        if np.linalg.norm(query) * self.lengths[rows].max(initial=0) < LONG_MAX / 2:
            scores = vectors @ query
        else:
            bigint_scores = vectors.astype(object) @ query.astype(object)
            scores = np.clip(bigint_scores, -LONG_MAX, LONG_MAX).astype(np.int64)
        top_idx = np.lexsort((ids, -scores))[:k]
        return ids[top_idx], scores[top_idx]

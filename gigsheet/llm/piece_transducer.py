"""SentencePiece tokenization using a weighted finite-state transducer from characters to ids.

States are the nodes of a trie over the vocabulary. Each node that completes a piece has an arc back
to the root that emits the piece id; out-of-vocabulary characters have an arc that emits their bytes.
Weights use the tropical semiring: they are summed along a path, and the shortest path is selected.

A unigram piece is weighted by its negative log probability. A BPE piece has weight one, or infinite
weight if BPE would merge across its boundary with the previous piece. Exactly one path then has a
finite weight, and it matches the BPE segmentation.

User-defined pieces have near-zero weight in a unigram model. In a BPE model, their leftmost-longest
matches are forced arcs that every path must take.
"""

import re
from itertools import pairwise

import numpy as np
import pandas as pd

from gigsheet.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from gigsheet.llm.piece_model import BYTE, NORMAL, UNKNOWN, USER_DEFINED, PieceModel

_ROOT = 0
_UNKNOWN_PENALTY = 10
_USER_DEFINED_COST = 0.1
_PAIR_CACHE_SIZE = 1 << 21
# With fewer segments than this, a vectorized step is slower than searching each one separately.
_MIN_VECTORIZED_INPUTS = 48
_MIN_ALONE = 256
_BLOCK = 1 << 13


class _MergeOrder:
    """Determines which pieces can be adjacent in a BPE segmentation."""

    def __init__(self, states: dict[str, int], costs: dict[str, float]):
        self._n_states = len(states) + 1
        self._first_step = np.zeros(self._n_states, np.int64)
        self.is_reachable = np.ones(self._n_states, bool)
        # Each step stores a partially merged piece's first and last parts and its next merge cost.
        steps, merge_costs = [(_ROOT, _ROOT, np.inf)], {}
        for text in (text for text in states if text in costs or len(text) == 1):
            self._first_step[states[text]] = len(steps)
            parts = list(text)
            while True:
                merges = (
                    (costs.get(a + b, np.inf), i)
                    for i, (a, b) in enumerate(pairwise(parts))
                )
                cost, i = min(merges, default=(np.inf, 0))
                steps.append((states[parts[0]], states[parts[-1]], cost))
                if cost == np.inf:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.is_reachable[states[text]] = len(parts) == 1
            for left, right in ((text[:i], text[i:]) for i in range(1, len(text))):
                if right in states:
                    merge_costs[states[left] * self._n_states + states[right]] = costs[
                        text
                    ]
        self._first_part, self._last_part, self._next_cost = map(np.array, zip(*steps))
        self._joins = pd.Index(list(merge_costs), np.int64)
        self._join_costs = np.array([*merge_costs.values(), np.inf])
        self._answers = None

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in order; return True where none crosses the boundary."""
        is_allowed = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        i = self._first_step[left]
        j = self._first_step[right]
        while len(active_pairs):
            boundary_keys = self._last_part[i] * self._n_states + self._first_part[j]
            cross_cost = self._join_costs[self._joins.get_indexer(boundary_keys)]
            left_cost = self._next_cost[i]
            right_cost = self._next_cost[j]
            is_merged = (cross_cost < left_cost) & (cross_cost <= right_cost)
            is_allowed[active_pairs[is_merged]] = False
            is_active = ~is_merged & (np.minimum(left_cost, right_cost) < np.inf)
            i = (i + (left_cost <= right_cost))[is_active]
            j = (j + (left_cost > right_cost))[is_active]
            active_pairs = active_pairs[is_active]
        return is_allowed

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each right piece can follow its left piece, caching recent results."""
        if self._answers is None:
            self._answers = np.full(_PAIR_CACHE_SIZE, -1)
        pairs = left * self._n_states + right
        slots = mix64(pairs.view(np.uint64)).view(np.int64) & (_PAIR_CACHE_SIZE - 1)
        entries = self._answers[slots]
        if (is_miss := entries >> 1 != pairs).any():
            inverse, missed_pairs = pd.factorize(pairs[is_miss])
            new_entries = missed_pairs << 1 | self._replay(
                *np.divmod(missed_pairs, self._n_states)
            )
            entries[is_miss] = self._answers[slots[is_miss]] = new_entries[inverse]
        return entries & 1 == 1


class PieceTransducer:
    """Composes a batch of normalised inputs with the vocabulary, one character per step."""

    def __init__(self, model: PieceModel):
        def get_piece_ids(kind: int) -> dict[str, int]:
            return {
                piece.text: i
                for i, piece in enumerate(model.pieces)
                if piece.kind == kind
            }

        ids, byte_ids, user_ids = (
            get_piece_ids(NORMAL),
            get_piece_ids(BYTE),
            get_piece_ids(USER_DEFINED),
        )
        costs = {text: -model.pieces[i].score for text, i in ids.items()}
        unknown_cost = max(costs.values()) + _UNKNOWN_PENALTY
        self._forced_ids = user_ids if model.is_bpe else {}
        if not model.is_bpe:
            ids, costs = ids | user_ids, costs | dict.fromkeys(
                user_ids, _USER_DEFINED_COST
            )
        (self._unknown_id,) = get_piece_ids(UNKNOWN).values()
        self._byte_ids = np.array(
            [byte_ids[text] for text in sorted(byte_ids)], np.int32
        )

        states = {"": _ROOT}
        for text in ids:
            for prefix in (*text, *(text[:end] for end in range(2, len(text) + 1))):
                states.setdefault(prefix, len(states))
        # Arc i leads to state i. An extra last state represents all out-of-vocabulary characters.
        arcs = (states[text[:-1]] << 21 | ord(text[-1]) for text in states if text)
        self._arcs = pd.Index([-1, *arcs], np.int64)
        self._stranger = len(states)

        weights = [
            costs.get(text, unknown_cost if len(text) == 1 else np.inf)
            for text in states
        ]
        self._weights = np.array([*weights, unknown_cost])
        self._outputs = np.array(
            [ids.get(t, self._unknown_id) for t in (*states, None)], np.int32
        )
        self._merge_order = _MergeOrder(states, costs) if model.is_bpe else None
        if self._merge_order:
            is_final = np.isfinite(self._weights) & self._merge_order.is_reachable
            self._weights = np.where(is_final, 1, np.inf)
        bigrams = {ord(a) << 21 | ord(b) for text in ids for a, b in pairwise(text)}
        self._bonds = pd.Index(sorted(bigrams), np.int64)
        self._longest = max(map(len, ids))

    def _lattice(self, code_points: np.ndarray) -> np.ndarray:
        """Return the start, end and state of every matching piece, sorted by end, then start."""
        starts = ends = np.arange(len(code_points))
        states, pieces = np.full_like(starts, _ROOT), []
        while len(starts):
            states = self._arcs.get_indexer(states << 21 | code_points[ends])
            states[(states < 0) & (starts == ends)] = self._stranger
            paths = np.stack([starts, ends + 1, states])[:, states >= 0]
            pieces.append(paths[:, self._weights[paths[2]] < np.inf])
            starts, ends, states = paths[:, paths[1] < len(code_points)]
        pieces = np.concatenate(pieces[::-1], axis=1)
        return pieces[:, np.argsort(pieces[1], kind="stable")]

    def _search_alone(self, code_points: np.ndarray) -> np.ndarray:
        """Compute the result of :meth:`_lightest_arcs` for one long segment, block by block.

        Each block's lattice and allowed transitions are vectorized. A block overlaps the previous
        one by twice the maximum piece length and reuses its weights and backpointers there.
        """
        best_arcs = np.empty((2, len(code_points)), np.int64)
        overlap = 2 * self._longest
        # For each character boundary: the minimum path weight, and the rank (shortest first) of
        # the piece ending there that achieves it.
        weights, backpointers = [0.0], [0]
        for block_start in range(0, len(code_points), _BLOCK):
            weights = weights[-overlap - 1 :]
            backpointers = backpointers[-overlap - 1 :]
            n_overlap = len(weights) - 1
            block = code_points[block_start - n_overlap : block_start + _BLOCK]
            starts, ends, states = lattice = self._lattice(block)
            n_ending = np.bincount(ends)
            shortest_idx = np.cumsum(n_ending) - 1
            starts, ends, new_states = lattice[:, ends > n_overlap]

            n_prev = np.maximum(n_ending[starts], 1)
            is_allowed = np.ones(n_prev.sum(), bool)
            if self._merge_order:
                prev_states = np.append(states, _ROOT)[
                    -concat_ranges(-shortest_idx[starts], n_prev)
                ]
                is_allowed = self._merge_order.allows(
                    prev_states, np.repeat(new_states, n_prev)
                )
            ranks = shortest_idx[ends] - np.arange(
                len(states) - len(new_states), len(states)
            )
            arcs = (
                starts,
                ends,
                ranks,
                self._weights[new_states],
                lengths_to_offsets(n_prev),
            )
            weights += [np.inf] * (len(block) - n_overlap)
            backpointers += [0] * (len(block) - n_overlap)
            is_allowed = is_allowed.tobytes()
            for start, end, rank, weight, offset in zip(
                *(column.tolist() for column in arcs)
            ):
                if (
                    is_allowed[offset + backpointers[start]]
                    and weights[start] + weight < weights[end]
                ):
                    weights[end], backpointers[end] = weights[start] + weight, rank

            starts, _, states = lattice[
                :, (shortest_idx - backpointers)[n_overlap + 1 :]
            ]
            best_arcs[:, block_start : block_start + _BLOCK] = (
                states,
                starts + block_start - n_overlap,
            )
        return best_arcs

    def _lightest_arcs(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the state and start of the last piece on the shortest path to each character."""
        weight_at = np.full(len(code_points), np.inf)
        state_at, start_at = np.zeros((2, len(code_points)), np.int64)
        boundaries = np.flatnonzero(is_boundary)
        sizes = np.diff(boundaries)
        is_long = sizes > np.sort(sizes)[:-_MIN_VECTORIZED_INPUTS].max(
            initial=_MIN_ALONE
        )
        for start, end in zip(
            boundaries[:-1][is_long].tolist(), boundaries[1:][is_long].tolist()
        ):
            state_at[start:end], start_at[start:end] = self._search_alone(
                code_points[start:end]
            )
            start_at[start:end] += start

        frontier = boundaries[:-1][~is_long]
        starts = positions = states = frontier[:0]
        while len(frontier):
            # Extend partial matches and start a new match at the next character of each segment.
            starts = np.concatenate([starts, frontier])
            positions = np.concatenate([positions, frontier])
            states = np.concatenate([states, np.full_like(frontier, _ROOT)])
            states = self._arcs.get_indexer(states << 21 | code_points[positions])
            states[(states < 0) & (starts == positions)] = self._stranger

            # Reverse the order so that the longest piece is written last and wins ties.
            final = np.flatnonzero((states >= 0) & (self._weights[states] < np.inf))[
                ::-1
            ]
            start = starts[final]
            end = positions[final]
            state = states[final]
            is_first = is_boundary[start]
            weight = np.where(is_first, 0, weight_at[start - 1]) + self._weights[state]
            if self._merge_order:
                prev_state = np.where(is_first, _ROOT, state_at[start - 1])
                weight[~self._merge_order.allows(prev_state, state)] = np.inf
            np.minimum.at(weight_at, end, weight)
            best = np.flatnonzero(weight == weight_at[end])
            state_at[end[best]], start_at[end[best]] = state[best], start[best]

            active = np.flatnonzero((states >= 0) & ~is_boundary[positions + 1])
            starts = starts[active]
            positions = positions[active] + 1
            states = states[active]
            frontier = frontier[~is_boundary[frontier + 1]] + 1
        return state_at, start_at

    def _forced_arcs(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts, lengths and ids of the arcs that every path must take."""
        arcs = []
        if self._forced_ids:
            longest_first = sorted(self._forced_ids, key=len, reverse=True)
            finditer = re.compile("|".join(map(re.escape, longest_first))).finditer
            text = code_points.tobytes().decode("utf-32-le")
            matches = (
                match
                for bounds in pairwise(offsets.tolist())
                for match in finditer(text, *bounds)
            )
            arcs = [
                (match.start(), len(match[0]), self._forced_ids[match[0]])
                for match in matches
            ]
        return np.array(arcs, np.int64).reshape(-1, 3).T

    def shortest_paths(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the ids on the shortest path for each range of code points, and their offsets."""
        # Split at character bigrams that occur in no piece, since every path has a boundary there.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._bonds.get_indexer(
                code_points[:-1].astype(np.int64) << 21 | code_points[1:]
            )
            < 0
        )
        forced_starts, forced_lengths, forced_ids = self._forced_arcs(
            code_points, offsets
        )
        is_boundary[offsets] = is_boundary[
            concat_ranges(forced_starts, forced_lengths + 1)
        ] = True
        state_at, start_at = self._lightest_arcs(code_points, is_boundary)

        is_end = np.zeros(len(code_points), bool)
        ends = np.flatnonzero(is_boundary[1:])
        while len(ends):
            is_end[ends] = True
            ends = start_at[ends][~is_boundary[start_at[ends]]] - 1
        is_end[concat_ranges(forced_starts, forced_lengths - 1)] = False
        ends = np.flatnonzero(is_end)
        ids = self._outputs[state_at[ends]]
        offsets = np.searchsorted(ends, offsets)
        ids[np.searchsorted(ends, forced_starts)] = forced_ids
        return self._fall_back(ids, offsets, code_points[ends])

    def _fall_back(
        self, ids: np.ndarray, offsets: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters; without byte pieces, emit one id per run."""
        is_unknown = ids == self._unknown_id
        counts = np.ones(len(ids), np.int64)
        if not len(self._byte_ids):
            counts[1:] = ~(is_unknown[1:] & is_unknown[:-1])
            counts[offsets[:-1]] = 1
            return np.repeat(ids, counts), lengths_to_offsets(counts)[offsets]
        utf8_chars = [
            chr(code_point).encode() for code_point in code_points[is_unknown].tolist()
        ]
        counts[is_unknown] = [len(char_bytes) for char_bytes in utf8_chars]
        ids = np.repeat(ids, counts)
        positions = lengths_to_offsets(counts)
        byte_positions = concat_ranges(positions[:-1][is_unknown], counts[is_unknown])
        ids[byte_positions] = self._byte_ids[
            np.frombuffer(b"".join(utf8_chars), np.uint8)
        ]
        return ids, positions[offsets]

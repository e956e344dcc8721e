"""A SentencePiece normaliser, compiled to the first transducers of the encoding cascade.

The transducers map characters, collapse whitespace and mark word starts. Each accepts every input
along exactly one zero-weight path, so composing it with a text yields another linear automaton.
Texts are represented as UTF-8 bytes plus offsets, and the word marker is emitted as a space.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from gigsheet.llm.arrays import get_bytes_and_offsets, lengths_to_offsets, concat_ranges
from gigsheet.llm.piece_model import USER_DEFINED, PieceModel

WORD_MARK = "▁"
_SPACE = 0x20

TextBuffers = tuple[np.ndarray, np.ndarray]


def _parse_character_map(character_map: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield the rules of a serialized character map (a double-array trie, then replacements)."""
    trie_size = int.from_bytes(character_map[:4], "little")
    units = np.frombuffer(character_map, "<u4", trie_size // 4, 4).tolist()
    # Each unit packs an arc's byte label, an end-of-rule flag, and the offset of its target's arcs.
    targets = [
        i ^ (unit >> 10 << (8 if unit & 0x200 else 0)) for i, unit in enumerate(units)
    ]
    arcs = defaultdict(list)
    for i, unit in enumerate(units):
        if unit & 0xFF and not unit >> 31:
            arcs[i ^ unit & 0xFF].append(
                (bytes([unit & 0xFF]), unit & 0x100, targets[i])
            )
    queue = [(b"", targets[0])]
    for prefix, state in queue:
        for byte, is_final, target in arcs[state]:
            queue.append((prefix + byte, target))
            if is_final:
                start = 4 + trie_size + (units[target] & 0x7FFFFFFF)
                yield prefix + byte, character_map[
                    start : character_map.index(0, start)
                ]


class _TrieRewriter:
    """A transducer that replaces leftmost-longest matches of a set of byte patterns.

    Its states are the nodes of the pattern trie. Each final state has an arc back to the root that
    emits the replacement, and a self-loop at the root copies all other bytes.
    """

    def __init__(self, rules: dict[bytes, bytes]):
        prefixes = dict.fromkeys(
            text[:end] for text in rules for end in range(len(text) + 1)
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # Arc i leads to state i.
        self._arcs = pd.Index(
            [-1, *(states[text[:-1]] << 8 | text[-1] for text in states if text)]
        )
        self._leaves_root = np.array([bytes([byte]) in states for byte in range(256)])
        self._is_final = np.array([text in rules for text in states])
        self._outputs = pa.array(
            [rules.get(text, b"") for text in states], pa.large_binary()
        )

    def _longest_paths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start, end and final state of the longest match at each matching position."""
        starts = positions = np.flatnonzero(self._leaves_root[data])
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        active = np.arange(len(starts))
        ends, final_states, states = np.zeros((3, len(starts)), np.int64)
        while len(active):
            states = self._arcs.get_indexer(states << 8 | data[positions])
            positions = positions + 1
            is_final = (states >= 0) & self._is_final[states]
            ends[active[is_final]], final_states[active[is_final]] = (
                positions[is_final],
                states[is_final],
            )
            can_extend = (states >= 0) & (positions < text_ends[active])
            active = active[can_extend]
            positions = positions[can_extend]
            states = states[can_extend]
        return np.stack([starts, ends, final_states])[:, final_states > 0]

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> TextBuffers:
        starts, ends, _ = matches = self._longest_paths(data, offsets)
        is_selected = np.ones(len(starts), bool)
        next_match = np.searchsorted(starts, ends)
        for i in np.flatnonzero(ends[:-1] > starts[1:]).tolist():
            if is_selected[i]:
                is_selected[i + 1 : next_match[i]] = False
        starts, ends, final_states = matches[:, is_selected]
        replacements, replacement_offsets = get_bytes_and_offsets(
            self._outputs.take(final_states)
        )
        n_read = ends - starts
        n_written = np.diff(replacement_offsets)
        insert_idx = np.repeat(starts - lengths_to_offsets(n_read)[:-1], n_written)
        shifts = lengths_to_offsets(n_written - n_read)[
            np.searchsorted(starts, offsets)
        ]
        return (
            np.insert(
                np.delete(data, concat_ranges(starts, n_read)), insert_idx, replacements
            ),
            offsets + shifts,
        )


def _delete_bytes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> TextBuffers:
    return np.delete(data, positions), offsets - np.searchsorted(positions, offsets)


def _collapse_spaces(data: np.ndarray, offsets: np.ndarray) -> TextBuffers:
    """Remove leading spaces and collapse runs of spaces, as a two-state transducer."""
    skips_space = np.append(True, data == _SPACE)
    skips_space[offsets] = True
    return _delete_bytes(
        data, offsets, np.flatnonzero(skips_space[:-1] & (data == _SPACE))
    )


def _trim_trailing_spaces(data: np.ndarray, offsets: np.ndarray) -> TextBuffers:
    """Remove trailing spaces from each text."""
    run_starts = np.append(
        0, np.flatnonzero((data[:-1] != _SPACE) & (data[1:] == _SPACE)) + 1
    )
    [rows] = np.nonzero(np.diff(offsets))
    rows = rows[data[offsets[rows + 1] - 1] == _SPACE]
    ends = offsets[rows + 1]
    starts = np.maximum(
        run_starts[np.searchsorted(run_starts, ends) - 1], offsets[rows]
    )
    return _delete_bytes(data, offsets, concat_ranges(starts, ends - starts))


class Normaliser:
    """A cascade of normalisation transducers built from a model's settings."""

    def __init__(self, model: PieceModel):
        self._adds_prefix = model.adds_prefix
        self._squeezes = model.squeezes_blanks
        replace_markers = _TrieRewriter({WORD_MARK.encode(): b" "})
        self._cascade = (
            [_collapse_spaces, replace_markers, _trim_trailing_spaces]
            if model.squeezes_blanks
            else [replace_markers]
        )
        if model.character_map:
            user_symbols = tuple(
                text.encode() for text, _, kind in model.pieces if kind == USER_DEFINED
            )
            char_rules = _parse_character_map(model.character_map)
            rules = {
                text: output
                for text, output in char_rules
                if not text.startswith(user_symbols)
            }
            self._cascade.insert(
                0, _TrieRewriter(rules | dict(zip(user_symbols, user_symbols)))
            )

    def compose(self, data: np.ndarray, offsets: np.ndarray) -> TextBuffers:
        """Normalise valid UTF-8 texts by applying each transducer in the cascade."""
        input_offsets = offsets
        for transducer in self._cascade:
            data, offsets = transducer(data, offsets)
        # Prepend the word marker (SentencePiece's dummy prefix), unless the text is empty.
        needs_prefix = (
            np.diff(offsets if self._squeezes else input_offsets) > 0
        ) & self._adds_prefix
        return np.insert(
            data, offsets[:-1][needs_prefix], _SPACE
        ), offsets + lengths_to_offsets(needs_prefix)

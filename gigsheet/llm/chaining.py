"""Chain the seed matches between two documents and extend the chains into aligned passages.

A match is ``(start, source_start, length)`` and a passage is ``(start, end, source_start,
source_end, identity)``. Offsets and lengths are measured in words.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np

Match = tuple[int, int, int]
Passage = tuple[int, int, int, int, float]

# Chaining penalty per skipped word in either document. A matched word scores 1.
GAP_COST = 0.1
# Chains are split at gaps longer than this many words, and the parts are aligned separately.
MAX_GAP = 100
# X-drop threshold: an alignment stops once its score falls this far below its maximum.
_MAX_SCORE_DROP = MAX_GAP / 4
# A word that occurs nowhere else in either text is unlikely to match by chance, so its match
# offsets this many edits.
_RARE_WORD_WEIGHT = 4


class _PrefixMaxTree:
    """Fenwick tree for prefix maximum queries on ``(value, match index)``, keyed by 0-based rank."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def put(self, rank: int, entry: tuple[float, int]) -> None:
        node = rank + 1
        while node < len(self._nodes) and self._nodes[node] < entry:
            self._nodes[node] = entry
            node += node & -node

    def best_below(self, rank: int) -> tuple[float, int]:
        best = self._nodes[0]
        while rank:
            best = max(best, self._nodes[rank])
            rank &= rank - 1
        return best


def merge_matches(matches: Iterable[Match]) -> list[Match]:
    """Merge overlapping or adjacent matches on the same diagonal and return them sorted."""
    merged, last_by_diagonal = [], {}
    for start, source_start, length in sorted(matches):
        prev_match = last_by_diagonal.get(start - source_start)
        if prev_match and start <= prev_match[0] + prev_match[2]:
            prev_match[2] = max(prev_match[2], start + length - prev_match[0])
        else:
            merged.append([start, source_start, length])
            last_by_diagonal[start - source_start] = merged[-1]
    return list(map(tuple, merged))


def _count_gap_edits(prev_match: Match, next_match: Match) -> int:
    return (
        max(next_match[0] - prev_match[0], next_match[1] - prev_match[1])
        - prev_match[2]
    )


def find_collinear_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Group sorted matches into chains that advance in both documents, highest score first.

    The gap cost is linear, so it separates into one term for each of the two matches. Finding the
    best predecessor is then a prefix maximum query over the matches that have already ended, keyed
    by their end offset in the source.
    """
    source_ends = sorted({source_start + length for _, source_start, length in matches})
    pending = sorted(
        ((t + n, s + n, i) for i, (t, s, n) in enumerate(matches)), reverse=True
    )
    tree = _PrefixMaxTree(len(source_ends))
    scores = []
    parents = []
    for start, source_start, length in matches:
        while pending[-1][0] <= start:
            end, source_end, i = pending.pop()
            adjusted_score = scores[i] + GAP_COST * (end + source_end)
            tree.put(bisect_left(source_ends, source_end), (adjusted_score, i))
        adjusted_score, parent = tree.best_below(
            bisect_right(source_ends, source_start)
        )
        prefix_score = adjusted_score - GAP_COST * (start + source_start)
        scores.append(length + max(prefix_score, 0))
        parents.append(parent if prefix_score > 0 else None)

    unused = set(range(len(matches)))
    for i in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while i in unused and (
            not chain or _count_gap_edits(matches[i], chain[-1]) <= MAX_GAP
        ):
            unused.remove(i)
            chain.append(matches[i])
            i = parents[i]
        if chain:
            yield chain[::-1]


def _longest_common_subsequence(
    words: Sequence[int], source: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the index pairs of an LCS, computed with bit-parallel dynamic programming."""
    masks, all_ones = {}, (1 << len(source)) - 1
    for j, word in enumerate(source):
        masks[word] = masks.get(word, 0) | 1 << j
    rows = [all_ones]
    for word in words:
        matched = rows[-1] & masks.get(word, 0)
        rows.append(((rows[-1] + matched) | (rows[-1] - matched)) & all_ones)
    index_pairs, i, j = [], len(words), len(source)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif rows[i := i - 1] >> (j - 1) & 1:
            index_pairs.append((i, j := j - 1))
    return index_pairs[::-1]


def _extend_matches(
    words: Sequence[int], source: Sequence[int], chain: Iterable[Match]
) -> list[Match]:
    """Verify each seed match against the words and extend it to a maximal exact match."""
    extended, end_by_diagonal = [], {}
    for start, source_start, length in chain:
        shift, end = source_start - start, start + length
        if (
            end <= end_by_diagonal.get(shift, 0)
            or words[start:end] != source[start + shift : end + shift]
        ):
            continue
        min_start = max(0, -shift)
        max_end = min(len(words), len(source) - shift)
        while start > min_start and words[start - 1] == source[start + shift - 1]:
            start -= 1
        while end < max_end and words[end] == source[end + shift]:
            end += 1
        extended.append((start, start + shift, end - start))
        end_by_diagonal[shift] = end
    return extended


def _word_weights(words: Sequence[int], source: Sequence[int]) -> np.ndarray:
    """Return the match score of each word, weighting rare words higher."""
    all_words = np.sort(np.concatenate([words, source]))
    counts = np.searchsorted(all_words, words, "right") - np.searchsorted(
        all_words, words
    )
    return np.where(counts <= 2, _RARE_WORD_WEIGHT, 1)


def _best_extension(
    words: Sequence[int], source: Sequence[int], weights: np.ndarray
) -> list[tuple[int, int]]:
    """Return the matched index pairs of the best alignment anchored at the start of both sequences.

    A match scores its word's weight and an edit costs 1. A longest common subsequence is unsuitable
    here because it would drop a passage's last few words in favor of distant spurious matches.
    """
    if not words or not source:
        return []
    pair_scores = np.where(np.equal.outer(words, source), weights[:, None], -1)
    # Upper bound on the gain from each row onward: assume every word present in the source matches.
    upper_bounds = np.append(0, pair_scores.max(axis=1).cumsum())
    max_gains = (
        np.maximum.accumulate(upper_bounds[:0:-1])[::-1] - upper_bounds[:-1]
    ).tolist()
    columns, j = np.arange(len(source) + 1), 0
    rows, best = [-columns], (0, 0, 0)
    for i, (row_scores, max_gain) in enumerate(zip(pair_scores, max_gains), 1):
        if rows[-1][j] + max_gain < best[0] or rows[-1][j] <= best[0] - _MAX_SCORE_DROP:
            break
        row = rows[-1] - 1
        np.maximum(row[1:], rows[-1][:-1] + row_scores, out=row[1:])
        rows.append(row := np.maximum.accumulate(row + columns) - columns)
        j = int(row.argmax())
        best = max(best, (row[j], i, j))
    index_pairs, (_, i, j) = [], best
    while i and j:
        if rows[i][j] == rows[i - 1][j - 1] + pair_scores[i - 1, j - 1]:
            i, j = i - 1, j - 1
            if pair_scores[i, j] > 0:
                index_pairs.append((i, j))
        elif rows[i][j] == rows[i - 1][j] - 1:
            i -= 1
        else:
            j -= 1
    return index_pairs[::-1]


def _fill_gaps(
    words: Sequence[int],
    source: Sequence[int],
    weights: np.ndarray,
    exact_matches: list[Match],
) -> list[Match]:
    """Align the gaps between exact matches and extend both ends to maximize the score."""
    if not exact_matches:
        return []
    i, j, _ = exact_matches[0]
    left_extension = _best_extension(
        words[:i][::-1], source[:j][::-1], weights[:i][::-1]
    )
    blocks = [(i - 1 - x, j - 1 - y, 1) for x, y in reversed(left_extension)]
    for start, source_start, length in exact_matches:
        overlap = max(i - start, j - source_start, 0)
        if overlap < length:
            gap_pairs = _longest_common_subsequence(
                words[i:start], source[j:source_start]
            )
            blocks += [(i + x, j + y, 1) for x, y in gap_pairs]
            blocks.append((start + overlap, source_start + overlap, length - overlap))
            i, j = start + length, source_start + length
    right_extension = _best_extension(words[i:], source[j:], weights[i:])
    return blocks + [(i + x, j + y, 1) for x, y in right_extension]


def _split_into_segments(
    blocks: list[Match], block_scores: Sequence[int]
) -> Iterator[list[Match]]:
    """Split an alignment into segments, each ending at the last maximum of its running score."""
    first = 0
    while first < len(blocks):
        score = best_score = block_scores[first]
        last = first
        for i in range(first + 1, len(blocks)):
            score -= _count_gap_edits(blocks[i - 1], blocks[i])
            if score < max(0, best_score - _MAX_SCORE_DROP):
                break
            if (score := score + block_scores[i]) >= best_score:
                best_score, last = score, i
        yield blocks[first : last + 1]
        first = last + 1


def _span_length(segment: list[Match]) -> int:
    return segment[-1][0] + segment[-1][2] - segment[0][0]


def _to_passage(segment: list[Match]) -> Passage:
    (start, source_start, _), (last_start, last_source_start, length) = (
        segment[0],
        segment[-1],
    )
    n_matched = sum(block[2] for block in segment)
    identity = n_matched / (
        n_matched + sum(_count_gap_edits(*pair) for pair in pairwise(segment))
    )
    return (
        start,
        last_start + length,
        source_start,
        last_source_start + length,
        identity,
    )


def _find_similar_parts(
    segment: list[Match], min_words: int, min_identity: float
) -> list[list[Match]]:
    """Return a small set of subsegments that meet both thresholds and cover all others that do."""
    # A subsegment meets min_identity if the prefix sum at its end is at least that at its start.
    start_sums, end_sums = [], []
    for i, block in enumerate(segment):
        start_sums.append(
            end_sums[-1] - min_identity * _count_gap_edits(segment[i - 1], block)
            if i
            else 0.0
        )
        end_sums.append(start_sums[-1] + (1 - min_identity) * block[2])
    suffix_maxima = list(accumulate(reversed(end_sums), max))
    spans = []
    for first, start_sum in enumerate(start_sums):
        last = len(segment) - 1 - bisect_left(suffix_maxima, start_sum - 1e-6)
        n_words = _span_length([segment[first], segment[last]])
        if n_words >= min_words and (not spans or last > spans[-1][1]):
            if len(spans) > 1 and first <= spans[-2][1]:
                spans.pop()
            spans.append((first, last))
    return [segment[first : last + 1] for first, last in spans]


def _extract_passages(
    blocks: list[Match],
    block_scores: Sequence[int],
    min_words: int,
    min_identity: float,
) -> list[Passage]:
    segments = (
        seg
        for seg in _split_into_segments(blocks, block_scores)
        if _span_length(seg) >= min_words
    )
    return [
        _to_passage(p)
        for seg in segments
        for p in _find_similar_parts(seg, min_words, min_identity)
    ]


def find_guaranteed_passages(
    chain: list[Match], min_words: int, min_identity: float
) -> list[Passage]:
    """Return the passages of a chain that qualify even if no word in its gaps matches."""
    return _extract_passages(
        chain, [length for *_, length in chain], min_words, min_identity
    )


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: Iterable[Match],
    min_words: int,
    min_identity: float,
) -> list[Passage]:
    """Align a chain and return all passages that meet ``min_words`` and ``min_identity``.

    Identity is ``matches / (matches + edits)``. An alignment ends where further matches no longer
    offset the preceding edits, so a spurious match on a common word cannot push a short quote over
    the length threshold. Every verbatim span of at least ``min_words`` words that contains one of
    the chain's matches is covered by a passage.
    """
    weights = _word_weights(words, source)
    words = np.asarray(words).tolist()
    source = np.asarray(source).tolist()
    exact_matches = _extend_matches(words, source, chain)
    blocks = _fill_gaps(words, source, weights, exact_matches)
    cum_weights = [0, *weights.cumsum().tolist()]
    block_scores = [
        cum_weights[start + length] - cum_weights[start] for start, _, length in blocks
    ]
    passages = _extract_passages(blocks, block_scores, min_words, min_identity)
    for start, source_start, length in exact_matches:
        if length >= min_words and not any(
            p[0] <= start <= p[1] - length for p in passages
        ):
            passages.append(_to_passage([(start, source_start, length)]))
    return passages

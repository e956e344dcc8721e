"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

In each step, tasks reassign a subset of the units to the classes that increase the likelihood most
(Kneser and Ney, 1993). The other units stay fixed to prevent oscillation (Uszkoreit and Brants,
2008). Head classes are broadcast. Tail classes are stored in a table, which is joined to the tail
bigrams whenever it changes; see :mod:`gigsheet.llm.bigrams` for definitions of head and tail. Only
the head classes and the class transition counts are collected to the driver.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from gigsheet.llm.arrays import Batches, chunks, group_start_mask
from gigsheet.llm.bigrams import (
    NEIGHBOURS_SCHEMA,
    SIDES,
    add_up,
    counts_by_class,
    decode_entries,
    pair_rows,
    sum_neighbours,
    map_neighbours_to_classes,
)
from gigsheet.operators.joins import lookup
from gigsheet.sources.scratch import ScratchFolder

_HEAD_STEPS = 3
# Tail updates start once a sweep's change falls below this multiple of the tolerance.
_CONVERGENCE_FACTOR = 4
# Consecutive unit IDs share a partition, so the most frequent words are reassigned sequentially.
_UNITS_PER_CHUNK = 512
# Each task reassigns units in mini-batches that cover about this fraction of the corpus.
_MOVE_BATCH_FRACTION = 1e-3
_MAX_MOVE_BATCH_SIZE = 256


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood, per token."""
    total = _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()
    return total / max(transitions.sum(), 1)


def _compute_one_sided_gains(
    counts: np.ndarray,
    forward: np.ndarray,
    reverse: np.ndarray,
    current_classes: np.ndarray,
) -> np.ndarray:
    """Compute the off-diagonal gain from adding each unit's bigrams to each row of ``counts``."""
    units, cols = np.nonzero(forward)
    n = forward[units, cols]
    entry_idx = np.arange(len(units))
    # Most units are rare words, so deduplicate (count, class) pairs before computing deltas.
    keys, key_idx = np.unique(
        n.astype(np.int64) * len(counts) + cols, return_inverse=True
    )
    deltas = _x_log_x_delta(counts.T[keys % len(counts)], keys[:, None] // len(counts))[
        key_idx
    ]
    # The unit is first removed from its current class, which reduces that class's row and column.
    [intra] = np.nonzero(cols == current_classes[units])
    deltas[intra] = _x_log_x_delta(
        counts.T[cols[intra]] - reverse[units[intra]], n[intra, None]
    )
    deltas[entry_idx, current_classes[units]] = _x_log_x_delta(
        counts[current_classes[units], cols] - n, n
    )
    deltas[entry_idx, cols] = 0
    gains = np.zeros(forward.shape)
    starts = np.flatnonzero(group_start_mask(units))
    for start, end in pairwise([*starts.tolist(), len(units)]):
        gains[units[start]] = deltas[start:end].sum(axis=0)
    return gains


def compute_exchange_gains(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    repeats: np.ndarray,
) -> np.ndarray:
    """Compute the log likelihood change from moving each unit to each class, with others fixed."""
    is_current = current_classes[:, None] == np.arange(len(transitions))
    gains = _compute_one_sided_gains(transitions, outgoing, incoming, current_classes)
    gains += _compute_one_sided_gains(
        transitions.T, incoming, outgoing, current_classes
    )
    intra_counts = outgoing + incoming + repeats[:, None]
    unit_counts = (outgoing.sum(axis=1) + repeats)[:, None]
    gains += _x_log_x_delta(
        transitions.diagonal() - is_current * intra_counts, intra_counts
    )
    gains -= 2 * _x_log_x_delta(
        transitions.sum(axis=1) - is_current * unit_counts, unit_counts
    )
    return gains - gains[is_current][:, None]


def _reassign_units(
    classes: np.ndarray, transitions: np.ndarray, batches: Batches
) -> Batches:
    """Yield units with a better class, updating task-local counts after each mini-batch."""
    n_classes = len(transitions)
    transitions = transitions.copy()
    class_ids = np.arange(n_classes)
    batch_tokens = max(_MOVE_BATCH_FRACTION * transitions.sum(), 1)
    for rows in add_up(batches):
        side_counts = [
            counts_by_class(rows[side], class_ids, n_classes) for side in SIDES
        ]
        current = classes[rows["stand_in"].to_numpy()]
        repeats = rows["repeats"].to_numpy()
        weights = np.maximum(
            (side_counts[0].sum(axis=1) + repeats) / batch_tokens,
            1 / _MAX_MOVE_BATCH_SIZE,
        )
        starts = np.flatnonzero(group_start_mask(np.cumsum(weights) // 1))
        best = current.copy()
        for span in map(slice, starts, [*starts[1:], None]):
            outgoing, incoming = (counts[span] for counts in side_counts)
            gains = compute_exchange_gains(
                transitions, current[span], outgoing, incoming, repeats[span]
            )
            best[span] = np.where(
                gains.max(axis=1) > 1e-9, gains.argmax(axis=1), current[span]
            )
            deltas = 1.0 * (class_ids[:, None] == best[span]) - (
                class_ids[:, None] == current[span]
            )
            transitions += deltas @ outgoing + (deltas @ incoming).T
            transitions += np.diag(deltas @ repeats[span])
        assignments = pa.record_batch(
            {"unit": rows["unit"], "word_class": best.astype(np.int32)}
        )
        yield assignments.filter(best != current)


def _coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce to one partition per core, since task overhead dominates frequent, short scans."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


class _TailState:
    """Materialized tail ``classes``, and the tail bigrams mapped to them as ``neighbours``."""

    def __init__(self, pairs: DataFrame, classes: DataFrame, n_head: int):
        self._folders = [ScratchFolder(pairs.sparkSession) for _ in range(2)]
        self.classes = self._folders[0].hold(classes)
        surrogate_ids = self.classes.select(
            "unit", n_head + col("word_class").cast("long")
        )
        for side in ("first", "second"):
            pairs = lookup(pairs, surrogate_ids.toDF(side, f"{side}_as"), side)
            pairs = pairs.withColumn(f"{side}_as", coalesce(f"{side}_as", side))
        pairs = pairs.select("first", "second", "first_as", "second_as", "n")
        neighbours = sum_neighbours(pairs.mapInArrow(pair_rows, NEIGHBOURS_SCHEMA))
        self.neighbours = self._folders[1].hold(neighbours)

    def discard(self) -> None:
        """Release the scratch storage of both tables."""
        for folder in self._folders:
            folder.discard()


class WordClasses:
    """Class assignments for all units, and the ``transitions`` counts between classes.

    ``neighbours`` holds the head-to-head bigrams, ``pairs`` all others as ``(first, second, n)``
    and ``tail`` each tail ``unit``. All three are materialized tables.
    """

    def __init__(
        self,
        neighbours: DataFrame,
        pairs: DataFrame,
        tail: DataFrame,
        n_head: int,
        n_classes: int,
    ):
        self._neighbours = neighbours
        self._pairs = pairs
        self._n_head = n_head
        self._n_classes = n_classes
        classes = np.append(np.arange(n_head) % n_classes, np.arange(n_classes))
        self._classes = classes.astype(np.min_scalar_type(n_classes))
        initial_class = (
            pmod(xxhash64("unit"), n_classes).cast("int").alias("word_class")
        )
        self._tail = _TailState(
            pairs, tail.select("unit", initial_class).distinct(), n_head
        )
        self.transitions = self._count(self._classes, self._tail)

    @property
    def head_classes(self) -> np.ndarray:
        """The class of each head unit."""
        return self._classes[: self._n_head].astype(int)

    @property
    def tail_classes(self) -> DataFrame:
        """``(unit, word_class)`` for each tail unit."""
        return self._tail.classes

    def _count(self, classes: np.ndarray, tail: _TailState) -> np.ndarray:
        n_classes = self._n_classes

        def count_transitions(batches: Batches) -> Batches:
            counts = np.zeros(n_classes**2)
            for chunk in chunks(batches, "successors"):
                row_classes = classes[chunk["stand_in"].to_numpy()].astype(int)
                row_idx, successors, n = decode_entries(chunk["successors"])
                cells = (row_classes * n_classes).take(row_idx) + classes.take(
                    successors
                )
                counts += np.bincount(cells, n, len(counts))
                counts += np.bincount(
                    row_classes * n_classes + row_classes, chunk["repeats"], len(counts)
                )
            cells = np.flatnonzero(counts)
            yield pa.record_batch({"cell": cells, "n": counts[cells].astype(np.int64)})

        df = _coalesce_to_cores(
            self._neighbours.union(tail.neighbours).drop("unit", "predecessors")
        )
        cell_counts = (
            df.mapInArrow(count_transitions, "cell long, n long")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        totals = np.bincount(*map(np.asarray, cell_counts.columns), n_classes**2)
        return totals.astype(float).reshape(n_classes, n_classes)

    def _moves(self, neighbours: DataFrame) -> DataFrame:
        classes = self._classes
        n_classes = self._n_classes

        def aggregate_by_class(batches: Batches) -> Batches:
            for chunk in chunks(batches, "successors"):
                yield map_neighbours_to_classes(chunk, classes, n_classes)

        reassign = partial(_reassign_units, classes, self.transitions)
        return (
            _coalesce_to_cores(neighbours)
            .mapInArrow(aggregate_by_class, NEIGHBOURS_SCHEMA)
            .repartition(expr(f"unit div {_UNITS_PER_CHUNK}"))
            .sortWithinPartitions("unit")
            .mapInArrow(reassign, "unit long, word_class int")
        )

    def _adopt_if_better(self, classes: np.ndarray, tail: _TailState) -> float:
        counts = self._count(classes, tail)
        gain = log_likelihood(counts) - log_likelihood(self.transitions)
        if gain >= 0:
            self._classes, self.transitions, self._tail, tail = (
                classes,
                counts,
                tail,
                self._tail,
            )
        if tail is not self._tail:
            tail.discard()
        return gain

    def _head_step(self, is_active: Column) -> float:
        df = self._neighbours.union(self._tail.neighbours.filter("unit >= 0")).filter(
            is_active
        )
        moves = self._moves(df).toArrow()
        classes = self._classes.copy()
        classes[moves["unit"].to_numpy()] = moves["word_class"].to_numpy()
        return self._adopt_if_better(classes, self._tail) if len(moves) else 0

    def _tail_step(self, is_active: Column) -> float:
        moves = self._moves(self._tail.neighbours.filter("unit < 0").filter(is_active))
        joined = self._tail.classes.toDF("unit", "before").join(moves, "unit", "left")
        classes = joined.select(
            "unit", coalesce("word_class", "before").alias("word_class")
        )
        return self._adopt_if_better(
            self._classes, _TailState(self._pairs, classes, self._n_head)
        )

    def exchange(self, tolerance: float, max_sweeps: int) -> None:
        """Sweep over all units until the relative change in perplexity is below ``tolerance``.

        A step that increases perplexity is rolled back, and later steps update fewer units. Few
        bigrams have two tail words, so the best tail classes follow from the head classes. Tail
        updates are therefore deferred until the head has nearly converged, then run in a single
        step. Raises ``RuntimeError`` if the classes have not converged after ``max_sweeps``.
        """
        n_steps = {self._head_step: _HEAD_STEPS}
        is_tail_deferred = not self.tail_classes.isEmpty()

        def run_sweep(step: Callable[[Column], float], sweep_idx: int) -> float:
            bucket = pmod(xxhash64(lit(sweep_idx), "unit"), n_steps[step])
            gains = [step(bucket == i) for i in range(n_steps[step])]
            n_steps[step] += int(min(gains) < 0)
            return sum(map(abs, gains))

        for sweep_idx in range(max_sweeps):
            change = sum(run_sweep(step, sweep_idx) for step in n_steps)
            if is_tail_deferred and change < _CONVERGENCE_FACTOR * tolerance:
                n_steps[self._tail_step], is_tail_deferred = 1, False
                change += run_sweep(self._tail_step, sweep_idx)
            if change < tolerance:
                return
        raise RuntimeError(
            f"word classes were still changing after {max_sweeps} sweeps"
        )

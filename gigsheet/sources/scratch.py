"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate
size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gigsheet.sources.folders import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gigsheet-"))
    return sc.getCheckpointDir()


class ScratchFolder(Folder):
    """A uniquely named temporary directory, deleted no later than application exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_root(spark)}/gigsheet-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        if scope := _scope.get():
            scope.callback(self.discard)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to this directory as Parquet and read them back."""
        rows.write.mode("append").parquet(self.path)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, to avoid recomputation on reuse."""
    return ScratchFolder(rows.sparkSession).hold(rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the ``with`` block exits."""
    scratch_dir = ScratchFolder(rows.sparkSession)
    try:
        yield scratch_dir.hold(rows)
    finally:
        scratch_dir.discard()


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` function whose tables are deleted when the block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch directories created inside the ``with`` block when it exits.

    A job cannot delete tables that its result still depends on. Applications that run many jobs
    should run each job and save its result inside its own scope.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the ``with`` block.

    By default, shuffle files remain until the driver runs garbage collection. A job that
    materializes each step never rereads them, so it only needs disk space for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


class LoopState:
    """Checkpointed state of an iterative job. Saving a new state deletes the previous one."""

    def __init__(self) -> None:
        self._folder: ScratchFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Write the next state and read it back."""
        return self.advance(rows.sparkSession, lambda: rows)

    def advance(
        self, spark: SparkSession, step_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Save the state returned by ``step_fn`` and delete any scratch tables it created."""
        previous_dir, self._folder = self._folder, ScratchFolder(spark)
        with scratch_scope():
            new_state = self._folder.hold(step_fn())
        if previous_dir:
            previous_dir.discard()
        return new_state


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a scratch directory for a trial run."""
    return output_dir or ScratchFolder(spark).path

"""Atomic commits for file-based output.

Each write goes to its own directory and becomes visible only once an empty marker file with
the same name is created in ``_commits``::

    top_shows/_commits/000001-full-9f3c...
    top_shows/000001-full-9f3c.../part-00000-....csv

An interrupted run therefore leaves the previous version active, and a rerun supersedes it
without deleting anything. Each output supports only one writer at a time.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gigsheet.sources.folders import Folder

FULL_SNAPSHOT = -1


class Commit(NamedTuple):
    """A completed write.

    ``since`` is the commit's own number, or ``FULL_SNAPSHOT`` if it supersedes all earlier commits.
    """

    number: int
    since: int
    folder: str


class CommitLog:
    """Log of the completed writes to one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._marks = Folder(spark, f"{path}/_commits")

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        commits = []
        for name in self._marks.names():
            number, commit_type, _ = name.split("-")
            since = {"full": FULL_SNAPSHOT, "batch": int(number)}[commit_type]
            commits.append(Commit(int(number), since, f"{self.path}/{name}"))
        return sorted(commits)

    def next_number(self) -> int:
        """Return the next commit number, or 0 if the log is empty."""
        return max((commit.number + 1 for commit in self.commits()), default=0)

    def in_force(self, before: int | None = None) -> list[Commit]:
        """Return the currently active commits, or those active just before commit ``before``."""
        active_commits = []
        for commit in reversed(self.commits()):
            if before is None or commit.number < before:
                active_commits.append(commit)
                before = commit.since
        return active_commits[::-1]

    def commit(self, number: int, since: int, write_fn: Callable[[str], None]) -> str:
        """Write a new directory with ``write_fn``, commit it and return its path.

        Idempotent: if this commit already exists, skip the write and return the existing path.
        """
        for commit in self.commits():
            if (commit.number, commit.since) == (number, since):
                return commit.folder
        commit_type = {FULL_SNAPSHOT: "full", number: "batch"}[since]
        name = f"{number:06d}-{commit_type}-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{name}")
        self._marks.create(name)
        return f"{self.path}/{name}"


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> str:
    """Call ``write_fn`` with a new directory, commit it as a full snapshot and return its path."""
    commit_log = CommitLog(spark, path)
    return commit_log.commit(commit_log.next_number(), FULL_SNAPSHOT, write_fn)


def get_published_folder(spark: SparkSession, path: str) -> str:
    """Return the directory containing the current version of a published output."""
    commits = CommitLog(spark, path).in_force()
    if not commits:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return commits[-1].folder


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically replace a Parquet table and read back the new version."""
    spark = df.sparkSession
    commit_dir = publish(spark, path, df.write.parquet)
    return spark.read.schema(df.schema).parquet(commit_dir)


def publish_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`publish_table`, but rebalance first to avoid writing many small files."""
    return publish_table(df.hint("rebalance"), path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published Parquet table."""
    return spark.read.parquet(get_published_folder(spark, path))

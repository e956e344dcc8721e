"""Tests for publishing, materialized tables, CSV I/O and saved pages."""

from datetime import date
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from gigsheet.sources.commits import publish_table, read_published
from gigsheet.sources.folders import Folder
from gigsheet.sources.scratch import (
    LoopState,
    get_checkpoint_root,
    materialize,
    materialized,
    passing_shuffles,
    scratch_scope,
)
from gigsheet.sources.show_csv import read_csv, write_csv
from tests.support.compare import assert_same_rows, collect_sorted_rows

EDGE_CASE_TEXT = st.none() | st.text(
    'a ,"\\\n\r\t#\x00é🎷\N{NO-BREAK SPACE}', max_size=6
)
EDGE_CASE_LIST = st.none() | st.lists(EDGE_CASE_TEXT, max_size=2)


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_failed_publish_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "numbers")
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish_table(spark.range(2), path)
    with pytest.raises(PySparkException):
        publish_table(spark.range(9).filter(assert_true(col("id") < 8).isNull()), path)
    assert collect_sorted_rows(read_published(spark, path)) == [(0,), (1,)]
    publish_table(spark.range(5, 6), path)
    assert collect_sorted_rows(read_published(spark, path)) == [(5,)]


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.names() == Folder(spark, str(tmp_path / "absent")).names() == []
    names = ["100%", "a, b", "two\nlines"]
    for name in names:
        (tmp_path / name).touch()
    assert sorted(folder.names()) == names


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_LIST), min_size=60))
def test_csv_round_trip(spark, tmp_path_factory, cells):
    cells += [
        ('""', [""]),
        ('"', []),
        ("a\r\nb", None),
        ("null", [None]),
        ("x" * 50_000, None),
    ]
    rows = [
        (n, text, items, 0.1 * n, date(2023, 1, 13))
        for n, (text, items) in enumerate(cells)
    ]
    shows = spark.createDataFrame(
        rows, "row_idx bigint, name string, genres array<string>, cost double, day date"
    )
    path = str(tmp_path_factory.mktemp("csv"))
    write_csv(shows, path)
    expected = [(n, text or None, *rest) for n, text, *rest in rows]
    assert_same_rows(read_csv(spark, path, shows.schema).collect(), expected)


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted(spark):
    with materialized(spark.range(3)) as materialized_df:
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.parent.exists()


def exists(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).exists()


def test_loop_iteration_retains_only_new_state(spark):
    state, intermediates = LoopState(), []
    initial_df = state.save(spark.range(2))

    def run_step():
        intermediates.append(materialize(initial_df.select(col("id") + 1)))
        return intermediates[0]

    next_df = state.advance(spark, run_step)
    assert collect_sorted_rows(next_df) == [(1,), (2,)]
    assert not exists(initial_df) and not exists(intermediates[0])


def test_scope_deletes_only_its_own_scratch_tables(spark, tmp_path):
    existing_df = materialize(spark.range(1))
    with pytest.raises(RuntimeError, match="on purpose"), scratch_scope():
        outer_df = materialize(spark.range(2))
        with scratch_scope(), materialized(outer_df) as temp_df:
            inner_df = materialize(temp_df)
            published_df = publish_table(inner_df, str(tmp_path))
        assert exists(outer_df) and not exists(inner_df)
        raise RuntimeError("stopped on purpose")
    assert (
        not exists(outer_df)
        and exists(existing_df)
        and collect_sorted_rows(published_df) == [(0,), (1,)]
    )


def test_shuffle_cleanup_is_enabled_only_within_context(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with pytest.raises(RuntimeError, match="on purpose"), passing_shuffles(spark):
        assert spark.conf.get(config_key) == "true"
        materialized_df = materialize(spark.range(3).repartition(2))
        raise RuntimeError("stopped on purpose")
    assert spark.conf.get(config_key) == "false" and collect_sorted_rows(
        materialized_df
    ) == [(0,), (1,), (2,)]


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=sc)
    assert (
        get_checkpoint_root(session)
        == get_checkpoint_root(session)
        == checkpoint_dirs[1]
    )
    assert Path(checkpoint_dirs[1]).parent == tmp_path


def test_cluster_session_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=sc))

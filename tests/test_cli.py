"""Tests for the command-line interface."""

import pytest

from gigsheet.cli import build_parser, main
from gigsheet.sources.commits import get_published_folder, read_published
from tests.support.compare import collect_sorted_rows
from tests.support.tables import event, response, write_tables


def test_options_match_query_signature():
    command = "job_top_shows --input a --output b --max-price 30 --genre-words folk jazz --corrected"
    options = build_parser().parse_args(command.split())
    assert (options.max_price, options.genre_words) == (30.0, ["folk", "jazz"])
    assert (options.corrected, options.year, options.skip_weekday) == (
        True,
        2023,
        "Tue",
    )


def test_job_that_writes_requires_output_option():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["show_catalog", "--input", "in"])


def test_runs_job_and_publishes_result(spark, tmp_path, capsys):
    events = [
        event("a", "2024-05-01T00:00:00Z"),
        event("b", "2024-05-02T00:00:00Z"),
        event("c"),
    ]
    data_dir = write_tables(tmp_path, ticket_responses=[response(1, *events)])
    path_args = [
        "--input",
        data_dir,
        "--output",
        data_dir,
        "--result",
        f"{data_dir}/result",
    ]
    main(
        [
            "job_ticket_events",
            *path_args,
            *"--start 2024-05-01 --end 2025-01-01 --size 1".split(),
        ]
    )
    assert collect_sorted_rows(
        read_published(spark, f"{data_dir}/result"), "event_id"
    ) == [("a",)]
    export_df = spark.read.csv(
        get_published_folder(spark, f"{data_dir}/ticket_events"), header=True
    )
    assert collect_sorted_rows(export_df, "row_idx", "event_id") == [("0", "a")]
    assert (
        get_published_folder(spark, f"{data_dir}/ticket_events")
        in capsys.readouterr().out
    )

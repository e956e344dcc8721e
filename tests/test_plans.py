"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from gigsheet.cli import get_commands
from gigsheet.plans.catalog.sightings import read_shows
from tests.support.compare import get_final_plan

QUERIES = get_commands()


@pytest.fixture
def at_scale(settings, monkeypatch):
    """Simulate large tables by disabling small-input repartitioning and auto-broadcast joins."""
    monkeypatch.setattr("gigsheet.sources.tables._spread_if_small", lambda df, _: df)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_explain_output(df, mode, capsys):
    df.explain(mode)
    return capsys.readouterr().out


def get_shuffled_columns(df, capsys):
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_explain_output(df, "formatted", capsys)
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@pytest.mark.parametrize(
    "name",
    ["enrich_shows", "html_cards", "job_ticket_events", "shows_feed", "union_venues"],
)
def test_raw_documents_are_parsed_before_any_shuffle(
    spark, tiny_dir, at_scale, capsys, name
):
    shuffled_columns = get_shuffled_columns(
        QUERIES[name](spark, tiny_dir).repartition(2), capsys
    )
    assert shuffled_columns and not shuffled_columns & {"html", "body"}


@pytest.mark.parametrize(
    ("name", "step", "times"),
    [
        ("shows_schedule", "ArrowEvalPython", 1),
        ("html_cards", "ArrowEvalPython", 1),
        ("enrich_shows", "Python", 0),
        ("enrich_shows", "columnNameOfCorruptRecord", 2),
        ("ticket_market_rollup", "columnNameOfCorruptRecord", 1),
        ("opener_lineups", "initcap", 1),
    ],
)
def test_expensive_operations_are_not_duplicated(
    spark, tiny_dir, at_scale, capsys, name, step, times
):
    assert (
        get_explain_output(QUERIES[name](spark, tiny_dir), "simple", capsys).count(step)
        == times
    )


@pytest.mark.parametrize(
    "name",
    [
        "union_venues",
        "enrich_as_of",
        "events_near_fans",
        "fuzzy_artist_match",
        "similar_venues",
    ],
)
def test_plan_avoids_single_partition_cartesian_and_nested_loop_joins(
    spark, tiny_dir, at_scale, name
):
    plan = get_final_plan(QUERIES[name](spark, tiny_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin", plan)


def test_ticket_prices_are_extracted_before_deduplication(spark, tiny_dir, capsys):
    plan = get_explain_output(
        QUERIES["ticket_page_prices"](spark, tiny_dir), "simple", capsys
    )
    assert "max_by(price_text" in plan and "max_by(html" not in plan


def test_linked_and_unlinked_shows_are_parsed_in_one_pass(spark, tiny_dir, at_scale):
    plan = get_final_plan(QUERIES["union_venues"](spark, tiny_dir))
    assert "Union" in plan and plan.count("ArrowEvalPython") == 2


def test_top_k_limit_is_applied_before_shuffle(spark, tiny_dir, capsys):
    plan = get_explain_output(
        QUERIES["job_ticket_events"](spark, tiny_dir), "simple", capsys
    )
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    plan = get_explain_output(
        QUERIES["filter_max_price"](spark, tiny_dir), "formatted", capsys
    )
    assert "EqualTo(layout,tiered)" in plan
    assert "openers_text" not in plan and "loaded_at" not in plan


def test_generated_cleaning_code_is_within_jit_method_size_limit(
    spark, tiny_dir, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    code = get_explain_output(read_shows(spark, tiny_dir), "codegen", capsys)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000

"""Tests for the edit-distance join's shuffled columns and edge-case handling."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from gigsheet.operators.edit_distance import find_close_pairs
from tests.support.compare import assert_same_rows
from tests.support.plain import edit_distance_of

# Synthetic names, some deliberately misspelt, empty, null or duplicated.
NAMES = [
    "night owls",
    "night owls",
    "nigt owl",
    "light fowls",
    "red fox",
    "réd fx",
    "ox",
    "",
    None,
]


def make_join_inputs(spark, rows):
    probes_df = spark.createDataFrame(rows, "night int, probe string")
    return probes_df, probes_df.toDF("night", "target")


def test_join_inputs_shuffle_only_text_and_32_bit_blocking_key(spark, capsys):
    find_close_pairs(*make_join_inputs(spark, list(product([1], NAMES)))).explain(
        "formatted"
    )
    # Strip expression IDs. 64-bit columns keep their L suffix, so they remain detectable.
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    shuffled_columns = set(re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan))
    assert shuffled_columns == {
        "probe, _probe_block",
        "target, _target_block",
        "probe, target, distance",
    }
    assert "ShuffledHashJoin\nLeft keys [1]: [_probe_block]" in plan


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_returns_each_pair_once_for_edge_cases_and_duplicates(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "hash", lambda column: pmod(column, lit(2)))
    rows = list(product([1, 2, None], NAMES))[::2] + list(product([3], NAMES))
    expected = {
        (night, other_night, a, b, distance)
        for (night, a), (other_night, b) in product(rows, repeat=2)
        if a is not None and b is not None and (distance := edit_distance_of(a, b)) <= 2
    }
    assert_same_rows(
        find_close_pairs(*make_join_inputs(spark, rows)).collect(),
        {pair[2:] for pair in expected},
    )
    assert_same_rows(
        find_close_pairs(*make_join_inputs(spark, rows), within=["night"]).collect(),
        {pair[1:] for pair in expected if pair[0] is not None and pair[0] == pair[1]},
    )

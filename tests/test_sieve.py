"""The bitmap prefilter is skipped when its bitmap would be saturated."""

import pytest
from pyspark.sql.functions import expr

from gigsheet.operators.sieve import sieve, prefiltered_lookup
from gigsheet.sources.scratch import materialize
from tests.support.compare import assert_same_rows, count_scanned_rows


@pytest.fixture
def rows(spark, monkeypatch, settings):
    monkeypatch.setattr("gigsheet.operators.sieve.MAX_WORDS", 2)
    settings({"spark.sql.adaptive.enabled": "false"})
    return materialize(spark.range(1000))


def test_rows_are_scanned_once_when_keys_would_saturate_bitmap(spark, rows):
    lookup_df = spark.range(0, 1000, 2).withColumn("half", expr("id div 2"))
    joined_df = prefiltered_lookup(rows, lookup_df, "id")
    assert count_scanned_rows(joined_df) == 1000
    assert_same_rows(
        joined_df.collect(), [(n, None if n % 2 else n // 2) for n in range(1000)]
    )


def test_duplicate_keys_do_not_disable_prefilter(spark, rows):
    candidates, _ = sieve(rows, spark.range(1000).selectExpr("id % 3 AS id"), "id")
    assert 3 <= candidates.count() < 50

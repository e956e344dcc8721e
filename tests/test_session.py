"""Tests for concurrent step execution."""

import time
from threading import Barrier

import pytest

from gigsheet.session import run_concurrently


def test_steps_run_concurrently_with_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_step(name):
        sc.setLocalProperty("step", name)
        barrier.wait()
        return sc.getLocalProperty("step"), sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "exports")
    results = run_concurrently(spark, lambda: run_step("a"), lambda: run_step("b"))
    sc.setLocalProperty("owner", None)
    assert results == [("a", "exports"), ("b", "exports")]


def test_error_is_raised_after_all_steps_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed

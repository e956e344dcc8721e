"""Broadcasts instances of this package's classes to executors that do not have it installed."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include its class definitions."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))

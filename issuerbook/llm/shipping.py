"""Broadcast this package's objects to executors that do not have it installed."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast `value` with its class definitions via cloudpickle. Spark's own broadcast pickles classes by reference."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)

"""Broadcast a model of bounded size to the executors."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class CodeBroadcast:
    """Broadcasts an object together with its code and caches it on each worker across tasks.

    A plain broadcast pickles the object's class by reference, and the executors may not have it installed.
    """

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._parcel = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        """This process's copy of the object, deserialized on first access."""
        payload = self._parcel.value
        if "value" not in payload:
            payload["value"] = pickle.loads(payload["packed"])
        return payload["value"]

"""Broadcast objects whose classes the executors need not have installed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_KEPT = 3


def ship(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast ``value``; the returned function gives it in a task.

    A Python worker unpacks it once and keeps it, with whatever it caches, for
    later tasks; with ``keep=False`` it unpacks a copy for this call alone.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def get(keep: bool = True) -> Any:
        if not keep:
            return cloudpickle.loads(packed.value)
        if not hasattr(packed, "unpacked"):
            packed.unpacked = cloudpickle.loads(packed.value)
        return packed.unpacked

    return get


def ship_each(spark: SparkSession, values: Iterable[Any]) -> Callable[[], Iterator[Any]]:
    """Broadcast ``values`` one by one; the returned function goes through them in a task.

    A Python worker keeps the first few unpacked and holds one more at a time,
    so its memory doesn't grow with the unpacked size of them all.
    """
    parts = [ship(spark, value) for value in values]

    def each() -> Iterator[Any]:
        for n, part in enumerate(parts):
            yield part() if n < _KEPT else part(keep=False)

    return each

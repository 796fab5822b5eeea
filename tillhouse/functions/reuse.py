"""Cache large column expressions, since every column operation requires a JVM call."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Columns = TypeVar("Columns")


def built_once(build: Callable[..., Columns]) -> Callable[..., Columns]:
    """Memoize ``build`` by arguments and SparkContext, since expressions are bound to its JVM."""

    @lru_cache(maxsize=32)
    def build_cached(spark_context: SparkContext, *args: object) -> Columns:
        return build(*args)

    @wraps(build)
    def wrapper(*args: object) -> Columns:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper

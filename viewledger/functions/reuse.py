"""Helpers for caching column expressions and avoiding repeated evaluation."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, transform

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Cache static expressions per SparkContext, since building each node requires a JVM call."""
    cached_build = lru_cache(maxsize=32)(lambda _, *names: build(*names))

    @wraps(build)
    def wrapper(*names: str) -> T:
        return cached_build(SparkContext.getOrCreate(), *names)

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` or its lambdas use it."""
    return transform(array(value), lambda x: body(x))[0]

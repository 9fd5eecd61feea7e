"""Column expressions built once per SparkContext and shared by every query.

PySpark builds each expression on the JVM one call at a time, so a large
constant expression (such as the date parser, with a branch per zone) costs
a noticeable moment on the driver every time a query is defined. Expressions that depend only on fixed column names are
built once per context here and reused; reusing an unresolved expression
in several plans is safe. Entries are held weakly, so a new context builds
its own.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable, Hashable

from pyspark import SparkContext
from pyspark.sql import Column

_BUILT: weakref.WeakKeyDictionary[SparkContext, dict[Hashable, Column]] = weakref.WeakKeyDictionary()


def reused(sc: SparkContext, key: Hashable, build: Callable[[], Column]) -> Column:
    """The expression stored under ``key`` for ``sc``, built on first use."""
    built = _BUILT.setdefault(sc, {})
    if key not in built:
        built[key] = build()
    return built[key]

"""Helpers for expressions that use a value several times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row and not at every place that uses it.

    A one-element array holds the value. This also keeps the code that Spark generates for
    tables with many cleaned columns small enough to be compiled.
    """
    return F.transform(F.array(value), use)[0]

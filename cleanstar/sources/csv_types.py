"""Column types for delivered CSV files, inferred from every value.

Each value has a narrowest type, and a column gets the narrowest type that holds all of
its values. Counts and first places are merged by file, column and type while the rows
are scanned, so nothing is sampled and one late value is enough to widen a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanstar.functions.numbers import lenient_double, trim_white_space

TRUE_WORDS, FALSE_WORDS = ("true", "True", "TRUE"), ("false", "False", "FALSE")
PLACE = ("file_name", "line_no")


class ColumnNamesClash(ValueError):
    """Delivered column names that can't stand side by side in one table."""


def header_columns(headers: DataFrame) -> list[str]:
    """Every column name in any file's header, by its first place there, then by name.

    ``headers`` has an array ``header`` for each file. Only distinct names reach the driver.
    """
    names = headers.select(F.posexplode("header").alias("place", "name")).groupBy("name").agg(F.min("place").alias("place"))
    found = [r["name"] for r in names.orderBy("place", "name").collect()]
    lowered = [*PLACE, *(name.lower() for name in found)]
    clashes = sorted(name for name in found if lowered.count(name.lower()) > 1)
    if clashes:
        raise ColumnNamesClash(f"column names differ only in case or are reserved: {', '.join(clashes)}")
    return found


def _column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _whole_number(text: Column) -> Column:
    trimmed = trim_white_space(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))


def value_type(text: Column) -> Column:
    """The narrowest of ``null``, ``boolean``, ``bigint``, ``double`` and ``string`` that holds the value."""
    return (
        F.when(text.isNull(), "null")
        .when(text.isin(*TRUE_WORDS, *FALSE_WORDS), "boolean")
        .when(_whole_number(text).isNotNull(), "bigint")
        .when(lenient_double(text).isNotNull(), "double")
        .otherwise("string")
    )


def merged_type(types: Sequence[str]) -> str:
    """The narrowest column type for values of these types."""
    held = set(types) - {"null"}
    if held == {"bigint", "double"}:
        return "double"
    return held.pop() if len(held) == 1 else "string"


def typed_value(text: Column, column_type: str) -> Column:
    """The value in its column's type, which is known to hold it."""
    readings = {"boolean": text.isin(*TRUE_WORDS), "bigint": _whole_number(text), "double": lenient_double(text)}
    return F.when(text.isNotNull(), readings[column_type]) if column_type in readings else text


def profile_values(rows: DataFrame, headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many values of each type each column has, and where the first one lies.

    ``rows`` is a stored table of text columns with ``file_name`` and ``line_no``. A column
    counts only in files whose header names it. The result has ``column_name``,
    ``value_type``, ``value_count``, ``first_file``, ``first_line`` and ``first_value``.
    """
    if not columns:
        return rows.sparkSession.createDataFrame(
            [], "column_name string, value_type string, value_count bigint, first_file string, first_line bigint, first_value string"
        )
    values = [F.struct(F.lit(name).alias("column_name"), value_type(_column(name)).alias("value_type")) for name in columns]
    # Counts and line numbers are merged by file inside each task, before anything is shuffled.
    by_file = (
        rows.select(*PLACE, F.inline(F.array(*values)))
        .groupBy("file_name", "column_name", "value_type")
        .agg(F.count("*").alias("n"), F.min("line_no").alias("line_no"))
    )
    named = headers.select("file_name", F.explode("header").alias("column_name")).distinct()
    first = F.min(F.struct(*PLACE)).alias("first")
    found = by_file.join(named, ["file_name", "column_name"], "left_semi").groupBy("column_name", "value_type").agg(F.sum("n").alias("value_count"), first)
    places = found.select("column_name", "value_type", "value_count", "first.*")
    # At most five rows for each column, so the table is scanned once more without a shuffle.
    held = F.coalesce(*[F.when(F.col("column_name") == name, _column(name)) for name in columns])
    at_place = rows.join(F.broadcast(places), list(PLACE)).select(*places.columns, held.alias("first_value"))
    return at_place.distinct().select(
        "column_name", "value_type", "value_count", F.col("file_name").alias("first_file"), F.col("line_no").alias("first_line"), "first_value"
    )


def typed_rows(rows: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """``rows`` with each text column in its inferred type."""
    return rows.select(*PLACE, *[typed_value(_column(name), t).alias(name) for name, t in column_types.items()])

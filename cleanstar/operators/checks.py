"""Guards and constraint checks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """The input lacks columns a job needs."""


class ConstraintViolation(RuntimeError):
    """A load would break a NOT NULL column or overflow a column type."""


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged when every required name is a column (exact, case-sensitive).

    Only the schema is consulted, so no Spark job runs and no data is read.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"input lacks required column(s): {', '.join(missing)}")
    return df


def reject_existing(df: DataFrame, forbidden: Iterable[str]) -> DataFrame:
    """Fail when columns that a stage is about to add already exist."""
    clash = [c for c in forbidden if c in df.columns]
    if clash:
        raise ValueError(f"input already has column(s) {', '.join(clash)}; refusing to overwrite them")
    return df


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name`` and ``null_rows``, from a single aggregate pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)")


def raise_on_nulls(counts: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` when any ``null_rows`` is above zero."""
    bad = [(r["column_name"], r["null_rows"]) for r in counts.where("null_rows > 0").collect()]
    if bad:
        detail = ", ".join(f"{c}: {n}" for c, n in bad)
        raise ConstraintViolation(f"NOT NULL column(s) hold nulls ({detail}); nothing was written")


def not_null_guard(value: Column, column_name: str) -> Column:
    """The value, or a task failure when it is null (enforced while the rows are written)."""
    return F.when(value.isNull(), F.raise_error(F.lit(f"NOT NULL column {column_name} holds a null"))).otherwise(
        value
    )

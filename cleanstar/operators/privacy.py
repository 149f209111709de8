"""Privacy stage: pseudonymize or drop identifying columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanstar.functions.hashing import salted_hash


def mask_columns(
    df: DataFrame,
    salt: str | None = None,
    hash_columns: Iterable[str] = (),
    drop_columns: Iterable[str] = (),
) -> DataFrame:
    """Replace ``hash_columns`` by their salted hash and drop ``drop_columns``.

    With no columns named the input is returned unchanged. Nulls stay null;
    column order is kept (minus the dropped ones).
    """
    hash_columns = [c for c in hash_columns if c in df.columns]
    drop_columns = [c for c in drop_columns if c in df.columns]
    if hash_columns:
        if not salt:
            raise ValueError("hashing columns needs a salt")
        df = df.withColumns({c: salted_hash(F.col(c), salt) for c in hash_columns})
    if drop_columns:
        df = df.drop(*drop_columns)
    return df


def plate_hashes(df: DataFrame, salt: str, column: str = "LicensePlateNumber") -> DataFrame:
    """One row per distinct non-null plate with its salted hash.

    The distinct runs before hashing, with a partial aggregate on each input
    partition, so each plate is hashed once per task at most.
    """
    plates = df.select(column).where(F.col(column).isNotNull()).distinct()
    return plates.select(F.col(column), salted_hash(F.col(column), salt).alias("plate_hash"))

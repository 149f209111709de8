"""Salted digests for pseudonymization, and digests that identify whole rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_PREFIX_LENGTH = 16


def salted_hash(value: Column, salt: str) -> Column:
    """First 16 lower-case hex digits of SHA-256 over the value's UTF-8 text followed by the salt.

    Null stays null, and equal texts always give equal digests.
    """
    if salt is None or salt == "":
        raise ValueError("salted_hash needs a non-empty salt")
    digest = F.sha2(F.concat(value.cast("string"), F.lit(salt)), 256)
    return F.substring(digest, 1, DIGEST_PREFIX_LENGTH)


def row_digest(rows: DataFrame, columns: Iterable[str]) -> Column:
    """A digest of these columns' values that is equal exactly where all of them are.

    Null equals null, NaN equals NaN and -0 equals 0; the order of the columns doesn't matter.
    """
    types = dict(rows.dtypes)
    values = [F.col(c) + 0.0 if types[c] in ("double", "float") else F.col(c) for c in sorted(columns)]
    return F.sha2(F.to_json(F.array(F.struct(*[value.alias(f"c{i}") for i, value in enumerate(values)]))), 256)

"""Attach repeatable synthetic identities to entity keys.

Every identity field is a pure function of (seed, locale, key), computed on the
row itself. Attaching identities is therefore a narrow projection plus two
lookups into the fixed-size name lists; no distinct, no shuffle on the key and no
join against a per-key map, so a hot key costs nothing extra.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cleanstar.functions import identity as idf
from cleanstar.operators.checks import reject_existing, require_columns

IDENTITY_COLUMNS = ("First_Name", "Last_Name", "ZipCode", "LicensePlateNumber", "SSN")
NAME_FIELDS = ("first_name", "last_name")

# Word lists above this many entries are joined with a shuffle instead of a broadcast.
MAX_BROADCAST_NAMES = 2_000_000


@dataclass(frozen=True)
class NameLists:
    """The first- and last-name lists of one locale, indexed 0..size-1 in position order."""

    first: DataFrame
    last: DataFrame
    first_size: int
    last_size: int

    @property
    def broadcastable(self) -> bool:
        return self.first_size + self.last_size <= MAX_BROADCAST_NAMES


def name_lists(name_pool: DataFrame, locale: str) -> NameLists:
    """Index the pool's names for ``locale``.

    Positions need not be contiguous: names are numbered by position rank. A
    repeated (locale, field, position) keeps its smallest value; null values are
    ignored. The pool does not grow with the data, and its size is checked before
    it is broadcast.
    """
    pool = (
        name_pool.where((F.col("locale") == locale) & F.col("field").isin(*NAME_FIELDS))
        .where(F.col("value").isNotNull() & F.col("position").isNotNull())
        .groupBy("field", "position")
        .agg(F.min("value").alias("value"))
    )
    sizes = {r["field"]: r["n"] for r in pool.groupBy("field").agg(F.count("*").alias("n")).collect()}
    missing = [f for f in NAME_FIELDS if not sizes.get(f)]
    if missing:
        raise ValueError(f"name pool has no {', '.join(missing)} entries for locale {locale!r}")
    ranked = pool.withColumn("idx", F.row_number().over(Window.partitionBy("field").orderBy("position")) - 1)

    def one(field: str, name: str) -> DataFrame:
        return ranked.where(F.col("field") == field).select(
            F.col("idx").cast("bigint").alias(f"_{field}_idx"), F.col("value").alias(name)
        )

    return NameLists(
        first=one("first_name", "First_Name"),
        last=one("last_name", "Last_Name"),
        first_size=sizes["first_name"],
        last_size=sizes["last_name"],
    )


def attach_identity(
    df: DataFrame,
    name_pool: DataFrame,
    keying: idf.IdentityKeying = idf.IdentityKeying(),
    key: str = "ID",
) -> DataFrame:
    """Append ``First_Name, Last_Name, ZipCode, LicensePlateNumber, SSN`` by ``key``.

    Every input row is kept with its columns in order; a null key gets five nulls.
    Fails before reading data when the key is missing or an identity column exists.
    """
    require_columns(df, [key])
    reject_existing(df, IDENTITY_COLUMNS)
    lists = name_lists(name_pool, keying.locale)
    first = F.broadcast(lists.first) if lists.broadcastable else lists.first
    last = F.broadcast(lists.last) if lists.broadcastable else lists.last

    original = df.columns
    k = F.col(key)
    digest = F.col("_identity_digest")
    with_keys = df.withColumn("_identity_digest", idf.identity_digest(k, keying)).withColumns(
        {
            "_first_name_idx": idf.name_index(digest, 0, lists.first_size),
            "_last_name_idx": idf.name_index(digest, 1, lists.last_size),
            "_plate_number": idf.plate_number(k, digest, keying),
            "_ssn_number": idf.ssn_number(digest),
        }
    )
    joined = with_keys.join(first, "_first_name_idx", "left").join(last, "_last_name_idx", "left")
    return joined.select(
        *[F.col(c) for c in original],
        F.col("First_Name"),
        F.col("Last_Name"),
        idf.zip_code(digest).alias("ZipCode"),
        idf.licence_plate(F.col("_plate_number")).alias("LicensePlateNumber"),
        idf.ssn(F.col("_ssn_number")).alias("SSN"),
    )


def identity_map(
    df: DataFrame,
    name_pool: DataFrame,
    keying: idf.IdentityKeying = idf.IdentityKeying(),
    key: str = "ID",
) -> DataFrame:
    """One row per distinct non-null key with its identity.

    The distinct is a hash aggregate with a map-side partial step, so a key that
    fills a third of the input is reduced to one row per task before the shuffle.
    """
    require_columns(df, [key])
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return attach_identity(keys, name_pool, keying, key)

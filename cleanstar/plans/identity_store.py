"""A stored identity map kept current batch by batch.

The map lives in a :class:`~cleanstar.sources.tables.TableStore` as committed
parts; the map is their union. Each merge writes one new part holding the
identities of the batch's IDs that no committed part holds yet, so stored
identities never change, and rerunning a batch after a stop adds nothing twice
(its IDs are already stored, or the interrupted part never committed).

Finding new IDs is a left anti join of the batch's distinct IDs against the
stored IDs: both sides hold one row per ID, so no key is hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanstar.functions.identity import IdentityKeying
from cleanstar.operators.identity import IDENTITY_COLUMNS, attach_identity
from cleanstar.sources.tables import TableStore

IDENTITY_MAP_TABLE = "identity_map"


def read_identity_map(store: TableStore, key: str = "ID") -> DataFrame | None:
    parts = store.read_all_versions(IDENTITY_MAP_TABLE)
    return parts.select(key, *IDENTITY_COLUMNS) if parts is not None else None


def merge_identity_map(
    store: TableStore,
    batch: DataFrame,
    name_pool: DataFrame,
    keying: IdentityKeying = IdentityKeying(),
    key: str = "ID",
) -> int:
    """Add identities for the batch's non-null IDs not stored yet; returns how many were added."""
    ids = batch.select(key).where(F.col(key).isNotNull()).distinct()
    stored = read_identity_map(store, key)
    if stored is not None:
        ids = ids.join(stored.select(key), key, "left_anti")
    new_identities = attach_identity(ids, name_pool, keying, key)
    return store.write(IDENTITY_MAP_TABLE, new_identities) or 0


def identity_drift(
    stored: DataFrame, name_pool: DataFrame, keying: IdentityKeying = IdentityKeying(), key: str = "ID"
) -> DataFrame:
    """Keys whose stored identity is not the one that seed, locale and name lists give now.

    Both identities are returned in full, as ``stored_`` and ``current_`` columns. The
    present one is computed on the stored row, so nothing is joined by key.
    """
    held = stored.select(key, *[F.col(c).alias(f"stored_{c}") for c in IDENTITY_COLUMNS])
    now = attach_identity(held, name_pool, keying, key).withColumnsRenamed({c: f"current_{c}" for c in IDENTITY_COLUMNS})
    differs = [~F.col(f"stored_{c}").eqNullSafe(F.col(f"current_{c}")) for c in IDENTITY_COLUMNS]
    return now.where(reduce(lambda a, b: a | b, differs)).select(
        key, *[f"{state}_{c}" for state in ("stored", "current") for c in IDENTITY_COLUMNS]
    )


def ingest_time_batches(raw: DataFrame, batches: int, column: str = "Ingest_ts") -> list[DataFrame]:
    """Split a table into ``batches`` consecutive landing-time ranges covering every row.

    Cut points are approximate quantiles of the landing time (one small
    aggregate); rows without a landing time join the first batch.
    """
    if batches <= 1:
        return [raw]
    t = F.unix_micros(F.col(column).cast("timestamp"))
    probabilities = [i / batches for i in range(1, batches)]
    cuts = sorted(set(raw.select(t.alias("_t")).approxQuantile("_t", probabilities, 0.001)))
    if not cuts:
        return [raw]
    out = [raw.where(t.isNull() | (t <= F.lit(int(cuts[0]))))]
    for low, high in zip(cuts, cuts[1:]):
        out.append(raw.where((t > F.lit(int(low))) & (t <= F.lit(int(high)))))
    out.append(raw.where(t > F.lit(int(cuts[-1]))))
    return out

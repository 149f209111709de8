"""Re-identification risk: how small the groups are that known attributes single out.

Records with the same value of an attribute meet in one task, which counts the groups of
every combination that contains it. Where a value is so common that its records would be
too many for a task, only that value's own group is counted, across all tasks, and its
records are dealt out anew by one attribute more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanstar.sources.tables import fresh_root

MAX_ATTRIBUTES = 12
WORD_BITS = 64


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, null being one, and the values by number."""
    coded = pc.dictionary_encode(column.combine_chunks(), null_encoding="encode")
    return coded.indices.to_numpy().astype("int64"), coded.dictionary


class _GroupCounts:
    """Groups of all combinations among some records.

    A combination is a bit mask of attributes. ``alone`` holds one bit for each combination
    in which an id is the only one of a group.
    """

    def __init__(self, ids: np.ndarray, id_count: int, values: list[np.ndarray]):
        self.ids, self.id_count, self.values = ids, id_count, values
        self.value_counts = [int(v.max()) + 1 for v in values]
        self.groups = np.zeros(1 << len(values), "int64")
        self.smallest = np.full(1 << len(values), np.iinfo("int64").max)
        self.alone = np.zeros((id_count, _word_count(len(values))), "uint64")

    def narrowed(self, group: np.ndarray, rows: np.ndarray, attribute: int) -> np.ndarray:
        """The groups of ``rows`` after splitting them by one attribute more."""
        return pd.factorize(group * self.value_counts[attribute] + self.values[attribute][rows])[0]

    def count(self, mask: int, group: np.ndarray, rows: np.ndarray) -> None:
        """Count ``mask`` and every combination that adds attributes after its last one."""
        following = mask.bit_length()
        lone = np.bincount(group)[group] == 1
        if lone.any():
            # A record that is the only one of its group stays so when attributes are added.
            wider = slice(mask, None, 1 << following)
            self.groups[wider] += np.count_nonzero(lone)
            self.smallest[wider] = 1
            bits = np.zeros(self.alone.shape[1] * WORD_BITS, bool)
            bits[: len(self.groups)][wider] = True
            self.alone[self.ids[rows[lone]]] |= np.packbits(bits, bitorder="little").view("<u8")
            group, rows = group[~lone], rows[~lone]
        if not len(rows):
            return
        people = np.sort(group * self.id_count + self.ids[rows])
        people = people[np.append(True, people[1:] != people[:-1])]
        owner = people // self.id_count
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(starts, append=len(people))
        self.groups[mask] += len(sizes)
        self.smallest[mask] = min(self.smallest[mask], sizes.min())
        self.alone[people[starts[sizes == 1]] % self.id_count, mask // WORD_BITS] |= np.uint64(1 << mask % WORD_BITS)
        for attribute in range(following, len(self.values)):
            self.count(mask | 1 << attribute, self.narrowed(group, rows, attribute), rows)


def _word_count(attributes: int) -> int:
    return math.ceil((1 << attributes) / WORD_BITS)


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group counts by combination, then the ids that are alone in a group."""
    held = list(batches)
    if not sum(b.num_rows for b in held):
        return
    table = pa.Table.from_batches(held)
    ids, people = _codes(table["id"])
    counts = _GroupCounts(ids, len(people), [_codes(table[c])[0] for c in table.column_names if c.startswith("value_")])
    masks = table["mask"].to_numpy()
    for mask in np.unique(masks).tolist():
        rows = np.flatnonzero(masks == mask)
        group = np.zeros(len(rows), "int64")
        for attribute in range(mask.bit_length()):
            if mask >> attribute & 1:
                group = counts.narrowed(group, rows, attribute)
        counts.count(mask, group, rows)
    found, alone = np.flatnonzero(counts.groups), np.flatnonzero(counts.alone.any(axis=1))
    words = [f"alone_{i}" for i in range(counts.alone.shape[1])]
    yield pa.RecordBatch.from_pydict(
        {"mask": pa.array(found, "int32"), "groups": counts.groups[found], "smallest": counts.smallest[found], "id": pa.nulls(len(found), people.type)}
        | {w: pa.nulls(len(found), "int64") for w in words}
    )
    yield pa.RecordBatch.from_pydict(
        {"mask": pa.nulls(len(alone), "int32"), "groups": pa.nulls(len(alone), "int64"), "smallest": pa.nulls(len(alone), "int64"), "id": people.take(pa.array(alone))}
        | {w: counts.alone[alone, i].view("int64") for i, w in enumerate(words)}
    )


def _count_customers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each combination, how many rows have its bit set."""
    customers = np.zeros(0, "int64")
    for batch in batches:
        words = np.stack([c.to_numpy() for c in batch.columns], axis=1)
        bits = np.unpackbits(words.view("uint8"), axis=1, bitorder="little")
        customers = bits.sum(axis=0, dtype="int64") + (customers if len(customers) else 0)
    yield pa.RecordBatch.from_pydict({"mask": pa.array(np.arange(len(customers)), "int32"), "customers": customers})


def combination_risk(df: DataFrame, attributes: Sequence[str], id_column: str = "ID", task_rows: int = 500_000) -> DataFrame:
    """Group sizes for every non-empty combination of ``attributes`` (12 at most).

    Rows with equal values form a group (nulls are equal, and so are NaNs); its size is its
    number of distinct ids, a null id being one of them. Returns ``column_set``,
    ``column_count``, ``groups``, ``smallest_group`` and ``unique_customers`` (ids that are
    alone in a group). An empty table has no groups and a null ``smallest_group``.
    A task counts about ``task_rows`` records at once.
    """
    if not 0 < len(attributes) <= MAX_ATTRIBUTES:
        raise ValueError(f"between 1 and {MAX_ATTRIBUTES} attributes can be combined")
    spark, folder = df.sparkSession, fresh_root(df.sparkSession, "risk")
    names = [f"value_{i}" for i in range(len(attributes))]
    values = [F.col(f"`{a}`").alias(n) for a, n in zip(attributes, names, strict=True)]
    df.select(F.col(id_column).alias("id"), *values).distinct().write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    # The most varied attribute comes first: most combinations contain it, and its groups are small.
    varied = records.agg(*[F.approx_count_distinct(n).alias(n) for n in names]).first()
    names.sort(key=lambda n: -varied[n])
    bits = {n: 1 << i for i, n in enumerate(names)}
    words = [f"alone_{i}" for i in range(_word_count(len(names)))]
    schema = f"mask int, groups long, smallest long, id {records.schema['id'].dataType.simpleString()}, {', '.join(f'{w} long' for w in words)}"

    counted, common = [], records.withColumn("mask", F.lit(0))
    for width in range(1, len(names) + 1):
        following = F.filter(F.array(*map(F.lit, bits.values())), lambda bit: bit > F.col("mask"))
        wider = common.select("id", *names, "mask", F.explode(following).alias("bit")).withColumn("mask", F.col("mask").bitwiseOR(F.col("bit")))
        known = {n: F.when(F.col("mask").bitwiseAND(F.lit(bit)) != 0, F.col(n)) for n, bit in bits.items()}
        needed = [F.when(F.lit(bit) > F.col("mask"), F.col(n)).otherwise(known[n]).alias(n) for n, bit in bits.items()]
        # Values that share a hash only share a task.
        spread = wider.select("id", *needed, "mask", F.xxhash64("mask", *known.values()).alias("place"))
        spread.groupBy("place").agg(F.count("*").alias("records")).write.parquet(f"{folder}/places-{width}")
        places = spark.read.parquet(f"{folder}/places-{width}")
        large = F.broadcast(places.where(F.col("records") > task_rows).select("place"))
        total, largest = places.agg(F.sum("records"), F.max("records")).first()
        if not total:
            break
        tasks = max(spark.sparkContext.defaultParallelism, math.ceil(total / task_rows))
        counted.append(f"{folder}/counted-{width}")
        spread.join(large, "place", "left_anti").repartition(tasks, "place").select("id", *names, "mask").mapInArrow(_count_task, schema).write.parquet(counted[-1])
        if largest <= task_rows:
            break
        spread.join(large, "place", "left_semi").drop("place").write.parquet(f"{folder}/common-{width}")
        common = spark.read.parquet(f"{folder}/common-{width}")
        people = common.select("id", "mask", *[v.alias(n) for n, v in known.items()]).distinct()
        groups = people.groupBy("mask", *names).agg(F.count("*").alias("smallest"), F.min("id").alias("id"))
        here = [F.when(F.shiftright("mask", 6) == i, F.expr("shiftleft(1L, mask & 63)")).otherwise(F.lit(0)).alias(w) for i, w in enumerate(words)]
        sizes = groups.select("mask", F.lit(1).cast("long").alias("groups"), "smallest")
        counted.append(f"{folder}/common-groups-{width}")
        sizes.unionByName(groups.where("smallest = 1").select("id", *here), allowMissingColumns=True).write.parquet(counted[-1])

    found = spark.read.schema(schema).parquet(*counted) if counted else spark.createDataFrame([], schema)
    sizes = found.where("mask is not null").groupBy("mask").agg(F.sum("groups").alias("groups"), F.min("smallest").alias("smallest"))
    alone = found.where("mask is null").groupBy("id").agg(*[F.bit_or(w).alias(w) for w in words]).select(*words)
    unique = alone.mapInArrow(_count_customers, "mask int, customers long").groupBy("mask").agg(F.sum("customers").alias("unique"))

    rows = spark.range(1, 1 << len(names)).select(F.col("id").cast("int").alias("mask")).join(sizes, "mask", "left").join(unique, "mask", "left")
    chosen = [F.when(F.col("mask").bitwiseAND(F.lit(bits[f"value_{i}"])) != 0, F.lit(a)) for i, a in enumerate(attributes)]
    return rows.select(
        F.concat_ws(",", *chosen).alias("column_set"),
        F.bit_count("mask").alias("column_count"),
        F.coalesce("groups", F.lit(0)).cast("long").alias("groups"),
        F.col("smallest").cast("long").alias("smallest_group"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique_customers"),
    )

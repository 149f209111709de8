"""Live premium totals by contract month and risk type.

Each batch stores the latest version that it has of every record, and these are kept for
as long as the stream lives, since a correction may land at any time. Compared with the
versions of earlier batches, they give the difference that the batch makes to the totals:
a correction takes the old premium out and puts the new one in, and a re-sent or an older
row makes none. The totals are the sum of all differences. The versions are a table and
not held in memory, so their number is bounded by the disk alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cleanstar.functions.dates import TABLE_LAYOUTS, parse_date
from cleanstar.functions.hashing import row_digest
from cleanstar.plans import profiles
from cleanstar.streaming.policies import BATCH_COLUMN, read_landed_files

GROUP = ("month_start", "Type_risk")
_CHANGE = "month_start date, Type_risk int, policies long, premium_rows long, cents long"
# The first two decide which version counts; the others follow from the record and the text.
_VERSION = ("landed", "premium_text", "cents", *GROUP)


def record_versions(rows: DataFrame) -> DataFrame:
    """Each policy row as a version of its record, with its group and its premium in cents."""
    shared = [c for c in rows.columns if c not in ("Ingest_ts", "Premium")]
    marked = rows.select(
        F.unhex(row_digest(rows, shared)).alias("record"),
        F.trunc(parse_date(F.col("Date_start_contract"), TABLE_LAYOUTS), "month").alias("month_start"),
        F.col("Type_risk").cast("int").alias("Type_risk"),
        F.unix_micros(F.col("Ingest_ts").cast("timestamp")).alias("landed"),
        F.col("Premium").alias("premium_text"),
        "Premium",
    )
    premium = F.col("Premium")
    finite = F.when(~F.isnan(premium) & (premium < float("inf")), premium).try_cast("decimal(18,2)")
    return profiles.clean_numbers(marked, profiles.TABLE_PROFILE).withColumn("cents", (finite * 100).cast("long")).drop("Premium")


def _latest(versions: DataFrame, *extra: Column) -> DataFrame:
    """Each record's version that counts: the latest, on a tie the greater premium text; a null is lowest."""
    return versions.groupBy("record").agg(F.max(F.struct(*_VERSION)).alias("latest"), *extra)


def changes(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """What the ``new`` versions change in the totals of each group, given all ``earlier`` ones."""
    # Versions of other records can't matter; for a small batch this join is a broadcast.
    held = earlier.join(new.select("record"), "record", "left_semi")
    both = new.withColumn("_held", F.lit(False)).unionByName(held.withColumn("_held", F.lit(True)))
    versions = _latest(both, F.max(F.when(F.col("_held"), F.struct(*_VERSION))).alias("held"))

    def with_premium(version: str) -> Column:
        return F.col(f"{version}.cents").isNotNull().cast("int")

    def cents(version: str) -> Column:
        return F.coalesce(f"{version}.cents", F.lit(0))

    return versions.groupBy("latest.month_start", "latest.Type_risk").agg(
        F.count_if(F.col("held").isNull()).alias("policies"),
        F.sum(with_premium("latest") - with_premium("held")).alias("premium_rows"),
        F.sum(cents("latest") - cents("held")).alias("cents"),
    )


def start_premium_totals_stream(
    spark: SparkSession, source: str, schema: StructType | str, totals_folder: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Read policy rows as they land, in any order, and add each batch's changes to the totals.

    A batch that runs again after a stop replaces its own changes.
    """
    versions = record_versions(read_landed_files(spark, source, schema, max_files_per_trigger))

    def add(batch: DataFrame, batch_id: int) -> None:
        stored, part = f"{totals_folder}/versions", f"{BATCH_COLUMN}={batch_id}"
        _latest(batch).select("record", "latest.*").write.mode("overwrite").parquet(f"{stored}/{part}")
        known = batch.sparkSession.read.parquet(stored)
        new, earlier = (known.where(rows).drop(BATCH_COLUMN) for rows in (F.col(BATCH_COLUMN) == batch_id, F.col(BATCH_COLUMN) < batch_id))
        changes(new, earlier).coalesce(1).write.mode("overwrite").parquet(f"{totals_folder}/changes/{part}")

    return (
        versions.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .queryName("live_premium_totals")
        .trigger(availableNow=True)
        .start()
    )


def read_premium_totals(spark: SparkSession, totals_folder: str) -> DataFrame:
    """Policies, rows with a premium and the premium total by contract month and risk type, as of now."""
    stored = spark.read.schema(_CHANGE).parquet(f"{totals_folder}/changes")
    totals = stored.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("policies", "premium_rows", "cents")])
    total = F.when(F.col("premium_rows") > 0, (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)"))
    return totals.select(*GROUP, "policies", "premium_rows", total.alias("premium_total"))

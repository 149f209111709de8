"""Run lineage stamps for cleaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanstar.clock import RunClock

# Suffix of the data version stamp: cleaning rules version 1, no masking.
DEFAULT_VERSION_SUFFIX = "-v1-DQ-Spark-NoMask"


def data_version(clock: RunClock, suffix: str = DEFAULT_VERSION_SUFFIX) -> str:
    return f"{clock.date_text}{suffix}"


def stamp_run(
    df: DataFrame,
    clock: RunClock,
    version_suffix: str = DEFAULT_VERSION_SUFFIX,
    renewal_column: str = "Date_last_renewal",
) -> DataFrame:
    """Set ``Processing_Timestamp`` and ``Data_Version``; add ``Last_Modified`` if absent.

    The two stamps replace columns of those names. ``Last_Modified`` is the last
    renewal date when known, else the processing timestamp; an existing
    ``Last_Modified`` column is left alone.
    """
    stamp = F.lit(clock.stamp_text)
    df = df.withColumns(
        {
            "Processing_Timestamp": stamp,
            "Data_Version": F.lit(data_version(clock, version_suffix)),
        }
    )
    if "Last_Modified" in df.columns:
        return df
    renewal = F.col(renewal_column).cast("string") if renewal_column in df.columns else F.lit(None).cast("string")
    return df.withColumn("Last_Modified", F.coalesce(renewal, stamp))

"""Headed CSV folders: the exchange format of the cleaned policy data.

Writing keeps every value exactly: fields are quoted when needed with inner
quotes doubled, nulls are empty fields and empty strings are ``""``, and no
value is trimmed. Reading back with the writer's schema returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Read marker for a quoted empty field, told apart from an unquoted empty (null) one.
_EMPTY_MARK = "\u0000empty\u0000"

#: Rows of one file at most. A file is read back by one task, so it must not grow with the table.
ROWS_PER_FILE = 200_000

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_folder(df: DataFrame, folder: str) -> int:
    """Write ``df`` as a folder of headed CSV files, replacing the folder; returns rows written."""
    observation = Observation(f"csv_rows_{abs(hash(folder))}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").options(**_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(folder)
    return observation.get["rows"]


def read_csv_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv_folder` with the given column types.

    Quoted fields may span lines, so files are read whole (``multiLine``); the
    folder's many files still read in parallel.
    """
    df = (
        spark.read.schema(schema)
        .options(**_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .csv(folder)
    )
    strings = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in strings})

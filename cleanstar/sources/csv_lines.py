"""Parse delivered CSV files held as a table of text lines.

Input rows are ``(file_name, line_no, line)``: one row per physical line. Each
file is parsed by its own header (line 1), so files may list the columns in any
order. The work is a join of data lines to their file's header plus per-line
expressions: splitting, unquoting and field lookup are regular expressions and
array functions, all JVM-side.

Header lookup is a join on ``file_name``. When the number of files is small
enough the headers are broadcast; otherwise the join shuffles and lines are
spread over ``salt_buckets`` sub-keys (by line number), the header being copied
to each, so one huge file cannot pile up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field values that mean "missing", after unquoting: the standard NA tokens of CSV readers.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The thirty columns of a policy file, in their standard order.
POLICY_FILE_COLUMNS = (
    "ID", "Date_start_contract", "Date_last_renewal", "Date_next_renewal", "Date_birth",
    "Date_driving_licence", "Distribution_channel", "Seniority", "Policies_in_force", "Max_policies",
    "Max_products", "Lapse", "Date_lapse", "Payment", "Premium", "Cost_claims_year", "N_claims_year",
    "N_claims_history", "R_Claims_history", "Type_risk", "Area", "Second_driver", "Year_matriculation",
    "Power", "Cylinder_capacity", "Value_vehicle", "N_doors", "Type_fuel", "Length", "Weight",
)

# One field: quoted segments (commas allowed inside) or any character but comma and quote.
_FIELD = r'(?:"[^"]*+"|[^,"])*+'
_BALANCED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_WITH_COMMA = rf"({_FIELD}),"
_QUOTED = r'(?s)^".*"\z'

# A malformed line's stored text, its field count and the count that its header asks for.
REJECTED_COLUMN = "_rejected"

# Above this many files, headers are joined with a shuffle instead of a broadcast.
MAX_BROADCAST_FILES = 200_000


@dataclass(frozen=True)
class ParsedLines:
    """The data lines of delivered files, each split once.

    ``checked`` has ``file_name``, ``line_no``, one text column per field name (all null
    for a malformed line) and :data:`REJECTED_COLUMN`, which is null for accepted lines.
    Store it and wrap the stored table to read both parts without parsing again.
    """

    checked: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.checked.where(F.col(REJECTED_COLUMN).isNull()).drop(REJECTED_COLUMN)

    @property
    def quarantined(self) -> DataFrame:
        rejected = self.checked.where(F.col(REJECTED_COLUMN).isNotNull())
        return rejected.select("file_name", "line_no", f"{REJECTED_COLUMN}.*")


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing ``\\r``."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """The line's raw fields (quotes kept), or null when a quote is left open."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_WITH_COMMA), 1)
    return F.when(line.rlike(_BALANCED_LINE), fields)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and turn doubled quotes inside into one."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def clean_fields(raw_fields: Column) -> Column:
    """Unquote every field and turn NA tokens into nulls."""
    na = F.array(*[F.lit(t) for t in NA_TOKENS])
    return F.transform(
        raw_fields,
        lambda f: F.when(~F.array_contains(na, unquote(f)), unquote(f)),
    )


def _normalized_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_name",
        "line_no",
        F.col("line").alias("raw_line"),
        strip_carriage_return(F.col("line")).alias("line"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names (unquoted) and their count."""
    header_lines = _normalized_lines(lines.where(F.col("line_no") == 1))
    names = F.transform(split_fields(F.col("line")), lambda f: unquote(f))
    return header_lines.select(
        "file_name",
        names.alias("header"),
        F.array_size(names).alias("expected"),
    )


def _attach_headers(data: DataFrame, headers: DataFrame, file_count: int | None, salt_buckets: int) -> DataFrame:
    if file_count is not None and file_count <= MAX_BROADCAST_FILES:
        return data.join(F.broadcast(headers), "file_name", "left")
    salted_data = data.withColumn("_salt", F.pmod(F.col("line_no"), F.lit(salt_buckets)))
    salted_headers = headers.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_data.join(salted_headers, ["file_name", "_salt"], "left").drop("_salt")


def parse_csv_lines(
    lines: DataFrame,
    columns: Sequence[str] = POLICY_FILE_COLUMNS,
    file_count: int | None = None,
    salt_buckets: int = 16,
) -> ParsedLines:
    """Split data lines into one text column per name in ``columns``, by each file's header.

    A column that a file's header lacks is null in that file's rows.
    Empty lines (after one trailing carriage return is dropped) are skipped. A data
    line whose field count differs from its header's, or that ends inside an open
    quote, is quarantined with its stored text, field count (null for an open
    quote) and the expected count. ``file_count`` lets the caller allow a
    broadcast of the headers; when unknown, the join shuffles.
    """
    data = _normalized_lines(lines.where(F.col("line_no") > 1)).where(F.col("line") != "")
    split = _split_lines(data, file_headers(lines), file_count, salt_buckets)
    values = F.col("_values")
    rejected = F.struct(F.col("raw_line").alias("line"), F.col("_count").alias("fields"), "expected")
    checked = split.withColumn("_values", F.when(F.col("_fits"), clean_fields(F.col("_raw_fields")))).select(
        "file_name",
        "line_no",
        *[F.get(values, F.array_position(F.col("header"), name).cast("int") - 1).alias(name) for name in columns],
        F.when(~F.col("_fits"), rejected).alias(REJECTED_COLUMN),
    )
    return ParsedLines(checked)


def _split_lines(data: DataFrame, headers: DataFrame, file_count: int | None, salt_buckets: int) -> DataFrame:
    """``data`` with its raw fields, their count, the file's header and whether both fit.

    Whether they fit is one condition on both sides of the join, so a filter on it stays
    above the join and no line is split a second time below.
    """
    split = data.withColumn("_raw_fields", split_fields(F.col("line")))
    count = F.array_size("_raw_fields")
    return _attach_headers(split, headers, file_count, salt_buckets).withColumns(
        {"_count": count, "_fits": F.coalesce(count == F.col("expected"), F.lit(False))}
    )


def file_summary(
    lines: DataFrame,
    columns: Sequence[str] = POLICY_FILE_COLUMNS,
    file_count: int | None = None,
    salt_buckets: int = 16,
) -> DataFrame:
    """Per file: header shape, line endings, and data lines accepted or quarantined.

    All lines are marked in one pass and then counted by file.
    """
    is_data = (F.col("line_no") > 1) & (F.col("line") != "")
    marked = _split_lines(_normalized_lines(lines), file_headers(lines), file_count, salt_buckets)
    return marked.groupBy("file_name").agg(
        F.max("expected").alias("header_fields"),
        F.coalesce(F.max(F.col("header") == F.array(*[F.lit(c) for c in columns])), F.lit(False)).alias("standard_order"),
        F.max(F.col("raw_line").endswith("\r")).alias("crlf"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & F.col("_fits")).alias("accepted"),
        F.count_if(is_data & ~F.col("_fits")).alias("quarantined"),
    )

"""End-to-end jobs of the motor-policy warehouse.

* :func:`run_enrich` — raw table to table with synthetic identities.
* :func:`run_clean` — enriched table to the high-quality table (table profile).
* :func:`run_load_warehouse` — high-quality table to the two dimensions and the fact.
* :func:`run_refresh` — the three in order, resumable: a stage whose output was
  committed by an earlier attempt of the same run is skipped.
* :func:`run_csv_cleaning` — delivered CSV files to a cleaned CSV folder, a change
  audit table and a quarantine table (file profile).

Jobs write through a :class:`~cleanstar.sources.tables.TableStore`, count rows with
observations on the writing pass, and log rows read and written.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.clock import RunClock
from cleanstar.functions import numbers
from cleanstar.functions.identity import IdentityKeying
from cleanstar.operators import audit, warehouse
from cleanstar.operators.checks import require_columns
from cleanstar.operators.identity import attach_identity
from cleanstar.plans import profiles
from cleanstar.sources import csv_files, csv_types
from cleanstar.sources.csv_lines import ParsedLines, file_headers, parse_csv_lines
from cleanstar.sources.delivered_files import drop_resent_files, read_delivered_lines
from cleanstar.sources.tables import TableStore, fresh_root

log = logging.getLogger(__name__)

ENRICHED_TABLE = "motor_policies_enriched"
HIGH_QUALITY_TABLE = "motor_policies_high_quality"
CSV_AUDIT_TABLE = "policy_csv_changes"
CSV_QUARANTINE_TABLE = "policy_csv_quarantine"
CSV_REJECTED_TABLE = "policy_csv_rejected"
CSV_PARSED_TABLE = "policy_csv_parsed"
CSV_STAGED_TABLE = "policy_csv_cleaned_staged"
CSV_TYPED_TABLE = "delivered_csv_typed"
CSV_TYPES_TABLE = "delivered_csv_types"


@dataclass(frozen=True)
class StageResult:
    table: str
    rows_read: int | None
    rows_written: int | None
    skipped: bool = False


def run_tag(clock: RunClock, keying: IdentityKeying, *parts: str) -> str:
    """Identity of one run's parameters; versions written by that run carry it."""
    material = "|".join([clock.stamp_text, str(keying.seed), keying.locale, *parts])
    return hashlib.sha256(material.encode()).hexdigest()[:16]


def enrich(raw: DataFrame, name_pool: DataFrame, keying: IdentityKeying = IdentityKeying()) -> DataFrame:
    """Every raw row with its identity columns appended (fails early without ``ID``)."""
    return attach_identity(require_columns(raw, [profiles.KEY_COLUMN]), name_pool, keying, profiles.KEY_COLUMN)


def clean_table(enriched: DataFrame, clock: RunClock, **privacy_options) -> DataFrame:
    return profiles.clean_table_profile(enriched, clock, **privacy_options)


def clean_file(df: DataFrame, clock: RunClock) -> DataFrame:
    """File-profile cleaning without identities (dates, year, age, numbers, blanks)."""
    return audit.cleaned_rows(audit.clean_with_audit(df, clock))


def clean_file_with_identity(
    df: DataFrame, name_pool: DataFrame, clock: RunClock, keying: IdentityKeying = IdentityKeying()
) -> DataFrame:
    return attach_identity(clean_file(df, clock), name_pool, keying, profiles.KEY_COLUMN)


def _observed_input(df: DataFrame, name: str):
    from pyspark.sql import Observation

    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def _write_stage(store: TableStore, table: str, source: DataFrame, build, tag: str | None) -> StageResult:
    """Write ``build(source)``; rows read are counted on ``source`` in the same pass."""
    observed, observation = _observed_input(source, f"read_{table}_{uuid.uuid4().hex[:6]}")
    written = store.write(table, build(observed), tag=tag)
    read = observation.get.get("rows")
    log.info("table %s: %s rows read, %s rows written", table, read, written)
    return StageResult(table, read, written)


def _skipped(store: TableStore, table: str, tag: str) -> StageResult:
    rows = store.read(table, tag=tag).count()
    log.info("table %s already committed by this run (%s rows); skipped", table, rows)
    return StageResult(table, rows, rows, skipped=True)


def run_enrich(
    store: TableStore,
    raw: DataFrame,
    name_pool: DataFrame,
    keying: IdentityKeying = IdentityKeying(),
    tag: str | None = None,
) -> StageResult:
    """Write the enriched table (a new version replaces the previous one on commit)."""
    return _write_stage(store, ENRICHED_TABLE, raw, lambda df: enrich(df, name_pool, keying), tag)


def run_clean(
    store: TableStore,
    clock: RunClock,
    tag: str | None = None,
    source_table: str = ENRICHED_TABLE,
    target_table: str = HIGH_QUALITY_TABLE,
    **privacy_options,
) -> StageResult:
    """Read the enriched table by name, clean it with the table profile, write the high-quality table."""
    enriched = store.read(source_table, tag=tag)
    return _write_stage(store, target_table, enriched, lambda df: clean_table(df, clock, **privacy_options), tag)


def run_load_warehouse(
    store: TableStore,
    clock: RunClock,
    tag: str | None = None,
    source_table: str = HIGH_QUALITY_TABLE,
    accept: str = "true",
) -> list[StageResult]:
    """Rebuild ``dim_customer``, ``dim_vehicle`` and the partitioned fact.

    Only rows that meet the SQL condition ``accept`` are loaded.

    Each table's NOT NULL and overflow checks run inside its writing job; a
    failure raises and leaves that table's previous version current.
    """
    cleaned = store.read(source_table, tag=tag).where(accept)
    results = []
    for spec in warehouse.WAREHOUSE_TABLES:
        if tag and store.committed_tag(spec.name, tag):
            results.append(_skipped(store, spec.name, tag))
            continue
        rows = warehouse.build_table(cleaned, spec, clock, guard=True)
        written = store.write(spec.name, rows, partition_by=spec.partition_by, tag=tag)
        log.info("table %s: %s rows written", spec.name, written)
        results.append(StageResult(spec.name, None, written))
    return results


def run_refresh(
    store: TableStore,
    raw: DataFrame,
    name_pool: DataFrame,
    clock: RunClock,
    keying: IdentityKeying = IdentityKeying(),
    run_key: str = "",
) -> list[StageResult]:
    """Enrich, clean and load with one clock, seed and locale; resumable after a stop.

    Every version written carries a tag derived from the run's parameters and
    ``run_key`` (name the input, e.g. its path and snapshot). Rerunning with the
    same arguments skips each stage whose output that run already committed and
    continues from the first missing one; a stage is never visible half-written.
    """
    tag = run_tag(clock, keying, run_key)
    results = []
    if store.committed_tag(ENRICHED_TABLE, tag):
        results.append(_skipped(store, ENRICHED_TABLE, tag))
    else:
        results.append(run_enrich(store, raw, name_pool, keying, tag))
    if store.committed_tag(HIGH_QUALITY_TABLE, tag):
        results.append(_skipped(store, HIGH_QUALITY_TABLE, tag))
    else:
        results.append(run_clean(store, clock, tag))
    results.extend(run_load_warehouse(store, clock, tag))
    return results


def results_frame(spark: SparkSession, results: list[StageResult], names=None) -> DataFrame:
    """``(table_name, row_count)`` rows for the given stage results."""
    rows = [(r.table, int(r.rows_written)) for r in results if names is None or r.table in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


@dataclass(frozen=True)
class CsvCleaning:
    """File-profile cleaning of delivered CSV files, from one table of lines with their events."""

    lines: DataFrame

    def cleaned(self, name_pool: DataFrame, keying: IdentityKeying = IdentityKeying()) -> DataFrame:
        return attach_identity(audit.cleaned_rows(ParsedLines(self.lines).accepted), name_pool, keying, profiles.KEY_COLUMN)

    def audit(self) -> DataFrame:
        return audit.audit_events(self.lines, keys=("file_name", "line_no"))

    def quarantined(self) -> DataFrame:
        return ParsedLines(self.lines).quarantined


def clean_csv_lines(lines: DataFrame, clock: RunClock, file_count: int | None = None) -> CsvCleaning:
    """Parse delivered CSV lines and clean them with the file profile.

    Malformed lines stay in the table with null values, which raise no event.
    """
    return CsvCleaning(audit.clean_with_audit(parse_csv_lines(lines, file_count=file_count).checked, clock))


def run_csv_cleaning(
    store: TableStore,
    lines: DataFrame,
    name_pool: DataFrame,
    clock: RunClock,
    csv_folder: str,
    keying: IdentityKeying = IdentityKeying(),
    file_count: int | None = None,
) -> dict[str, int | None]:
    """Clean delivered CSV files; write the cleaned CSV folder, the audit and the quarantine.

    The parse-and-clean pass runs once: its result (all data lines with their events)
    is staged as a table, and the three outputs are cheap projections of it.
    """
    read = store.write(CSV_STAGED_TABLE, clean_csv_lines(lines, clock, file_count).lines)
    staged = CsvCleaning(store.read(CSV_STAGED_TABLE))
    quarantined = store.write(CSV_QUARANTINE_TABLE, staged.quarantined())
    audit_rows = store.write(CSV_AUDIT_TABLE, staged.audit())
    written = csv_files.write_csv_folder(staged.cleaned(name_pool, keying), csv_folder)
    report = {"rows_read": read, "rows_written": written, "audit_rows": audit_rows, "quarantined": quarantined}
    log.info("policy CSV cleaning: %s", report)
    return report


#: Columns of delivered files that the policy table holds as numbers; the others stay text.
INTEGER_COLUMNS = ("Distribution_channel", "Lapse", "Payment", "Type_risk", "Area", "Second_driver", "N_doors")
DOUBLE_COLUMNS = ("R_Claims_history",)
LOADABLE = "ID is not null and Date_start_contract is not null"


def type_delivered_rows(rows: DataFrame) -> DataFrame:
    """Rows of delivered files with the column types of the policy table."""
    typed = {c: numbers.strict_integer(F.col(c), "int") for c in INTEGER_COLUMNS}
    typed |= {c: numbers.strict_double(F.col(c)) for c in DOUBLE_COLUMNS}
    return rows.withColumns(typed | {profiles.KEY_COLUMN: numbers.strict_integer(F.col(profiles.KEY_COLUMN), "bigint")})


def run_csv_folder_load(
    store: TableStore, csv_folder: str, name_pool: DataFrame, clock: RunClock, keying: IdentityKeying = IdentityKeying()
) -> list[StageResult]:
    """Parse a folder of delivered CSV files, enrich and clean the rows, and load the warehouse.

    Files that were sent again load once. Malformed lines go to the quarantine table.
    Rows without a customer ID or contract start are not loaded; they go to a table of
    rejected rows. ``file_name`` and ``line_no`` tell where each row was delivered.
    """
    lines = drop_resent_files(read_delivered_lines(store.spark, csv_folder, fresh_root(store.spark, "delivered-lines")))
    parsed = parse_csv_lines(lines, file_count=lines.where("line_no = 1").count())
    store.write(CSV_PARSED_TABLE, parsed.checked)
    parsed = ParsedLines(store.read(CSV_PARSED_TABLE))
    store.write(CSV_QUARANTINE_TABLE, parsed.quarantined)
    rows = type_delivered_rows(parsed.accepted)
    store.write(HIGH_QUALITY_TABLE, clean_table(enrich(rows, name_pool, keying), clock))
    store.write(CSV_REJECTED_TABLE, store.read(HIGH_QUALITY_TABLE).where(f"not ({LOADABLE})"))
    return run_load_warehouse(store, clock, accept=LOADABLE)


def run_typed_csv_load(store: TableStore, lines: DataFrame) -> None:
    """Load delivered CSV files, whatever their columns, into a table with inferred column types.

    Writes the accepted rows, each column in the narrowest type that holds all of its
    values, the quarantined lines, and a report of the types: for each column and type of
    value its column's type, a count and the first such value.
    """
    headers = file_headers(lines)
    columns = csv_types.header_columns(headers)
    store.write(CSV_PARSED_TABLE, parse_csv_lines(lines, columns, file_count=headers.count()).checked)
    parsed = ParsedLines(store.read(CSV_PARSED_TABLE))
    store.write(CSV_QUARANTINE_TABLE, parsed.quarantined)
    store.write(CSV_TYPES_TABLE, csv_types.profile_values(parsed.accepted, headers, columns))
    found: dict[str, list[str]] = {name: [] for name in columns}
    for row in store.read(CSV_TYPES_TABLE).select("column_name", "value_type").collect():
        found[row["column_name"]].append(row["value_type"])
    store.write(CSV_TYPED_TABLE, csv_types.typed_rows(parsed.accepted, {name: csv_types.merged_type(types) for name, types in found.items()}))


def csv_type_report(store: TableStore) -> DataFrame:
    """The types that the last typed load found, with the values that forced them."""
    profile, typed = store.read(CSV_TYPES_TABLE), store.read(CSV_TYPED_TABLE)
    types = store.spark.createDataFrame(typed.drop("file_name", "line_no").dtypes, "column_name string, column_type string")
    return profile.join(F.broadcast(types), "column_name").select(
        "column_name", "column_type", "value_type", "value_count", "first_file", "first_line", "first_value"
    )

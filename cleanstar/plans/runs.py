"""Ready-to-run jobs and reports over a folder of input tables.

Every function takes ``(spark, tables_dir)`` and keyword parameters, reads the
tables it needs from ``tables_dir`` (``motor_policies``, ``name_pool``,
``policy_csv_lines``) and returns a DataFrame. Jobs that write tables write them
under a new folder in the cluster's shared work folder (``spark.checkpoint.dir``)
and return what they wrote, read back.

The run clock defaults to the current time; pass ``as_of`` to fix the instant that
stamps, ages and years refer to.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.clock import RunClock
from cleanstar.functions.identity import IdentityKeying
from cleanstar.operators import checks, cleaning, identity, lineage, privacy, risk, warehouse
from cleanstar.plans import jobs, mart, profiles, reports
from cleanstar.sources import csv_files
from cleanstar.sources.csv_lines import file_summary, parse_csv_lines
from cleanstar.sources.named_tables import NamedTables
from cleanstar.sources.tables import TableStore, fresh_root, read_table, snapshot_key

RAW = "motor_policies"
NAME_POOL = "name_pool"
CSV_LINES = "policy_csv_lines"

#: What an outsider may know about a customer.
KNOWN_ATTRIBUTES = (
    "Date_birth", "Date_driving_licence", "Area", "Type_fuel", "Year_matriculation", "Power", "Cylinder_capacity", "N_doors",
)

def _keying(seed: int, locale: str) -> IdentityKeying:
    return IdentityKeying(seed=seed, locale=locale)


def raw_policies(spark: SparkSession, tables_dir: str, spread: bool = False) -> DataFrame:
    """The raw table; ``spread`` it to clean a table of very few splits on all cores."""
    return read_table(spark, tables_dir, RAW, spread)


def _name_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, NAME_POOL)


def _csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CSV_LINES, spread=True)


def _raw_columns(spark: SparkSession, tables_dir: str) -> list[str]:
    return raw_policies(spark, tables_dir).columns


def _date_columns(spark: SparkSession, tables_dir: str) -> list[str]:
    return [c for c in _raw_columns(spark, tables_dir) if c.startswith("Date_")]


# --- lazily computed stages -------------------------------------------------


def enriched_policies(spark, tables_dir, seed=42, locale="en_US") -> DataFrame:
    return jobs.enrich(raw_policies(spark, tables_dir, spread=True), _name_pool(spark, tables_dir), _keying(seed, locale))


def cleaned_policies(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    return jobs.clean_table(enriched_policies(spark, tables_dir, seed, locale), RunClock.of(as_of))


def fact_rows(spark, tables_dir, as_of=None, seed=42, locale="en_US", guard=False) -> DataFrame:
    as_of = RunClock.of(as_of)
    cleaned = cleaned_policies(spark, tables_dir, as_of, seed, locale)
    return warehouse.build_table(cleaned, warehouse.FACT_POLICY_ACTIVITY, as_of, guard=guard)


def dimension_rows(spark, tables_dir, spec, as_of=None, seed=42, locale="en_US", guard=False) -> DataFrame:
    as_of = RunClock.of(as_of)
    cleaned = cleaned_policies(spark, tables_dir, as_of, seed, locale)
    return warehouse.build_table(cleaned, spec, as_of, guard=guard)


def _csv_cleaning(spark, tables_dir, as_of=None) -> jobs.CsvCleaning:
    lines = _csv_lines(spark, tables_dir)
    file_count = lines.where("line_no = 1").count()
    return jobs.clean_csv_lines(lines, RunClock.of(as_of), file_count=file_count)


# --- raw-table checks and summaries ----------------------------------------


def require_policy_columns(spark, tables_dir, required=("ID",)) -> DataFrame:
    """The raw table unchanged when it has every required column; raises otherwise."""
    return checks.require_columns(raw_policies(spark, tables_dir), required)


def preview_policies(spark, tables_dir, n=10) -> DataFrame:
    """Any ``n`` raw rows."""
    return raw_policies(spark, tables_dir).limit(n)


def distinct_policy_ids(spark, tables_dir) -> DataFrame:
    return raw_policies(spark, tables_dir).select("ID").distinct().orderBy(F.col("ID").asc_nulls_first())


def count_distinct_policy_ids(spark, tables_dir) -> DataFrame:
    """Exact distinct IDs; a null ID counts as one value."""
    ids = raw_policies(spark, tables_dir).select("ID").distinct()
    return ids.agg(F.count(F.lit(1)).cast("bigint").alias("distinct_ids"))


def approx_distinct_policy_ids(spark, tables_dir, relative_error=0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null IDs, one pass, fixed memory."""
    raw = raw_policies(spark, tables_dir)
    return raw.agg(F.approx_count_distinct("ID", relative_error).cast("bigint").alias("approx_distinct_ids"))


def drop_repeated_policy_rows(spark, tables_dir) -> DataFrame:
    """One copy of each distinct raw row (null equals null, NaN equals NaN)."""
    return raw_policies(spark, tables_dir).distinct()


def date_value_catalog(spark, tables_dir) -> DataFrame:
    return reports.date_value_catalog(raw_policies(spark, tables_dir), _date_columns(spark, tables_dir))


def date_layout_usage(spark, tables_dir) -> DataFrame:
    return reports.date_layout_usage(raw_policies(spark, tables_dir), _date_columns(spark, tables_dir))


# --- single cleaning stages over the raw table ------------------------------


def standardize_dates_table_profile(spark, tables_dir) -> DataFrame:
    return profiles.standardize_dates(raw_policies(spark, tables_dir), profiles.TABLE_PROFILE)


def clean_numbers_table_profile(spark, tables_dir) -> DataFrame:
    return profiles.clean_numbers(raw_policies(spark, tables_dir), profiles.TABLE_PROFILE)


def check_year_matriculation(spark, tables_dir, as_of=None) -> DataFrame:
    return profiles.check_year(raw_policies(spark, tables_dir), profiles.TABLE_PROFILE, RunClock.of(as_of))


def check_birth_date_age(spark, tables_dir, as_of=None) -> DataFrame:
    standardized = standardize_dates_table_profile(spark, tables_dir)
    return profiles.check_birth_age(standardized, RunClock.of(as_of))


def null_zero_and_blank_placeholders(spark, tables_dir) -> DataFrame:
    return profiles.null_placeholders(clean_numbers_table_profile(spark, tables_dir))


def stamp_policy_lineage(spark, tables_dir, as_of=None) -> DataFrame:
    return lineage.stamp_run(standardize_dates_table_profile(spark, tables_dir), RunClock.of(as_of))


def clean_policies_file_profile(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    raw = raw_policies(spark, tables_dir, spread=True)
    return jobs.clean_file_with_identity(raw, _name_pool(spark, tables_dir), RunClock.of(as_of), _keying(seed, locale))


def cleaning_null_profile(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    pool, clock, keying = _name_pool(spark, tables_dir), RunClock.of(as_of), _keying(seed, locale)
    return reports.cleaning_null_profile(
        raw_policies(spark, tables_dir), lambda df: jobs.clean_table(jobs.enrich(df, pool, keying), clock)
    )


def profile_difference_report(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    columns = _raw_columns(spark, tables_dir)
    return reports.profile_difference_report(
        enriched_policies(spark, tables_dir, seed, locale), RunClock.of(as_of), columns
    )


def warehouse_cast_violations(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    return warehouse.cast_violations(cleaned_policies(spark, tables_dir, as_of, seed, locale))


def premium_by_renewal_year(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    return reports.premium_by_renewal_year(cleaned_policies(spark, tables_dir, as_of, seed, locale))


# --- identities and privacy -------------------------------------------------


def synthetic_identity_map(spark, tables_dir, seed=42, locale="en_US") -> DataFrame:
    return identity.identity_map(raw_policies(spark, tables_dir), _name_pool(spark, tables_dir), _keying(seed, locale))


def plate_collisions(spark, tables_dir, seed=42, locale="en_US") -> DataFrame:
    return reports.plate_collisions(synthetic_identity_map(spark, tables_dir, seed, locale))


def hash_plate_numbers(spark, tables_dir, *, salt: str, seed=42, locale="en_US") -> DataFrame:
    return privacy.plate_hashes(enriched_policies(spark, tables_dir, seed, locale), salt)


def mask_policy_pii(
    spark,
    tables_dir,
    *,
    salt: str,
    hash_columns=("LicensePlateNumber",),
    drop_columns=("SSN",),
    as_of=None,
    seed=42,
    locale="en_US",
) -> DataFrame:
    cleaned = cleaned_policies(spark, tables_dir, as_of, seed, locale)
    return privacy.mask_columns(cleaned, salt, hash_columns, drop_columns)


def reidentification_risk(spark, tables_dir, *, salt: str, attributes=KNOWN_ATTRIBUTES, as_of=None, seed=42, locale="en_US") -> DataFrame:
    """How easily customers of the masked policy table are singled out by what an outsider may know.

    One row for each combination of ``attributes``: its groups, the smallest one, and the
    customers that are alone in a group.
    """
    return risk.combination_risk(mask_policy_pii(spark, tables_dir, salt=salt, as_of=as_of, seed=seed, locale=locale), attributes)


def maintain_identity_map(spark, tables_dir, batches=3, seed=42, locale="en_US", root=None) -> DataFrame:
    """Feed the raw table to the stored identity map in ``batches`` Ingest_ts ranges."""
    from cleanstar.plans import identity_store

    store = TableStore(spark, root or fresh_root(spark, "identity-map"))
    raw = raw_policies(spark, tables_dir)
    pool = _name_pool(spark, tables_dir)
    for batch in identity_store.ingest_time_batches(raw, batches):
        identity_store.merge_identity_map(store, batch, pool, _keying(seed, locale))
    return identity_store.read_identity_map(store)


# --- jobs that write tables ---------------------------------------------------


def enrich_policies_with_identity(spark, tables_dir, seed=42, locale="en_US", root=None) -> DataFrame:
    store = TableStore(spark, root or fresh_root(spark, "enrich"))
    jobs.run_enrich(store, raw_policies(spark, tables_dir, spread=True), _name_pool(spark, tables_dir), _keying(seed, locale))
    return store.read(jobs.ENRICHED_TABLE)


def clean_policies_table_profile(spark, tables_dir, as_of=None, seed=42, locale="en_US", root=None) -> DataFrame:
    store = TableStore(spark, root or fresh_root(spark, "clean"))
    jobs.run_enrich(store, raw_policies(spark, tables_dir, spread=True), _name_pool(spark, tables_dir), _keying(seed, locale))
    jobs.run_clean(store, RunClock.of(as_of))
    return store.read(jobs.HIGH_QUALITY_TABLE)


def _load(spark, tables_dir, as_of, seed, locale, root, names) -> tuple[TableStore, list[jobs.StageResult]]:
    store = TableStore(spark, root or fresh_root(spark, "warehouse"))
    results = jobs.run_refresh(
        store,
        raw_policies(spark, tables_dir, spread=True),
        _name_pool(spark, tables_dir),
        RunClock.of(as_of),
        _keying(seed, locale),
        run_key=f"{tables_dir}/{snapshot_key(spark, [f'{tables_dir}/{name}.parquet' for name in (RAW, NAME_POOL)])}",
    )
    return store, results


def refresh_policy_warehouse(spark, tables_dir, as_of=None, seed=42, locale="en_US", root=None) -> DataFrame:
    """Enrich, clean and load; rerunning with the same ``root`` resumes where a stop left off."""
    _, results = _load(spark, tables_dir, as_of, seed, locale, root, None)
    return jobs.results_frame(spark, results, {s.name for s in warehouse.WAREHOUSE_TABLES})


def load_policy_warehouse(spark, tables_dir, as_of=None, seed=42, locale="en_US", root=None) -> DataFrame:
    as_of = RunClock.of(as_of)
    store = TableStore(spark, root or fresh_root(spark, "load"))
    store.write(jobs.HIGH_QUALITY_TABLE, cleaned_policies(spark, tables_dir, as_of, seed, locale))
    results = jobs.run_load_warehouse(store, as_of)
    return jobs.results_frame(spark, results)


def policy_row_counts(spark, tables_dir, as_of=None, seed=42, locale="en_US", root=None) -> DataFrame:
    """Row counts of every stage of one refresh run, for reconciliation."""
    _, results = _load(spark, tables_dir, as_of, seed, locale, root, None)
    counts = {r.table: r for r in results}
    enriched = counts[jobs.ENRICHED_TABLE]
    rows = [
        ("raw", int(enriched.rows_read)),
        ("enriched", int(enriched.rows_written)),
        ("cleaned", int(counts[jobs.HIGH_QUALITY_TABLE].rows_written)),
        ("dim_customer", int(counts["dim_customer"].rows_written)),
        ("dim_vehicle", int(counts["dim_vehicle"].rows_written)),
        ("fact_policy_activity", int(counts["fact_policy_activity"].rows_written)),
    ]
    return spark.createDataFrame(rows, "stage string, row_count bigint")


def _written_table(spark, tables_dir, spec, as_of, seed, locale, root) -> DataFrame:
    as_of = RunClock.of(as_of)
    store = TableStore(spark, root or fresh_root(spark, spec.name))
    rows = warehouse.build_table(cleaned_policies(spark, tables_dir, as_of, seed, locale), spec, as_of)
    store.write(spec.name, rows, partition_by=spec.partition_by)
    return store.read(spec.name).select(*[c.name for c in spec.columns])


def build_dim_customer(spark, tables_dir, as_of=None, seed=42, locale="en_US", root=None) -> DataFrame:
    return _written_table(spark, tables_dir, warehouse.DIM_CUSTOMER, as_of, seed, locale, root)


def build_dim_vehicle(spark, tables_dir, as_of=None, seed=42, locale="en_US", root=None) -> DataFrame:
    return _written_table(spark, tables_dir, warehouse.DIM_VEHICLE, as_of, seed, locale, root)


def build_fact_policy_activity(spark, tables_dir, as_of=None, seed=42, locale="en_US", root=None) -> DataFrame:
    return _written_table(spark, tables_dir, warehouse.FACT_POLICY_ACTIVITY, as_of, seed, locale, root)


def fact_rows_for_start_range(
    spark,
    tables_dir,
    start_from=dt.date(2015, 1, 1),
    start_to=dt.date(2015, 3, 31),
    as_of=None,
    seed=42,
    locale="en_US",
    root=None,
) -> DataFrame:
    """Fact rows whose contract start lies in the inclusive range, read with partition pruning."""
    fact = build_fact_policy_activity(spark, tables_dir, as_of, seed, locale, root)
    return fact.where(F.col("Date_start_contract").between(F.lit(start_from), F.lit(start_to)))


def validate_fact_not_null(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    """Null counts of the fact's NOT NULL columns; raises when any is above zero."""
    fact = fact_rows(spark, tables_dir, as_of, seed, locale, guard=False)
    counts = checks.null_counts(fact, warehouse.FACT_POLICY_ACTIVITY.not_null_columns)
    checks.raise_on_nulls(counts)
    return counts


def export_clean_policies_csv(spark, tables_dir, as_of=None, seed=42, locale="en_US", folder=None) -> DataFrame:
    cleaned = cleaned_policies(spark, tables_dir, as_of, seed, locale)
    target = folder or fresh_root(spark, "policies-csv")
    csv_files.write_csv_folder(cleaned, target)
    return csv_files.read_csv_folder(spark, target, cleaned.schema)


# --- reports over the warehouse tables ----------------------------------------


def fact_rows_per_partition(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    return reports.rows_per_value(fact_rows(spark, tables_dir, as_of, seed, locale), "Date_start_contract")


def claims_by_contract_month(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    return reports.claims_by_contract_month(fact_rows(spark, tables_dir, as_of, seed, locale))


def lapse_rate_by_channel(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    return reports.lapse_rate_by_channel(fact_rows(spark, tables_dir, as_of, seed, locale))


def claims_frequency_by_risk_type(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    return reports.claims_frequency_by_risk_type(fact_rows(spark, tables_dir, as_of, seed, locale))


def premium_quantiles_by_risk_type(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    return reports.premium_quantiles_by_risk_type(fact_rows(spark, tables_dir, as_of, seed, locale))


def customers_with_conflicting_attributes(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    dim = dimension_rows(spark, tables_dir, warehouse.DIM_CUSTOMER, as_of, seed, locale)
    return reports.customers_with_conflicting_attributes(dim)


def fact_dimension_fanout(spark, tables_dir, as_of=None, seed=42, locale="en_US") -> DataFrame:
    """How joining the fact to its dimensions multiplies rows; the table is cleaned once and stored."""
    as_of = RunClock.of(as_of)
    store = TableStore(spark, fresh_root(spark, "fanout"))
    store.write(jobs.HIGH_QUALITY_TABLE, cleaned_policies(spark, tables_dir, as_of, seed, locale))
    cleaned = store.read(jobs.HIGH_QUALITY_TABLE)
    fact = warehouse.build_table(cleaned, warehouse.FACT_POLICY_ACTIVITY, as_of, guard=False)
    customers = warehouse.build_table(cleaned, warehouse.DIM_CUSTOMER, as_of, guard=False)
    vehicles = warehouse.build_table(cleaned, warehouse.DIM_VEHICLE, as_of, guard=False)
    return reports.fanout(fact, customers, "customer_id", "dim_customer").unionByName(
        reports.fanout(fact, vehicles, "vehicle_id", "dim_vehicle")
    )


# --- delivered CSV files -------------------------------------------------------


def ingest_policy_csv_files(spark, tables_dir) -> DataFrame:
    lines = _csv_lines(spark, tables_dir)
    return parse_csv_lines(lines, file_count=lines.where("line_no = 1").count()).accepted


def load_csv_with_inferred_types(spark, tables_dir, root=None) -> DataFrame:
    """Load the delivered files with column types from all their values; return the types and what forced them.

    The typed table itself lies under ``root`` as ``delivered_csv_typed``.
    """
    store = TableStore(spark, root or fresh_root(spark, "typed-csv"))
    jobs.run_typed_csv_load(store, _csv_lines(spark, tables_dir))
    return jobs.csv_type_report(store)


def quarantined_csv_lines(spark, tables_dir) -> DataFrame:
    lines = _csv_lines(spark, tables_dir)
    return parse_csv_lines(lines, file_count=lines.where("line_no = 1").count()).quarantined


def csv_file_summary(spark, tables_dir) -> DataFrame:
    lines = _csv_lines(spark, tables_dir)
    return file_summary(lines, file_count=lines.where("line_no = 1").count())


def standardize_dates_file_profile(spark, tables_dir) -> DataFrame:
    accepted = ingest_policy_csv_files(spark, tables_dir)
    return profiles.standardize_dates(accepted, profiles.FILE_PROFILE)


def clean_numbers_file_profile(spark, tables_dir) -> DataFrame:
    accepted = ingest_policy_csv_files(spark, tables_dir)
    return cleaning.clean_numbers(accepted, profiles.FILE_NUMERIC_RULES, lenient=True)


def audit_policy_csv_changes(spark, tables_dir, as_of=None) -> DataFrame:
    return _csv_cleaning(spark, tables_dir, as_of).audit()


def audit_reason_summary(spark, tables_dir, as_of=None) -> DataFrame:
    return reports.audit_reason_summary(audit_policy_csv_changes(spark, tables_dir, as_of))


def clean_policy_csv_file_profile(spark, tables_dir, as_of=None, seed=42, locale="en_US", root=None) -> DataFrame:
    """Run the CSV job (cleaned CSV folder, audit and quarantine tables); return the rows of the CSV folder."""
    root = root or fresh_root(spark, "policy-csv")
    store = TableStore(spark, root)
    lines = _csv_lines(spark, tables_dir)
    file_count = lines.where("line_no = 1").count()
    folder = f"{root}/cleaned_csv"
    jobs.run_csv_cleaning(
        store, lines, _name_pool(spark, tables_dir), RunClock.of(as_of), folder, _keying(seed, locale), file_count
    )
    written = jobs.CsvCleaning(store.read(jobs.CSV_STAGED_TABLE)).cleaned(_name_pool(spark, tables_dir), _keying(seed, locale))
    return csv_files.read_csv_folder(spark, folder, written.schema)


# --- incremental runs -------------------------------------------------------------


def landing_cut_points(spark, raw: DataFrame, runs: int, column: str = "Ingest_ts") -> list[dt.datetime]:
    """``runs`` rising landing-time bounds, the last being the latest landing time."""
    t = F.unix_micros(F.col(column).cast("timestamp"))
    probabilities = [i / runs for i in range(1, runs)]
    cuts = sorted(set(raw.select(t.alias("_t")).approxQuantile("_t", probabilities, 0.001)))
    latest = raw.agg(F.max(column).alias("m")).first()["m"]
    if latest is None:
        return []
    bounds = []
    for micros in cuts:
        row = spark.range(1).select(
            F.timestamp_micros(F.lit(int(micros))).cast("timestamp_ntz").alias("b")
        ).first()
        if row["b"] < latest:
            bounds.append(row["b"])
    return bounds + [latest]


def clean_new_policy_rows(
    spark, tables_dir, runs=3, as_of=None, seed=42, locale="en_US", root=None
) -> DataFrame:
    """Run the incremental cleaning ``runs`` times with rising bounds; return all appended rows."""
    from cleanstar.plans import incremental

    store = TableStore(spark, root or fresh_root(spark, "incremental"))
    raw = raw_policies(spark, tables_dir)
    pool = _name_pool(spark, tables_dir)
    clock, keying = RunClock.of(as_of), _keying(seed, locale)
    for until in landing_cut_points(spark, raw, runs):
        incremental.clean_new_rows(store, raw, pool, clock, until, keying)
    return incremental.high_quality_rows(store)


def latest_policy_versions(spark, tables_dir) -> DataFrame:
    """Raw policy rows with corrections applied: the latest landed version of each record."""
    return reports.latest_versions(raw_policies(spark, tables_dir))


def late_policy_rows(spark, tables_dir, min_days=90) -> DataFrame:
    """Rows that landed months after their last renewal, for monitoring the feed."""
    return reports.late_rows(raw_policies(spark, tables_dir), min_days)


def vehicle_dimension_current(spark, tables_dir, as_of=None, seed=42, locale="en_US", root=None) -> DataFrame:
    """One row per licence plate with the attributes that landed last.

    Among rows that landed together the greatest wins, attribute by attribute. The plate
    with the most rows costs no more than others, since every task reduces its own rows
    first. Casts are checked while the table is written; the old one stays if one fails.
    """
    as_of = RunClock.of(as_of)
    spec = warehouse.VEHICLE_CURRENT
    landed = raw_policies(spark, tables_dir, spread=True).withColumn("_landed", F.unix_micros(F.col("Ingest_ts").cast("timestamp")))
    cleaned = jobs.clean_table(jobs.enrich(landed, _name_pool(spark, tables_dir), _keying(seed, locale)), as_of)
    held = [c.source for c in spec.columns if c.source in cleaned.columns and c.source != "LicensePlateNumber"]
    latest = cleaned.where("LicensePlateNumber is not null").groupBy("LicensePlateNumber").agg(F.max(F.struct("_landed", *held)).alias("_latest"))
    store = TableStore(spark, root or fresh_root(spark, spec.name))
    store.write(spec.name, warehouse.build_table(latest.select("LicensePlateNumber", "_latest.*"), spec, as_of))
    return store.read(spec.name)


def _cleaned_with_landing(spark, tables_dir, as_of, seed, locale) -> DataFrame:
    """Cleaned policy rows with the time at which each ``landed``."""
    # Cleaning rewrites columns of a time type, so the landing time is carried in a struct.
    landed = raw_policies(spark, tables_dir, spread=True).withColumn("landed", F.struct(F.col("Ingest_ts").alias("at")))
    cleaned = jobs.clean_table(jobs.enrich(landed, _name_pool(spark, tables_dir), _keying(seed, locale)), as_of)
    return cleaned.withColumn("landed", F.col("landed.at"))


def customer_dimension_history(spark, tables_dir, as_of=None, seed=42, locale="en_US", root=None) -> DataFrame:
    """Birth date, licence date and area of each customer, from when to when."""
    as_of = RunClock.of(as_of)
    store = TableStore(spark, root or fresh_root(spark, "customer-history"))
    store.write("customer_dimension_history", mart.customer_history(_cleaned_with_landing(spark, tables_dir, as_of, seed, locale), as_of))
    return store.read("customer_dimension_history")


def policies_with_customer_at_start(spark, tables_dir, as_of=None, seed=42, locale="en_US", root=None) -> DataFrame:
    """Each policy with its customer's data as they were on record when the contract started."""
    as_of = RunClock.of(as_of)
    store = TableStore(spark, root or fresh_root(spark, "customer-at-start"))
    store.write(jobs.HIGH_QUALITY_TABLE, _cleaned_with_landing(spark, tables_dir, as_of, seed, locale))
    cleaned = store.read(jobs.HIGH_QUALITY_TABLE)
    fact = warehouse.build_table(cleaned, warehouse.FACT_POLICY_ACTIVITY, as_of)
    return mart.policies_at_start(fact, mart.customer_history(cleaned, as_of))


def load_keyed_star_schema(spark, tables_dir, as_of=None, seed=42, locale="en_US", root=None) -> DataFrame:
    """Load the star schema with integer keys; return the fact joined to both dimensions by key."""
    from cleanstar.plans import keyed

    as_of = RunClock.of(as_of)
    store = TableStore(spark, root or fresh_root(spark, "keyed-star"))
    keyed.load_keyed_star(store, cleaned_policies(spark, tables_dir, as_of, seed, locale), as_of)
    return keyed.joined_star(store)


def customers_by_landing_period(spark, tables_dir, root=None) -> DataFrame:
    """Distinct customers by month, year and to date, from stored summaries of each landing day."""
    from cleanstar.plans import landing_sketches

    store = TableStore(spark, root or fresh_root(spark, "landing-days"))
    landing_sketches.add_landed_rows(store, raw_policies(spark, tables_dir))
    return landing_sketches.customers_by_month(store)


def dates_against_loader_habit(spark, tables_dir) -> DataFrame:
    """Ambiguous dates that were read day first although their loader writes the month first."""
    return reports.dates_against_habit(raw_policies(spark, tables_dir), _date_columns(spark, tables_dir))


def publish_policy_mart(
    spark, tables_dir, as_of=None, seed=42, locale="en_US", database=None, root=None, new_schema=False
) -> DataFrame:
    """Save the warehouse as named tables in ``database`` (by default a new one) and return the flat mart."""
    as_of = RunClock.of(as_of)
    options = {"as_of": as_of, "seed": seed, "locale": locale}
    tables = NamedTables(spark, database or f"policies_{uuid.uuid4().hex[:12]}", root or fresh_root(spark, "mart"))
    return mart.publish(
        tables,
        fact_rows(spark, tables_dir, guard=True, **options),
        customer_dimension_history(spark, tables_dir, **options),
        vehicle_dimension_current(spark, tables_dir, **options),
        new_schema,
    )


def loss_ratio_report(spark, tables_dir, database=None, **options) -> DataFrame:
    """Claims cost against premium with all subtotals, from the mart stored in ``database``.

    The stored mart is read as it is, and ``tables_dir`` isn't touched. Only without a
    ``database`` is a new one published first, with ``options`` as in :func:`publish_policy_mart`.
    """
    if database is None:
        database = f"policies_{uuid.uuid4().hex[:12]}"
        publish_policy_mart(spark, tables_dir, database=database, **options)
    return reports.loss_ratios(spark.table(f"`{database}`.policy_mart"))


def load_warehouse_from_csv_folder(
    spark, csv_folder, name_pool: DataFrame, as_of=None, seed=42, locale="en_US", root=None
) -> DataFrame:
    """Load a folder of delivered policy CSV files into the star schema; return the fact."""
    store = TableStore(spark, root or fresh_root(spark, "csv-warehouse"))
    jobs.run_csv_folder_load(store, csv_folder, name_pool, RunClock.of(as_of), _keying(seed, locale))
    fact = warehouse.FACT_POLICY_ACTIVITY
    return store.read(fact.name).select(*[c.name for c in fact.columns])


def merge_policy_corrections_into_fact(spark, tables_dir, batches=3, as_of=None, seed=42, locale="en_US", root=None) -> DataFrame:
    """Merge the raw table into the fact in ``batches`` by landing time; return the fact."""
    from cleanstar.plans import corrections, identity_store

    store = TableStore(spark, root or fresh_root(spark, "merged-fact"))
    as_of, pool = RunClock.of(as_of), _name_pool(spark, tables_dir)
    for batch in identity_store.ingest_time_batches(raw_policies(spark, tables_dir), batches):
        corrections.merge_policy_rows(store, batch, pool, as_of, _keying(seed, locale))
    return corrections.merged_fact(store)

"""Folders of delivered CSV files: numbered lines, resent files and the load into the warehouse."""

import pathlib

import pytest
from run_date import AS_OF

from cleanstar.clock import RunClock
from cleanstar.plans import jobs, runs
from cleanstar.sources.delivered_files import drop_resent_files, read_delivered_lines
from cleanstar.sources.tables import TableStore, fresh_root


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_are_numbered_across_splits(spark, scratch, small_splits):
    texts = {"a.csv": [f"line {i} {'x' * (i % 60)}" for i in range(2000)], "b.csv": ["head", "", "end"]}
    for name, lines in texts.items():
        pathlib.Path(scratch, name).write_text("".join(f"{line}\n" for line in lines))
    pathlib.Path(scratch, "sent-again.csv").write_text("head\n\nend\n")
    lines = read_delivered_lines(spark, scratch, fresh_root(spark, "lines"))
    found = {}
    for row in lines.orderBy("line_no").collect():
        found.setdefault(row.file_name.rsplit("/", 1)[1], []).append((row.line_no, row.line))
    assert found["a.csv"] == list(enumerate(texts["a.csv"], 1)) and found["b.csv"] == list(enumerate(texts["b.csv"], 1))
    assert drop_resent_files(lines).count() == 2003


def test_folder_loads_by_each_header(spark, scratch, small_tables):
    # Made up for the test: columns in another order, columns left out, a malformed line, rows that can't load.
    pathlib.Path(scratch, "one.csv").write_text("ID,Date_start_contract,Premium,Lapse\n7,03/04/2020,12.5,1\n,03/04/2020,1,0\n8,never,1,0\n9,1\n")
    pathlib.Path(scratch, "two.csv").write_text('Premium,ID,Date_start_contract\r\n"-3",7,2021-05-06\r\n')
    pathlib.Path(scratch, "two-again.csv").write_text('Premium,ID,Date_start_contract\r\n"-3",7,2021-05-06\r\n')
    pool = runs._name_pool(spark, small_tables)
    fact = runs.load_warehouse_from_csv_folder(spark, scratch, pool, as_of=AS_OF).collect()
    assert sorted((r.customer_id, str(r.Date_start_contract), float(r.Premium), r.Lapse) for r in fact) == [(7, "2020-04-03", 12.5, 1), (7, "2021-05-06", 3.0, None)]


def test_rows_that_cannot_load_are_kept_with_their_place(spark, scratch, small_tables):
    # Made up for the test: a row without an ID and one with an unreadable start.
    pathlib.Path(scratch, "one.csv").write_text("ID,Date_start_contract\n7,03/04/2020\n,03/04/2020\n8,never\n")
    store = TableStore(spark, fresh_root(spark, "warehouse"))
    jobs.run_csv_folder_load(store, scratch, runs._name_pool(spark, small_tables), RunClock.of(AS_OF))
    rejected = store.read(jobs.CSV_REJECTED_TABLE).orderBy("line_no").collect()
    assert [(r.file_name.rsplit("/", 1)[1], r.line_no, r.ID) for r in rejected] == [("one.csv", 3, None), ("one.csv", 4, 8)]


def test_an_id_has_the_identity_of_the_policy_table(spark, scratch, small_tables):
    known = runs.synthetic_identity_map(spark, small_tables).where("ID is not null").first()
    pathlib.Path(scratch, "one.csv").write_text(f"ID,Date_start_contract\n{known.ID},2020-01-02\n")
    fact = runs.load_warehouse_from_csv_folder(spark, scratch, runs._name_pool(spark, small_tables), as_of=AS_OF)
    assert fact.first().vehicle_id == known.LicensePlateNumber

"""Column types inferred from the values of delivered files."""

import re

import pytest

from cleanstar.plans import jobs, runs
from cleanstar.sources import csv_types
from cleanstar.sources.tables import TableStore


def _lines(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _load(spark, root, files):
    store = TableStore(spark, root)
    jobs.run_typed_csv_load(store, _lines(spark, files))
    return store, {(r.column_name, r.value_type): r for r in jobs.csv_type_report(store).collect()}


def test_one_late_value_widens_a_column(spark, scratch):
    files = {
        "b.csv": ["count,flag,note,none", *["7,true,1,NA"] * 40, "8,FALSE,2,"],
        # Made up for the test: the last file has other columns, a fraction and a word.
        "c.csv": ["extra.name,count", "true, 2.5 ", "1,inf", "oops,too,many"],
        "a.csv": ["note,count", "x,99999999999999999999"],
    }
    store, report = _load(spark, scratch, files)
    types = {name: r.column_type for (name, _), r in report.items()}
    assert types == {"count": "double", "flag": "boolean", "note": "string", "none": "string", "extra.name": "string"}
    assert report["count", "bigint"].value_count == 41
    late = report["count", "double"]
    assert (late.value_count, late.first_file, late.first_line, late.first_value) == (3, "a.csv", 2, "99999999999999999999")
    assert report["none", "null"].value_count == 41 and ("flag", "null") not in report
    typed = store.read(jobs.CSV_TYPED_TABLE)
    assert dict(typed.dtypes)["count"] == "double" and dict(typed.dtypes)["flag"] == "boolean"
    assert typed.where("file_name = 'c.csv'").select("count").collect() == [(2.5,), (float("inf"),)]
    assert store.read(jobs.CSV_QUARANTINE_TABLE).count() == 1


def test_columns_that_clash_are_refused(spark, scratch):
    with pytest.raises(csv_types.ColumnNamesClash, match="Id, id"):
        _load(spark, f"{scratch}/clash", {"a.csv": ["Id", "1"], "b.csv": ["id", "1"]})


def _plain_type(value):
    if value is None:
        return "null"
    if value in ("true", "True", "TRUE", "false", "False", "FALSE"):
        return "boolean"
    text = value.strip()
    if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return "bigint"
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(inf|infinity)", text, re.I | re.A):
        return "double"
    return "string"


def test_policy_files_equal_a_plain_count(spark, medium_tables):
    rows = runs.ingest_policy_csv_files(spark, medium_tables).collect()
    expected = {}
    for row in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        for name, value in row.asDict().items():
            if name not in csv_types.PLACE:
                counted = expected.setdefault((name, _plain_type(value)), [0, row.file_name, row.line_no, value])
                counted[0] += 1
    report = runs.load_csv_with_inferred_types(spark, medium_tables).collect()
    assert {(r.column_name, r.value_type): [r.value_count, r.first_file, r.first_line, r.first_value] for r in report} == expected


def test_no_files_give_no_types(spark, scratch):
    assert _load(spark, scratch, {})[1] == {}

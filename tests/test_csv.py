import csv
import io

from run_date import AS_OF

from cleanstar.sources.csv_lines import NA_TOKENS, POLICY_FILE_COLUMNS, file_summary, parse_csv_lines
from cleanstar.plans import runs


def _python_fields(line):
    """Brute-force split with Python's csv module; None when a quote is left open."""
    if line.count('"') % 2:
        return None
    return next(csv.reader(io.StringIO(line), delimiter=",", quotechar='"', doublequote=True, strict=False))


def test_parse_matches_python_csv_reader(spark, medium_tables):
    lines = runs._csv_lines(spark, medium_tables)
    parsed = parse_csv_lines(lines, file_count=100)
    accepted = {(r["file_name"], r["line_no"]): r for r in parsed.accepted.collect()}
    quarantined = {(r["file_name"], r["line_no"]): r for r in parsed.quarantined.collect()}
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    checked = 0
    for name, rows in by_file.items():
        rows.sort()
        header = _python_fields(rows[0][1].removesuffix("\r"))
        for line_no, line in rows[1:]:
            text = line.removesuffix("\r")
            if text == "":
                assert (name, line_no) not in accepted and (name, line_no) not in quarantined
                continue
            fields = _python_fields(text)
            if fields is None or len(fields) != len(header):
                q = quarantined[(name, line_no)]
                assert q["line"] == line and q["expected"] == len(header)
                assert q["fields"] == (None if fields is None else len(fields))
                continue
            row = accepted[(name, line_no)]
            values = dict(zip(header, fields))
            for column in POLICY_FILE_COLUMNS:
                expected = values.get(column)
                expected = None if expected in NA_TOKENS else expected
                assert row[column] == expected, (name, line_no, column)
            checked += 1
    assert checked == len(accepted)


def test_small_files(spark):
    # Made-up delivered files: a reordered header, CRLF endings, quoting, NA tokens,
    # an empty line, a short line, a long line and an unclosed quote.
    rows = [
        ("a.csv", 1, "Premium,ID\r"),
        ("a.csv", 2, '"1,5",7\r'),
        ("a.csv", 3, '" x ""y"" ",N/A\r'),
        ("a.csv", 4, "\r"),
        ("a.csv", 5, "3\r"),
        ("a.csv", 6, "1,2,3\r"),
        ("a.csv", 7, '"open,8'),
        ("b.csv", 1, "ID,Premium"),
        ("b.csv", 2, "9, 9 "),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = parse_csv_lines(lines, columns=("ID", "Premium"))
    got = {(r["file_name"], r["line_no"]): (r["ID"], r["Premium"]) for r in parsed.accepted.collect()}
    assert got == {("a.csv", 2): ("7", "1,5"), ("a.csv", 3): (None, ' x "y" '), ("b.csv", 2): ("9", " 9 ")}
    q = {(r["file_name"], r["line_no"]): (r["fields"], r["expected"]) for r in parsed.quarantined.collect()}
    assert q == {("a.csv", 5): (1, 2), ("a.csv", 6): (3, 2), ("a.csv", 7): (None, 2)}
    salted = parse_csv_lines(lines, columns=("ID", "Premium"), file_count=None, salt_buckets=3)
    assert sorted(salted.accepted.collect()) == sorted(parsed.accepted.collect())
    summary = {r["file_name"]: r for r in file_summary(lines, ("ID", "Premium")).collect()}
    assert summary["a.csv"]["crlf"] and not summary["b.csv"]["crlf"]
    assert summary["b.csv"]["standard_order"] and not summary["a.csv"]["standard_order"]
    assert (summary["a.csv"]["data_lines"], summary["a.csv"]["accepted"], summary["a.csv"]["quarantined"]) == (5, 2, 3)


def test_summary_covers_every_data_line(spark, medium_tables):
    summary = runs.csv_file_summary(spark, medium_tables).collect()
    assert summary
    for r in summary:
        assert r["accepted"] + r["quarantined"] == r["data_lines"]
    lines = runs._csv_lines(spark, medium_tables)
    assert {r["file_name"] for r in summary} == {r[0] for r in lines.select("file_name").distinct().collect()}


def test_csv_job_returns_what_its_folder_holds(spark, small_tables):
    rows = runs.clean_policy_csv_file_profile(spark, small_tables, as_of=AS_OF)
    assert any(path.endswith(".csv") for path in rows.inputFiles())
    accepted = runs.ingest_policy_csv_files(spark, small_tables)
    places = ["file_name", "line_no", "ID"]
    assert sorted(map(str, rows.select("file_name", "line_no").collect())) == sorted(map(str, accepted.select(*places[:2]).collect()))
    assert {"First_Name", *places} <= set(rows.columns) and not [c for c in rows.columns if c.startswith("_")]

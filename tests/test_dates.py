import datetime as dt

import pytest
from pyspark.sql import functions as F

from cleanstar.functions.dates import FILE_LAYOUTS, TABLE_LAYOUTS, parse_date, parse_date_with_layout
from cleanstar.plans import runs

# Expected readings of each text under the table profile and the file profile.
CASES = [
    ("2020-01-05", "2020-01-05", "2020-01-05"),
    ("2020-1-5", "2020-01-05", "2020-01-05"),
    ("2020-01-05 10:11:12", "2020-01-05", None),
    ("2020-01-05 10:11:12.5", "2020-01-05", None),
    ("03/04/2020", "2020-04-03", "2020-04-03"),
    ("04/13/2020", "2020-04-13", "2020-04-13"),
    ("5/1/2020", "2020-01-05", "2020-01-05"),
    ("2020/01/05", "2020-01-05", "2020-01-05"),
    ("13-04-2020", "2020-04-13", "2020-04-13"),
    ("04-13-2020", "2020-04-13", None),
    ("05.01.2020", "2020-01-05", "2020-01-05"),
    ("2020.01.05", "2020-01-05", None),
    ("jan 5 2020", "2020-01-05", None),
    ("Jan  5 2020", "2020-01-05", None),
    ("5 Jan 2020", "2020-01-05", None),
    ("January 5 2020", "2020-01-05", None),
    ("5 JANUARY 2020", "2020-01-05", None),
    ("29/02/2020", "2020-02-29", "2020-02-29"),
    ("29/02/2021", None, None),
    ("05/01/20", None, None),
    ("2020-01-05T10:11:12", None, None),
    ("0000-01-01", None, None),
    ("NaT", None, None),
    (" null ", None, None),
    ("2020-01-05 ", None, None),
    ("2020-01-05\n", None, None),
    ("31/02/2019", None, None),
    ("2020-01-05 24:00:00", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.fixture(scope="module")
def readings(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    out = df.select(
        "t",
        F.date_format(parse_date(F.col("t"), TABLE_LAYOUTS), "yyyy-MM-dd").alias("table"),
        F.date_format(parse_date(F.col("t"), FILE_LAYOUTS), "yyyy-MM-dd").alias("file"),
    ).collect()
    return {r["t"]: (r["table"], r["file"]) for r in out}


@pytest.mark.parametrize("text,table,file", CASES)
def test_layouts(readings, text, table, file):
    assert readings[text] == (table, file)


# How each layout of the table profile writes a date, in the order in which they are tried.
WRITTEN = [
    "{y:04}-{m:02}-{d:02} 07:08:09.5", "{y:04}-{m:02}-{d:02} 07:08:09", "{y:04}-{m:02}-{d:02}", "{d:02}/{m:02}/{y:04}",
    "{m:02}/{d:02}/{y:04}", "{y:04}/{m:02}/{d:02}", "{d:02}-{m:02}-{y:04}", "{m:02}-{d:02}-{y:04}", "{d:02}.{m:02}.{y:04}",
    "{y:04}.{m:02}.{d:02}", "{month:.3} {d} {y:04}", "{d} {month:.3} {y:04}", "{month} {d} {y:04}", "{d} {month} {y:04}",
]


def test_known_dates_are_read_back_in_every_layout(spark):
    # Days after the twelfth can't be taken for months; May is written alike long and short.
    days = [dt.date(1900 + 9 * i, 1 + i % 12, 13 + i % 16) for i in range(24) if 1 + i % 12 != 5]
    rows = [
        (template.format(y=day.year, m=day.month, d=day.day, month=day.strftime("%B")), day, number)
        for day in days
        for number, template in enumerate(WRITTEN, start=1)
    ]
    df = spark.createDataFrame(rows, "written string, day date, layout int")
    read = df.select("*", parse_date_with_layout(F.col("written"), TABLE_LAYOUTS).alias("p"), parse_date(F.col("written"), TABLE_LAYOUTS).alias("date"))
    wrong = [r for r in read.collect() if (r.p["layout"], r["date"]) != (r.layout, r.day)]
    assert wrong == []


def test_layout_numbers(spark):
    df = spark.createDataFrame([("2020-01-05",), ("03/04/2020",), ("04/13/2020",), ("May 5 2020",), ("x",)], "t string")
    got = {
        r["t"]: r["p"]["layout"]
        for r in df.select("t", parse_date_with_layout(F.col("t"), TABLE_LAYOUTS).alias("p")).collect()
    }
    assert got == {"2020-01-05": 3, "03/04/2020": 4, "04/13/2020": 5, "May 5 2020": 11, "x": None}


def test_layout_usage_adds_up_to_row_count(spark, medium_tables):
    usage = runs.date_layout_usage(spark, medium_tables)
    rows = runs.raw_policies(spark, medium_tables).count()
    totals = {r["column_name"]: r["n"] for r in usage.groupBy("column_name").agg(F.sum("row_count").alias("n")).collect()}
    assert len(totals) == 6
    assert set(totals.values()) == {rows}


def test_each_text_is_matched_once(spark):
    """One pass of the long pattern for each value, also where the date is used several times."""
    text = spark.createDataFrame([("3 March 2020",)], "t string")
    plan = text.select(parse_date(F.col("t"), TABLE_LAYOUTS).alias("d"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1 and "RLIKE" not in plan


def test_texts_that_look_rewritten_are_no_dates(spark):
    texts = spark.createDataFrame([("2020-01-02|",), ("2020-01-02 ",), ("2020-Jan-02|",), ("2020-13-02",), ("31/02/2020",)], "t string")
    assert texts.where(parse_date(F.col("t"), TABLE_LAYOUTS).isNotNull()).count() == 0

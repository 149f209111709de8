import math
import re
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from cleanstar.operators.cleaning import NumericRule, apply_sign_rule, lenient_number, strict_number
from cleanstar.plans import profiles, runs

INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
RANGES = {"int": 2**31, "bigint": 2**63}
WHITE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0                　"


def strict_model(text, target):
    """Table-profile reading, written plainly from the rules."""
    if text is None:
        return None
    t = text.strip(" ")
    if target in RANGES:
        if not INT_RE.fullmatch(t):
            return None
        v = int(t)
        return v if -RANGES[target] <= v < RANGES[target] else None
    if DEC_RE.fullmatch(t):
        return float(t)
    low = t.lower()
    if low in ("nan", "+nan", "-nan"):
        return float("nan")
    if low in ("inf", "+inf", "infinity", "+infinity"):
        return float("inf")
    if low in ("-inf", "-infinity"):
        return float("-inf")
    return None


def lenient_model(text, target):
    """File-profile reading: decimal numbers only, integers truncated toward zero."""
    if text is None:
        return None
    t = text.strip(WHITE)
    if target == "double":
        if DEC_RE.fullmatch(t):
            return float(t)
        low = t.lower()
        if low in ("inf", "+inf", "infinity", "+infinity"):
            return float("inf")
        if low in ("-inf", "-infinity"):
            return float("-inf")
        return None
    if not DEC_RE.fullmatch(t):
        return None
    try:
        v = int(Decimal(t))
    except InvalidOperation:
        return None
    return v if -(2**63) <= v < 2**63 else None


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


EDGE_TEXTS = [
    "1e3", ".5", "5.", "-0.5", "1.7", "2.0", " 3 ", "+3", "-3", "abc", "1,5", "1.5d", "1_000", "0x1F",
    "２５０.００", "३", "NaN", "nan", "-nan", "inf", "-Infinity", "+", "-", ".", "", "  ", "\t3", "\xa03",
    "99999999999999999999", "-0", "1e400", None,
]


@pytest.mark.parametrize("target", ["int", "bigint", "double"])
def test_strict_reading_matches_model(spark, target):
    rule = NumericRule("v", target)
    df = spark.createDataFrame([(t,) for t in EDGE_TEXTS], "v string")
    got = df.select("v", strict_number(F.col("v"), rule).alias("r")).collect()
    for row in got:
        assert same(row["r"], strict_model(row["v"], target)), row


@pytest.mark.parametrize("target", ["bigint", "double"])
def test_lenient_reading_matches_model(spark, target):
    rule = NumericRule("v", target)
    df = spark.createDataFrame([(t,) for t in EDGE_TEXTS], "v string")
    got = df.select("v", lenient_number(F.col("v"), rule).alias("r")).collect()
    for row in got:
        assert same(row["r"], lenient_model(row["v"], target)), row


def test_sign_rules(spark):
    df = spark.createDataFrame([("-120.5",), ("-75",), ("0",), ("-0.0",)], "v string")
    money = NumericRule("v", "double", "abs")
    power = NumericRule("v", "double")
    out = df.select(
        "v",
        apply_sign_rule(strict_number(F.col("v"), money), money, False).alias("money"),
        apply_sign_rule(strict_number(F.col("v"), power), power, False).alias("power"),
        apply_sign_rule(lenient_number(F.col("v"), power), power, True).alias("file"),
    ).collect()
    got = {r["v"]: (r["money"], r["power"], r["file"]) for r in out}
    assert got["-120.5"] == (120.5, None, None)
    assert got["-75"] == (75.0, None, None)
    assert got["0"] == (0.0, 0.0, 0.0)
    assert got["-0.0"][2] == 0.0 and math.copysign(1, got["-0.0"][2]) == 1.0


def test_table_profile_numbers_on_real_values(spark, medium_tables):
    raw = runs.raw_policies(spark, medium_tables)
    rows = raw.select(*[F.col(r.column) for r in profiles.TABLE_NUMERIC_RULES]).distinct().collect()
    assert rows
    texts = {r.column: sorted({row[r.column] for row in rows if row[r.column] is not None}) for r in profiles.TABLE_NUMERIC_RULES}
    for rule in profiles.TABLE_NUMERIC_RULES:
        df = spark.createDataFrame([(t,) for t in texts[rule.column]], "v string")
        got = df.select("v", apply_sign_rule(strict_number(F.col("v"), rule), rule, False).alias("r")).collect()
        for row in got:
            expected = strict_model(row["v"], rule.target)
            if expected is not None and not (isinstance(expected, float) and math.isnan(expected)) and expected < 0:
                expected = abs(expected) if rule.negative == "abs" else None
            assert same(row["r"], expected), (rule.column, row)

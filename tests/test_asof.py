"""What was on record at a given day."""

import datetime as dt
import random

from run_date import AS_OF

from cleanstar.operators.asof import on_record
from cleanstar.plans import mart, runs


def test_values_equal_a_search_row_by_row(spark):
    draw, first = random.Random(7), dt.datetime(2020, 1, 1)
    # One key holds most of the rows, as a fleet account does.
    keys = [1] * 8 + [2, 3, 4]
    history = {(draw.choice(keys), first + dt.timedelta(hours=draw.randrange(2400))): draw.choice([None, "a", "b"]) for _ in range(300)}
    asked = [(draw.choice([*keys, 5]), (first + dt.timedelta(days=draw.randrange(-5, 110))).date()) for _ in range(400)]
    rows = on_record(
        spark.createDataFrame(asked, "id long, day date"),
        spark.createDataFrame([(k, t, v) for (k, t), v in history.items()], "id long, since timestamp_ntz, value string"),
        "id", "day", "since", ["value"],
    ).collect()
    expected = set()
    for key, day in asked:
        times = sorted(t for k, t in history if k == key)
        before = [t for t in times if t.date() <= day]
        if times:
            chosen = before[-1] if before else times[0]
            expected.add((key, day, chosen, history[key, chosen], bool(before)))
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_every_policy_finds_its_customer(spark, odd_tables):
    found = runs.policies_with_customer_at_start(spark, odd_tables, as_of=AS_OF).collect()
    fact = runs.fact_rows(spark, odd_tables, as_of=AS_OF)
    assert len(found) == fact.count()
    history = {}
    for r in runs.customer_dimension_history(spark, odd_tables, as_of=AS_OF).collect():
        history.setdefault(r.customer_id, []).append(r)
    for row in found:
        periods = sorted(history[row.customer_id], key=lambda r: r.valid_from)
        before = [r for r in periods if r.valid_from.date() <= row.Date_start_contract]
        chosen = before[-1] if before else periods[0]
        assert (row.valid_from, row.known_at_start) == (chosen.valid_from, bool(before))
        assert [row[c] for c in mart.TRACKED] == [chosen[c] for c in mart.TRACKED]

"""Ambiguous dates by loader, and loss ratios with subtotals."""

import datetime as dt
from collections import Counter
from itertools import combinations

from run_date import AS_OF

from cleanstar.plans import reports, runs


def test_only_loaders_that_write_the_month_first_are_listed(spark):
    # Made-up loaders: a writes the month first, b the day first, c has a tie.
    rows = [
        ("a", "01/02/2020", "12/25/2019"), ("a", "01/02/2020", "11-30-2019"), ("a", "05/05/2020", "25/12/2019"), ("a", "1-2-2020", None),
        ("b", "01/02/2020", "25/12/2019"), ("c", "01/02/2020", "25/12/2019"), ("c", "03/02/2020", "12/25/2019"), (None, "01/02/2020", "12/25/2019"),
        ("a", "01.02.2020", "31/02/2020"), ("a", "2020-01-02", ""),
    ]
    df = spark.createDataFrame(rows, "Updated_by string, Date_a string, Date_b string")
    found = {tuple(r) for r in reports.dates_against_habit(df, ["Date_a", "Date_b"]).collect()}
    first, second = dt.date(2020, 2, 1), dt.date(2020, 1, 2)
    assert found == {("a", "Date_a", "01/02/2020", 2, first, second, 1, 2), ("a", "Date_a", "1-2-2020", 1, first, second, 1, 2)}


def test_loss_ratios_come_from_the_stored_mart(spark, small_tables):
    published = runs.publish_policy_mart(spark, small_tables, as_of=AS_OF, database="loss_ratio_check")
    report = runs.loss_ratio_report(spark, "no such folder", database="loss_ratio_check")
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "regexp" not in plan
    by, expected = ("Distribution_channel", "Type_risk", "Area"), {}
    for row in published.collect():
        for size in range(4):
            for columns in combinations(by, size):
                key = (",".join(columns), *[row[c] if c in columns else None for c in by])
                total = expected.setdefault(key, Counter())
                total.update(policies=1, premium=row.Premium or 0, claims_cost=row.Cost_claims_current_year or 0, claims=row.N_claims_current_year or 0)
    rows = report.collect()
    assert len(rows) == len(expected)
    for r in rows:
        total = expected[tuple(r)[:4]]
        assert (r.policies, r.premium or 0, r.claims_cost or 0, r.claims or 0) == tuple(total[c] for c in ("policies", "premium", "claims_cost", "claims"))
        assert r.loss_ratio is None or abs(r.loss_ratio - float(total["claims_cost"]) / float(total["premium"])) < 1e-9

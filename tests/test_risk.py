"""Group sizes of attribute combinations, against grouping by each of them."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from run_date import AS_OF

from cleanstar.operators.risk import combination_risk
from cleanstar.plans import runs


def by_grouping(rows, attributes):
    """``rows`` are (id, value, ...); every combination is grouped on its own."""
    found = set()
    for count in range(1, len(attributes) + 1):
        for chosen in combinations(range(len(attributes)), count):
            groups = defaultdict(set)
            for row in rows:
                # NaN equals NaN, and -0 equals 0.
                key = tuple("NaN" if row[i + 1] != row[i + 1] else row[i + 1] for i in chosen)
                groups[key].add(row[0])
            alone = {next(iter(ids)) for ids in groups.values() if len(ids) == 1}
            smallest = min(map(len, groups.values()), default=None)
            found.add((",".join(attributes[i] for i in chosen), count, len(groups), smallest, len(alone)))
    return found


@pytest.mark.parametrize("size", [0, 1, 40, 400])
def test_made_up_customers(spark, size):
    rng = random.Random(size)
    rows = [
        (rng.choice([1, 1, rng.randrange(size)]), rng.choice([None, "a", "A", "b"]), rng.choice([0.0, -0.0, float("nan"), None, 1.5]), rng.randrange(5), rng.randrange(30))
        for _ in range(size)
    ]
    df = spark.createDataFrame(rows + rows[:5], "ID long, fuel string, `a.b` double, doors int, power int")
    attributes = ["fuel", "a.b", "doors", "power"]
    found = [tuple(r) for r in combination_risk(df, attributes).collect()]
    assert len(found) == 15 and set(found) == by_grouping(rows, attributes)


def test_common_values_are_counted_across_tasks(spark):
    # Made-up customers. One of them holds half of the rows, and every value is more common than a task's share.
    rows = [(0 if i % 2 else i % 97, i % 2 or None, i % 3, "x", i % 5 * (i % 2)) for i in range(600)]
    df = spark.createDataFrame(rows, "ID long, area int, doors int, fuel string, power int")
    attributes = ["area", "doors", "fuel", "power"]
    found = [tuple(r) for r in combination_risk(df, attributes, task_rows=20).collect()]
    assert len(found) == 15 and set(found) == by_grouping(rows, attributes)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_masked_policies(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    # A made-up salt.
    masked = runs.mask_policy_pii(spark, tables, salt="pepper", as_of=AS_OF).select("ID", *runs.KNOWN_ATTRIBUTES)
    found = runs.reidentification_risk(spark, tables, salt="pepper", as_of=AS_OF).collect()
    assert len(found) == 255
    assert {tuple(r) for r in found} == by_grouping([tuple(r) for r in masked.collect()], runs.KNOWN_ATTRIBUTES)


def test_number_of_attributes_is_bounded(spark):
    with pytest.raises(ValueError, match="attributes"):
        combination_risk(spark.range(1), [])

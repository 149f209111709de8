import re

import pytest
from pyspark.sql import functions as F

from cleanstar.functions.identity import PLATE_SPACE, IdentityKeying
from cleanstar.operators.identity import IDENTITY_COLUMNS, attach_identity, identity_map
from cleanstar.plans import runs


@pytest.fixture(scope="module")
def pool(spark, small_tables):
    return runs._name_pool(spark, small_tables)


def test_identity_fields_and_pool(spark, small_tables, pool):
    ids = identity_map(runs.raw_policies(spark, small_tables), pool).collect()
    names = {(r["field"], r["value"]) for r in pool.where("locale = 'en_US'").collect()}
    assert ids
    for r in ids:
        assert ("first_name", r["First_Name"]) in names and ("last_name", r["Last_Name"]) in names
        assert re.fullmatch(r"[0-9]{5}", r["ZipCode"])
        assert re.fullmatch(r"[A-Z]{3}-[0-9]{4}", r["LicensePlateNumber"])
        assert re.fullmatch(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", r["SSN"])


def test_identity_is_pure_function_of_key(spark, pool):
    keys = list(range(1, 400)) + [900001, 6000113, 2**40]
    full = {r["ID"]: tuple(r[c] for c in IDENTITY_COLUMNS) for r in attach_identity(
        spark.createDataFrame([(k,) for k in keys], "ID bigint").repartition(7), pool).collect()}
    subset = {r["ID"]: tuple(r[c] for c in IDENTITY_COLUMNS) for r in attach_identity(
        spark.createDataFrame([(k,) for k in reversed(keys[::5])], "ID bigint").coalesce(1), pool).collect()}
    for k, v in subset.items():
        assert full[k] == v
    other_seed = {r["ID"]: r["SSN"] for r in attach_identity(
        spark.createDataFrame([(k,) for k in keys], "ID bigint"), pool, IdentityKeying(seed=7)).collect()}
    assert sum(other_seed[k] != full[k][4] for k in keys) > len(keys) // 2


def test_text_and_integer_keys_agree(spark, pool):
    as_int = attach_identity(spark.createDataFrame([(900001,)], "ID bigint"), pool).first()
    as_text = attach_identity(spark.createDataFrame([("900001",)], "ID string"), pool).first()
    assert tuple(as_int[c] for c in IDENTITY_COLUMNS) == tuple(as_text[c] for c in IDENTITY_COLUMNS)


def test_null_key_gets_null_identity_and_rows_are_kept(spark, pool):
    df = spark.createDataFrame([(None, "a"), (5, "b"), (5, "c")], "ID bigint, x string")
    out = attach_identity(df, pool).orderBy("x").collect()
    assert len(out) == 3
    assert all(out[0][c] is None for c in IDENTITY_COLUMNS)
    assert tuple(out[1][c] for c in IDENTITY_COLUMNS) == tuple(out[2][c] for c in IDENTITY_COLUMNS)
    assert attach_identity(df, pool).columns == ["ID", "x", *IDENTITY_COLUMNS]


def test_guards(spark, pool):
    with pytest.raises(ValueError):
        attach_identity(spark.createDataFrame([(1,)], "id bigint"), pool)
    with pytest.raises(ValueError):
        attach_identity(spark.createDataFrame([(1, "x")], "ID bigint, SSN string"), pool)


def test_consecutive_integer_keys_get_distinct_plates(spark, pool):
    keys = spark.range(0, 50000).select(F.col("id").alias("ID"))
    plates = attach_identity(keys, pool).select("LicensePlateNumber").distinct().count()
    assert plates == 50000
    assert PLATE_SPACE == 26**3 * 10**4


def test_plate_collisions_law(spark, small_tables):
    collisions = runs.plate_collisions(spark, small_tables).collect()
    ids = runs.synthetic_identity_map(spark, small_tables)
    distinct_ids = ids.count()
    held = ids.groupBy("LicensePlateNumber").count()
    unique_plates = held.where("count = 1").count()
    assert sum(r["ids"] for r in collisions) + unique_plates == distinct_ids

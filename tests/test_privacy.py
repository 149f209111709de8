from pyspark.sql import functions as F

from cleanstar.functions.hashing import salted_hash
from cleanstar.operators.privacy import mask_columns, plate_hashes


def test_check_value(spark):
    df = spark.createDataFrame([("abc",), (None,)], "v string")
    got = [r[0] for r in df.select(salted_hash(F.col("v"), "salt")).collect()]
    assert got == ["169b3a2b0977ebee", None]


def test_mask_hashes_and_drops(spark):
    df = spark.createDataFrame([(1, "ABC-1234", "123-45-6789"), (2, None, None)], "ID int, LicensePlateNumber string, SSN string")
    out = mask_columns(df, "salt", ["LicensePlateNumber"], ["SSN"])
    assert out.columns == ["ID", "LicensePlateNumber"]
    rows = {r["ID"]: r["LicensePlateNumber"] for r in out.collect()}
    hashes = {r["LicensePlateNumber"]: r["plate_hash"] for r in plate_hashes(df, "salt").collect()}
    assert rows == {1: hashes["ABC-1234"], 2: None}
    assert mask_columns(df) is df

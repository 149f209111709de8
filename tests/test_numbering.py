from pyspark.sql import functions as F

from cleanstar.operators.numbering import number_rows


def test_numbers_are_dense_and_in_order(spark):
    rows = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("value"), "id")
    found = number_rows(rows, "place", F.desc("value"), F.asc("id"), start=1).collect()
    expected = sorted(((-(i * 7919 % 1000), i) for i in range(5000)))
    assert [(-r.value, r.id) for r in sorted(found, key=lambda r: r.place)] == expected
    assert sorted(r.place for r in found) == list(range(1, 5001))


def test_numbers_without_an_order_and_of_no_rows(spark):
    rows = spark.range(0, 100, numPartitions=9)
    assert sorted(r.n for r in number_rows(rows, "n").collect()) == list(range(100))
    assert number_rows(rows.where("id < 0"), "n").collect() == []

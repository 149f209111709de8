"""Sizes of the files of a CSV folder."""

from cleanstar.sources import csv_files


def test_files_do_not_grow_with_the_table(spark, scratch):
    rows = spark.range(csv_files.ROWS_PER_FILE + 1).coalesce(1)
    csv_files.write_csv_folder(rows, f"{scratch}/folder")
    stored = csv_files.read_csv_folder(spark, f"{scratch}/folder", rows.schema)
    assert len(stored.inputFiles()) == 2 and stored.distinct().count() == csv_files.ROWS_PER_FILE + 1

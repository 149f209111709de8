"""Tables that are read and replaced by name through the session's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleanstar.sources.tables import TableStore


class SchemaChanged(ValueError):
    """Rows with other column names or types were about to replace a table."""


class NamedTables:
    """Tables of one catalog database whose files lie under ``root``.

    A table's rows are written to a new folder first. Only then is its name pointed
    there, so readers see the old table or the new one, and a failed write changes nothing.
    """

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark, self.database = spark, database
        self._store = TableStore(spark, root)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")

    def _full_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._full_name(name))

    def replace(self, name: str, rows: DataFrame, new_schema: bool = False) -> None:
        """Make ``rows`` the table ``name``; a changed schema is refused unless ``new_schema``."""
        table = self._full_name(name)
        exists = self.spark.catalog.tableExists(table)
        changed = exists and _columns(self.read(name)) != _columns(rows)
        if changed and not new_schema:
            raise SchemaChanged(f"{table} has {_columns(self.read(name))}, not {_columns(rows)}")
        self._store.write(name, rows)
        path = self._store.current_path(name)
        if exists and not changed:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(table)
            return
        if exists:
            # Only the name goes: the table is external, so its files stay.
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.catalog.createTable(table, path=path, source="parquet")


def _columns(rows: DataFrame) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in rows.schema.fields]

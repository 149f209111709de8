"""Table sources and sinks.

Input tables are Parquet datasets named ``<folder>/<name>.parquet``. Outputs go to
a :class:`TableStore`: each write of a table lands in a new version folder, and a
version counts only once Spark's job commit has written its ``_SUCCESS`` marker.
Readers always see the newest committed version, so a write that fails (a
constraint check raising mid-job, a lost driver) never replaces the previous
table and never exposes half-written files under the table's name. Old versions
are kept; pruning them is left to the storage retention policy.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_COMMIT_MARKER = "_SUCCESS"

#: Spark's default for ``spark.sql.files.maxPartitionBytes``.
DEFAULT_SPLIT_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Read the input table ``name`` from ``folder``.

    With ``spread``, a table smaller than one default scan split is dealt round-robin to
    all task slots, so that costly work on each row uses every core, however few files or
    row groups hold it. That shuffle is always small. A larger table is read as it is, in
    many splits, and nothing is shuffled.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    slots = spark.sparkContext.defaultParallelism
    if spread and slots > 1 and _stored_bytes(df) < DEFAULT_SPLIT_BYTES:
        return df.repartition(slots)
    return df


def _stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` scans, as Spark's file index has listed them."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. In local mode, when it is unset, a
    private folder is created and registered as the checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="cleanstar-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_root(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/cleanstar/{purpose}-{uuid.uuid4().hex[:12]}"


class _FileSystem:
    """The few Hadoop FileSystem calls a table store needs, through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path_cls(path)))

    def files(self, path: str) -> list[tuple[str, int, int]]:
        """Name, size and time of change of every file below ``path``."""
        found, listed = [], self._fs.listFiles(self._path_cls(path), True)
        while listed.hasNext():
            status = listed.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        return found

    def children(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())


def snapshot_key(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short name for the present state of input folders: their files, sizes and times."""
    found = []
    for path in paths:
        files = _FileSystem(spark, path).files(path)
        found += [f"{path}:{name}:{size}:{changed}" for name, size, changed in sorted(files)]
    return hashlib.sha256("\n".join(found).encode()).hexdigest()[:16]


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_versions(self, name: str) -> list[str]:
        table_dir = self._table_dir(name)
        return [
            v
            for v in self._fs.children(table_dir)
            if v.startswith("v") and self._fs.exists(f"{table_dir}/{v}/{_COMMIT_MARKER}")
        ]

    def current_path(self, name: str, tag: str | None = None) -> str | None:
        """Newest committed version, or the newest one written with ``tag``."""
        versions = self.committed_versions(name)
        if tag is not None:
            versions = [v for v in versions if v.endswith(f"-{tag}")]
        return f"{self._table_dir(name)}/{versions[-1]}" if versions else None

    def committed_tag(self, name: str, tag: str) -> bool:
        """True when a committed version was written with ``tag`` (a run's identity)."""
        return any(v.endswith(f"-{tag}") for v in self.committed_versions(name))

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: StructType | None = None, tag: str | None = None) -> DataFrame:
        path = self.current_path(name, tag)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def read_all_versions(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """The union of every committed version (for tables kept as appended parts)."""
        paths = [f"{self._table_dir(name)}/{v}" for v in self.committed_versions(name)]
        if not paths:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        tag: str | None = None,
        count_rows: bool = True,
    ) -> int | None:
        """Write a new version of ``name``; it becomes current once the job commits.

        Returns the number of rows written, counted by an observation on the
        writing pass (no extra scan). With ``partition_by``, rows are rebalanced
        by the partition columns first, so each partition gets few, well-sized
        files; the partition columns move to the end of the stored schema.
        """
        version = f"v{time.time_ns():020d}-{tag or uuid.uuid4().hex[:8]}"
        path = f"{self._table_dir(name)}/{version}"
        observation = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}") if count_rows else None
        out = df.observe(observation, F.count(F.lit(1)).alias("rows")) if observation else df
        writer_df = out.hint("rebalance", *partition_by) if partition_by else out
        writer = writer_df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        if observation and partition_by:
            # Tasks before a shuffle may run twice, so the stored rows are counted.
            rows = self.spark.read.parquet(path).count()
        else:
            rows = observation.get["rows"] if observation else None
        log.info("wrote %s rows to table %s (%s)", rows, name, version)
        return rows

"""Staged snapshots, new table versions and the append-only history.

Nothing here writes over a path it reads: every update produces a new folder. Plain
Parquet tables have no MERGE, and overwriting a table while reading it destroys it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet dataset at ``path`` with ``schema``; an empty frame when nothing is there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The folder under ``path`` that a write completed, if there is one."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/attempt-*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    done = sorted(f.getPath().getParent().toString() for f in files or [])
    return done[0] if done else None


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as uncompressed Parquet under ``path`` and return the frame read back.

    Every attempt writes a folder of its own. A replayed run reuses the one that was completed, so
    both sinks and every replay see the same ids and times; what an interrupted write left behind
    is never read.
    """
    spark = df.sparkSession
    done = committed_attempt(spark, path)
    if done is None:
        done = f"{path}/attempt-{uuid.uuid4().hex}"
        writer = df.write.option("compression", "uncompressed").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(done)
    return spark.read.schema(df.schema).parquet(done)


def write_counted_snapshot(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` once as an uncompressed snapshot and return it with its row count.

    The count is taken from the written files and stored beside the snapshot as a one-row table
    ``<path>_rows``. A replayed run finds both and reuses them.
    """
    staged = write_snapshot(df, path)
    rows = write_snapshot(staged.agg(F.count("*").alias("rows")), f"{path}_rows")
    return staged, rows.first()["rows"]


def write_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version folder of the table at ``table_root``; return its path."""
    path = f"{table_root.rstrip('/')}/version={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def run_label(run_id: str) -> str:
    """A path-safe label for a run id."""
    return hashlib.sha256(run_id.encode("utf-8")).hexdigest()[:32]


class HistoryTable:
    """An append-only status history: a base dataset plus one folder per appended run.

    Appends go to ``<root>/appended/run=<label>``. A replay of the same run anti-joins its
    records against that run's folder only, so idempotence costs a read of one run, not of
    the whole history.
    """

    COLUMNS = ["id", "service_id", "status", "date_created"]

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def _run_path(self, run_id: str) -> str:
        return f"{self.root}/appended/run={run_label(run_id)}"

    def append(self, records: DataFrame, run_id: str) -> None:
        rows = records.select(*self.COLUMNS)
        path = self._run_path(run_id)
        written = read_parquet_or_empty(self.spark, path, rows.schema).select("id")
        fresh = rows.join(written, "id", "left_anti")
        fresh.write.mode("append").parquet(path)

    def read(self) -> DataFrame:
        schema = (self.base.select(*self.COLUMNS).schema if self.base is not None
                  else StructType([]))
        appended_root = f"{self.root}/appended"
        if path_exists(self.spark, appended_root):
            appended = (self.spark.read.option("basePath", appended_root)
                        .parquet(appended_root).select(*self.COLUMNS))
            if self.base is None:
                return appended
            return self.base.select(*self.COLUMNS).unionByName(
                appended.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
        if self.base is None:
            raise ValueError(f"history at {self.root} is empty and has no base")
        return self.base.select(*self.COLUMNS)

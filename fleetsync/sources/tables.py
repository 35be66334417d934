"""Read the catalog, response and history tables with declared schemas.

Every table is a Parquet dataset named ``<name>.parquet`` under one root folder. Reading
with a declared schema keeps empty inputs typed and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetsync.schemas import TABLE_SCHEMAS
from fleetsync.session import prepare_session


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Tables:
    """Lazy handles on the stored tables under one root folder."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        prepare_session(self.spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def load(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)

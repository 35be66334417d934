"""Chunking the ordered catalog, slicing by position, row counts and per-chunk functions."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Ship per-chunk wrappers to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chunk_of(rank, total: int, k: int):
    """Chunk of a 1-based rank: ``size = total div k``; the last chunk takes the remainder.

    11 rows in 3 chunks give 3, 3, 5; with fewer rows than chunks all go to the last.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    size = total // k
    if size == 0:
        return F.lit(k - 1)
    return F.least(((rank - 1) / F.lit(size)).cast("long"), F.lit(k - 1)).cast("int")


def contiguous_chunks(ranked: DataFrame, k: int) -> DataFrame:
    """``ranked`` (with a dense ``rank``) plus ``chunk``, k contiguous chunks."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    total = ranked.count()
    return ranked.withColumn("chunk", chunk_of(F.col("rank"), total, k))


def row_slice(ranked: DataFrame, offset: int, length: int) -> DataFrame:
    """Rows of rank ``offset + 1`` through ``offset + length``."""
    if offset < 0 or length < 0:
        raise ValueError("offset and length must be non-negative")
    return ranked.where((F.col("rank") > offset) & (F.col("rank") <= offset + length))


def row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """One row per named frame with its row count, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
             for name, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_map(df: DataFrame, fn: Callable[..., Iterator[pd.DataFrame]], schema: StructType,
                  chunks: int = 3, **shared) -> DataFrame:
    """Run ``fn(frames, **shared)`` once for each of ``chunks`` parallel parts of ``df``.

    ``frames`` iterates over the rows of the chunk, a bounded number at a time, so a chunk of any
    size fits in memory and ``fn`` can still count or rank over all of it. The number of chunks
    bounds the concurrency of whatever ``fn`` calls (a remote API, a database). ``shared``
    arguments travel with the task closure.
    """
    if chunks < 1:
        raise ValueError(f"chunks must be at least 1, got {chunks}")

    def run(frames):
        yield from fn(frames, **shared)

    return df.repartition(chunks).mapInPandas(run, schema)

"""Helpers shared by the operators: staged tables, whole texts as bytes, row keys."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.session import fresh_dir


# Groups that may be broadcast because each holds more than this share of all rows.
LARGE_GROUPS = 10_000
# Largest bitmap that every task gets: 128 MB.
MOST_BITS = 1 << 30


def ship(module_name: str) -> None:
    """Send a module's functions to Python workers by value, so executors need no install."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def kept_by_worker(key: tuple, make: Callable):
    """``make()``, called once in each Python worker process and kept between its tasks.

    Functions are sent by value, so their own module's variables start anew in every task.
    """
    kept = sys.modules.setdefault("_fleetsync_kept", ModuleType("_fleetsync_kept")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    A lost executor then costs a read of the written table, not a repeat of what made it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """A whole text as UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def remainder(divisor: int) -> Column:
    """crc32 of ``doc_id`` as text, modulo ``divisor``: a split that holds on every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def held_out(divisor: int) -> Column:
    """Whether a document is kept from training; one without an id never is."""
    return F.coalesce(remainder(divisor) == 0, F.lit(False))


def with_row_key(df: DataFrame) -> DataFrame:
    """``row`` holding all columns and ``row_key``, which tells repeated rows apart.

    Packing the columns keeps any that are named like an operator's own out of its way. The
    key depends on the rows' place in ``df``, so ``df`` should be read from stored files.
    """
    return df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key"))


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by their first column, dealt anew so that no run of equal keys is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            keys = batch.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # where the last run begins
            if cut or held and held[-1].column(0)[-1].as_py() != keys[0]:
                yield pa.concat_batches([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str = "group_size") -> DataFrame:
    """``rows`` with the columns of their group, though one group may hold much of the table.

    ``groups`` has one row per ``key`` and the number of its rows as ``size``. Fewer than
    ``LARGE_GROUPS`` groups can hold more than that share of all rows; these are broadcast, so that
    their rows stay where they are. Both tables are read more than once and should be stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > total // LARGE_GROUPS
    few = groups.where(large)
    rest = rows.join(F.broadcast(few.select(key)), key, "left_anti")
    return rows.join(F.broadcast(few), key).unionByName(rest.join(groups.where(~large), key))


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """Bits set for the values of ``hashes``, a table of one column of 64-bit hashes.

    There are 64 bits or more for each value, up to MOST_BITS in all: beyond that a bit says less, but
    none is missing. At most one row per 64 bits reaches the driver. Ask it with ``in_bitmap``.
    """
    column = hashes.columns[0]
    size = 1 << min(max(hashes.count() * 64, 1 << 16).bit_length(), MOST_BITS.bit_length() - 1)
    bit = F.col(column).bitwiseAND(size - 1)
    rows = (hashes.select(F.shiftright(bit, 6).alias("word"),
                          F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(size // 64, dtype=np.uint64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash may be among those that made the bitmap."""
    bit = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def split_hot(rows: DataFrame, member: str, most: int) -> DataFrame:
    """``rows`` with buckets of over ``most`` rows split, so that every pair still meets.

    A large bucket's rows are dealt into parts by the hash of ``member``; each pair of parts is a
    bucket of its own. ``side`` is 0 where all pairs of a bucket are new, else 1 or 2 for rows of
    either part: pairs within a part belong to that part's own bucket.
    """
    hot = (rows.groupBy("bucket").count().where(F.col("count") > most)
           .select("bucket", F.ceil(F.col("count") / most).cast("int").alias("n_parts")))
    part = F.pmod(F.xxhash64(member), F.col("n_parts")).cast("int")
    dealt = F.transform(F.sequence(F.lit(0), F.col("n_parts") - 1), lambda other: F.struct(
        F.xxhash64("bucket", F.least(other, "part"), F.greatest(other, "part")).alias("bucket"),
        F.when(other == F.col("part"), 0).when(other > F.col("part"), 1).otherwise(2).alias("side")))
    whole = F.array(F.struct("bucket", F.lit(0).alias("side")))
    kept = [c for c in rows.columns if c != "bucket"]
    return (rows.join(hot, "bucket", "left").withColumn("part", part)
            .select(*kept, F.inline(F.when(F.col("n_parts").isNull(), whole).otherwise(dealt))))


ship(__name__)

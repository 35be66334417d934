"""Keyed updates: the newest record per key wins and replaces one column of matching rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_write_wins(records: DataFrame, keys: Sequence[str], value: str,
                    order: Sequence[str]) -> DataFrame:
    """One row per key: the ``value`` of the record greatest in ``order``.

    ``max_by`` over a struct aggregates partially on the map side, so a key with many
    records costs one row per task before the shuffle.
    """
    return (records.groupBy(*keys)
            .agg(F.max_by(F.col(value), F.struct(*order)).alias(value)))


def keyed_update(target: DataFrame, updates: DataFrame, target_keys: Sequence[str],
                 update_keys: Sequence[str], column: str) -> DataFrame:
    """Replace ``column`` of every target row whose key matches an update; nothing is inserted.

    ``updates`` must hold at most one row per key. NULL key parts never match. A matched flag,
    not ``coalesce``, decides, so an update may set NULL.
    """
    renamed = updates.select(*[F.col(u).alias(f"_k{i}") for i, u in enumerate(update_keys)],
                             F.col(column).alias("_new"), F.lit(True).alias("_matched"))
    cond = None
    for i, t in enumerate(target_keys):
        c = target[t] == renamed[f"_k{i}"]
        cond = c if cond is None else cond & c
    joined = target.join(renamed, cond, "left")
    out = [F.when(F.col("_matched"), F.col("_new")).otherwise(target[column]).alias(column)
           if c == column else target[c] for c in target.columns]
    return joined.select(*out)

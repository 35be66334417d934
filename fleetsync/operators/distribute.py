"""Distribution helpers: a global rank and a skew-proof ``lag``.

These exist because the obvious forms do not survive scale. An unpartitioned
``row_number`` runs in one task; and ``lag`` over ``Window.partitionBy(service)`` sends a
service that holds a tenth of the history to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsync.session import fresh_dir

# Rows of one sequence that a single task still sorts with ease.
LONG_SEQUENCE = 200_000


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row even when a later filter uses it.

    Catalyst pushes a filter on a computed column below the projection that computes it by
    inlining the expression, so an expensive one (a JSON parse, a Python UDF) would run in
    both places. Emitting the values through a one-element ``inline`` makes them the output
    of a generator, which filters are not pushed into.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def _order_columns(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder of the shared folder; read it back.

    This cuts the lineage like a reliable checkpoint, but computes the input once (a
    checkpoint computes it again for its write) and stores it columnar and compressed.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ranged(df: DataFrame, order: Sequence, pid: str) -> DataFrame:
    """Range-partition on ``order`` and pin each row's partition on disk."""
    ranged = df.repartitionByRange(*_order_columns(order))
    return materialize(ranged.withColumn(pid, F.spark_partition_id()), "ranged")


def global_rank(df: DataFrame, order: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """A dense 1..N rank over a total order, computed without a single-task window.

    Rows are range-partitioned on the order, ranked within their partition, and shifted by
    the row count of all earlier partitions (a table of one row per partition).
    """
    pid = "_rank_pid"
    ranged = _ranged(df, order, pid)
    counts = ranged.groupBy(pid).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(pid, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(pid).orderBy(*_order_columns(order)))
    return (ranged.withColumn("_local", local)
            .join(F.broadcast(offsets), pid)
            .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop(pid, "_local", "_offset"))


def by_length(df: DataFrame, key: str, job: Callable[[DataFrame, bool], DataFrame],
              prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``job(rows, long)`` of the sequences of ``df``, the rows that share a ``key``.

    Nearly all sequences fit a task. Dealt out by ``key`` once, they need no other shuffle, however many
    windows and groups within the key follow. Only sequences of over ``LONG_SEQUENCE`` rows, so few that
    their keys are read on the driver, have to be spread over tasks; the job gets them apart, with ``long``
    set. ``prepare`` works on single rows, before they are dealt out.
    """
    sizes = df.groupBy(key).agg(F.count("*").alias("rows"))
    keys = [r[0] for r in sizes.where(F.col("rows") > LONG_SEQUENCE).select(key).collect()]
    if not keys:
        return job(prepare(df).repartition(key), False)
    is_long = F.when(F.col(key).isNull(), F.lit(None in keys)).otherwise(
        F.col(key).isin([k for k in keys if k is not None]))
    short = prepare(df.where(~is_long)).repartition(key)
    return job(short, False).unionByName(job(prepare(df.where(is_long)), True))


def previous_in_sequence(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                         prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each value: the value of the row before, within the same ``key``.

    Equivalent to ``lag(v).over(Window.partitionBy(key).orderBy(*order))`` for a total order that
    begins with a timestamp, but a hot key is split across many tasks: rows are shuffled once, by
    key and day. Only the first row of a key's day lacks its predecessor there; it finds it in a
    second window over the first and last rows of every day, whose size is bounded by time. Both
    windows read the same shuffle.
    """
    day = "_seq_day"
    in_day = Window.partitionBy(key, day).orderBy(*order)
    dealt = (df.withColumn(day, F.to_date(order[0])).repartition(key, day)
             .withColumn("_nth", F.row_number().over(in_day)))
    for v in values:
        dealt = dealt.withColumn(prefix + v, F.lag(v).over(in_day))
    edges = (dealt.withColumn("_last", F.lead(F.lit(False), 1, True).over(in_day))
             .where((F.col("_nth") == 1) | F.col("_last")))
    across = Window.partitionBy(key).orderBy(*order)
    for v in values:
        edges = edges.withColumn(prefix + v, F.lag(v).over(across))
    firsts = edges.where(F.col("_nth") == 1).drop("_last")
    return dealt.where(F.col("_nth") > 1).unionByName(firsts).drop(day, "_nth")


def carry_forward(df: DataFrame, key: str, order: Sequence[str], marker: str,
                  out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``marker`` at or before each row, within the same ``key``.

    Equivalent to ``last(marker, ignorenulls=True)`` over ``Window.partitionBy(key)
    .orderBy(*order)`` up to the current row, but a hot key is split across many tasks: rows are
    range-partitioned on ``(key, *order)``. The value carried into a partition comes from a table of
    one row per partition: its last key and the last marker seen for that key so far.
    """
    pid = "_cf_pid"
    sort_cols = [key, *order]
    ranged = _ranged(df, sort_cols, pid)
    upto = (Window.partitionBy(pid, key).orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0))
    local = ranged.withColumn(out, F.last(marker, ignorenulls=True).over(upto))

    last_keys = ranged.groupBy(pid).agg(F.max_by(F.col(key), F.struct(*sort_cols)).alias("_lk"))
    last_marks = (ranged.where(F.col(marker).isNotNull())
                  .join(F.broadcast(last_keys), pid)
                  .where(F.col(key).eqNullSafe(F.col("_lk")))
                  .groupBy(pid).agg(F.max_by(F.col(marker), F.struct(*sort_cols)).alias("_lv")))
    through = (Window.partitionBy("_lk").orderBy(pid)
               .rowsBetween(Window.unboundedPreceding, 0))
    tails = (last_keys.join(last_marks, pid, "left")
             .withColumn("_through", F.last("_lv", ignorenulls=True).over(through)))
    before = tails.select(pid, F.lag(F.struct("_lk", "_through")).over(Window.orderBy(pid))
                          .alias("_before"))
    patched = local.join(F.broadcast(before), pid, "left")
    take = F.col(out).isNull() & F.col("_before._lk").eqNullSafe(F.col(key))
    return (patched.withColumn(out, F.when(take, F.col("_before._through")).otherwise(F.col(out)))
            .drop(pid, "_before"))


def running_total(df: DataFrame, key: str, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and all before it, within the same ``key``.

    Equivalent to ``sum(value)`` over ``Window.partitionBy(key).orderBy(*order)`` for a total order, with
    the layout of :func:`carry_forward`. Only the last key of a partition can go on in the next
    one, so a table of one row per partition holds what earlier partitions add.
    """
    pid = "_sum_pid"
    sort_cols = [key, *order]
    ranged = _ranged(df, sort_cols, pid)
    upto = (Window.partitionBy(pid, key).orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0))
    last_keys = ranged.groupBy(pid).agg(F.max_by(F.col(key), F.struct(*sort_cols)).alias("_lk"))
    totals = (ranged.join(F.broadcast(last_keys), pid).where(F.col(key).eqNullSafe(F.col("_lk")))
              .groupBy(pid, "_lk").agg(F.sum(value).alias("_total")))
    through = F.sum("_total").over(Window.partitionBy("_lk").orderBy(pid)
                                   .rowsBetween(Window.unboundedPreceding, 0))
    before = totals.withColumn("_through", through).select(
        pid, F.lag(F.struct("_lk", "_through")).over(Window.orderBy(pid)).alias("_before"))
    carried = F.when(F.col("_before._lk").eqNullSafe(F.col(key)), F.col("_before._through"))
    return (ranged.withColumn(out, F.sum(value).over(upto)).join(F.broadcast(before), pid, "left")
            .withColumn(out, F.col(out) + F.coalesce(carried, F.lit(0)))
            .drop(pid, "_before"))

"""Approximate forms of the history and language reports, for frequent refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.operators.history import prod_records, records


def approx_daily_distinct_services(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct services per UTC day by HyperLogLog++ (relative standard deviation ``rsd``).

    One sketch per day is merged across tasks, so a day costs a few kilobytes of shuffle
    whatever its number of records.
    """
    return (records(history).groupBy(F.to_date("date_created").alias("day"))
            .agg(F.approx_count_distinct("service_id", rsd).alias("approx_services")))


def approx_language_share_quantiles(exploded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of each language's share from a mergeable quantile sketch.

    The rank error is at most ``n / accuracy`` positions; ``n`` itself is exact.
    """
    rows = exploded.where(F.col("share").isNotNull())
    q = F.percentile_approx("share", [0.5, 0.9], accuracy)
    return (rows.groupBy("language")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("language", "n", F.col("_q")[0].alias("median"),
                    F.col("_q")[1].alias("p90")))


def degraded_heavy_hitters(history: DataFrame, share: float = 0.01) -> DataFrame:
    """Services holding more than ``share`` of all degraded production records.

    Counts are combined per task before the shuffle (map-side partial aggregation), so a
    service owning most of the history sends one row per task; only the services above
    the threshold are returned, with their counts.
    """
    degraded = prod_records(history).where(F.col("prod") == "degraded")
    counts = degraded.groupBy("service_id").agg(F.count(F.lit(1)).alias("degraded"))
    total = degraded.agg(F.count(F.lit(1)).alias("_d"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("degraded") > F.col("_d") * share)
            .select("service_id", "degraded"))

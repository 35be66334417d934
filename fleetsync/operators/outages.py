"""What services of one application, and resources of one deployment, suffer at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsync.functions.health import DEGRADED, health_class, health_raw
from fleetsync.operators.distribute import by_length, carry_forward, running_total
from fleetsync.operators.history import PROD, episodes_of, with_degraded
from fleetsync.operators.responses import latest_responses


def shared_outages(catalog: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per application, the most of its services that were degraded at one moment, and when first.

    ``episodes`` has ``service_id``, ``started_at`` (inclusive) and ``ended_at`` (exclusive, NULL while it
    lasts). Each start adds one service and each end takes one away; moments are summed first, so an end
    and a start at one moment cancel out. The running sum then crosses partitions, so an application
    with much of the history is spread over many tasks.
    """
    sizes = catalog.groupBy("application_id", "application").agg(F.count("*").alias("services"))
    lasting = F.col("ended_at").isNull() | (F.col("started_at") < F.col("ended_at"))
    edges = F.array(F.struct(F.col("started_at").alias("moment"), F.lit(1).alias("change")),
                    F.struct(F.col("ended_at").alias("moment"), F.lit(-1).alias("change")))
    changes = (episodes.where(lasting).join(catalog.select("service_id", "application_id"), "service_id")
               .select("application_id", F.inline(edges)).where(F.col("moment").isNotNull())
               .groupBy("application_id", "moment").agg(F.sum("change").alias("change")))
    level = running_total(changes, "application_id", ["moment"], "change", "degraded")
    highest = F.struct("degraded", (-F.unix_micros("moment")).alias("earlier"), "moment")
    return (level.groupBy("application_id").agg(F.max(highest).alias("top"))
            .join(sizes, "application_id")
            .select("application_id", "application", "services", F.col("top.degraded").alias("peak"),
                    F.col("top.moment").alias("peak_at")))


def outage_early_warnings(history: DataFrame, environments: DataFrame) -> DataFrame:
    """Production outages that began while an earlier environment of the service was degraded.

    Such an outage could have been stopped before it reached production. Environments come before
    production by their position; there are a handful, so their names are read on the driver. A service is
    degraded at most once at a time in an environment, so only the episode that began last before an
    outage can meet it. It is found in the order of time, without pairing outages with episodes.
    """
    named = environments.where(F.col("environment").isNotNull()).groupBy(
        F.lower("environment").alias("name")).agg(F.min("env_pos").alias("pos"))
    place = {r["name"]: r["pos"] for r in named.collect()}
    earlier = [name for name, pos in place.items() if PROD in place and pos < place[PROD]]
    timed = history.where("service_id is not null and status is not null and date_created is not null")
    if not earlier:
        timed, earlier = timed.limit(0), [PROD]
    return by_length(timed, "service_id", lambda rows, long: _early_warnings(rows, earlier, long),
                     lambda rows: with_degraded(rows, [PROD, *earlier]))


def _early_warnings(rows: DataFrame, earlier: list[str], long: bool) -> DataFrame:
    """:func:`outage_early_warnings` of services that :func:`by_length` dealt out."""
    lasting = F.col("ended_at").isNull() | (F.col("ended_at") > F.col("started_at"))
    began = F.struct(F.col("started_at").alias("degraded_since"), F.col("ended_at").alias("recovered_at"))
    # An outage looks back before an episode of the same moment begins.
    outage = F.array(*[F.struct(F.lit(name).alias("environment"), F.lit(0).alias("turn"),
                                F.lit(None).cast("struct<degraded_since:timestamp,recovered_at:timestamp>")
                                .alias("began")) for name in earlier])
    episode = F.array(F.struct("environment", F.lit(1).alias("turn"), began.alias("began")))
    moves = (episodes_of(rows, [PROD, *earlier], long).where((F.col("environment") == PROD) | lasting)
             .select("service_id", "started_at",
                     F.inline(F.when(F.col("environment") == PROD, outage).otherwise(episode))))
    order = ["started_at", "turn"]
    if long:
        known = carry_forward(moves.withColumn("place", F.struct("service_id", "environment")), "place", order,
                              "began", "last")
    else:
        upto = Window.partitionBy("service_id", "environment").orderBy(*order)
        known = moves.withColumn("last", F.last("began", ignorenulls=True).over(
            upto.rowsBetween(Window.unboundedPreceding, 0)))
    hours = (F.unix_micros("started_at") - F.unix_micros("degraded_since")) / 3.6e9
    return (known.where("turn = 0 and last is not null").select("service_id", "started_at", "environment", "last.*")
            .where(F.col("recovered_at").isNull() | (F.col("recovered_at") > F.col("started_at")))
            .select("service_id", "started_at", "environment", "degraded_since", hours.alias("hours_ahead"))
            .distinct())


def _text_at(value: str, path: str):
    """The string at ``path`` of a variant; NULL if there is none or it is not a string."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(value, path, "string"))


def degraded_resources(health_responses: DataFrame) -> DataFrame:
    """The unhealthy resources inside each deployment that currently counts as degraded.

    A deployment's document may list its resources. Each one with a health text other than ``Healthy`` is
    a row, with its place in the whole list; a resource without such a text gives none.
    """
    current = latest_responses(health_responses).where(
        health_class(health_raw("status_code", "body")) == DEGRADED)
    listed = current.select("request_key", F.try_variant_get(
        F.try_parse_json("body"), "$.status.resources", "variant").alias("resources"))
    listed = listed.where(F.schema_of_variant("resources").startswith("ARRAY"))
    each = health_responses.sparkSession.tvf.variant_explode(F.col("resources").outer())
    return (listed.lateralJoin(each)
            .select("request_key", "pos", _text_at("value", "$.kind").alias("kind"),
                    _text_at("value", "$.name").alias("name"),
                    _text_at("value", "$.health.status").alias("health"))
            .where(F.col("health") != "Healthy"))

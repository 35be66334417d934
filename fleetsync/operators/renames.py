"""Names over time: rename logs turned into periods, and request keys followed across them.

A log entry holds the name that ended at its moment. A name is therefore in force from the entry
before it (inclusive) to its own (exclusive), and the current name from the last entry on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsync.functions.keys import language_request_key
from fleetsync.operators.catalog import environment_fanout, with_language_key


def name_periods(renames: DataFrame, current: DataFrame, owner: str, name: str) -> DataFrame:
    """``owner, name, valid_from, valid_to`` for every name an owner ever had.

    ``current`` has ``owner`` and its present ``name``. ``valid_from`` is NULL for the first name and
    ``valid_to`` for the present one. Of entries at one moment the lowest id counts, so repeated rows
    change nothing. An owner has few entries, so its window stays small.
    """
    ended = (renames.groupBy(owner, F.col("changed_at").alias("valid_to"))
             .agg(F.min_by("old_name", "id").alias(name)))
    present = current.select(owner, F.lit(None).cast("timestamp").alias("valid_to"), name)
    by_time = Window.partitionBy(owner).orderBy(F.col("valid_to").asc_nulls_last())
    return (ended.join(current.select(owner), owner, "left_semi").unionByName(present)
            .withColumn("valid_from", F.lag("valid_to").over(by_time)))


def catalog_periods(catalog: DataFrame, application_renames: DataFrame,
                    service_renames: DataFrame) -> DataFrame:
    """Catalog services with the names they bore in each period between renames.

    One row per service and period: ``application`` and ``service_name`` are those in force from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive), where NULL means without limit.
    """
    apps = name_periods(application_renames, catalog.select("application_id", "application").distinct(),
                        "application_id", "application")
    own = name_periods(service_renames, catalog.select("service_id", "service_name"),
                       "service_id", "service_name")
    fixed = catalog.select("service_id", "application_id", "service_type", "service_type_id")
    meet = ((F.col("a.valid_from").isNull() | F.col("s.valid_to").isNull()
             | (F.col("a.valid_from") < F.col("s.valid_to")))
            & (F.col("s.valid_from").isNull() | F.col("a.valid_to").isNull()
               | (F.col("s.valid_from") < F.col("a.valid_to"))))
    return (fixed.join(own, "service_id").alias("s")
            .join(apps.alias("a"), (F.col("s.application_id") == F.col("a.application_id")) & meet)
            .select("s.service_id", "s.application_id", "s.service_type", "s.service_type_id",
                    "a.application", "s.service_name",
                    F.greatest("a.valid_from", "s.valid_from").alias("valid_from"),
                    F.least("a.valid_to", "s.valid_to").alias("valid_to")))


def service_language_history(periods: DataFrame, breakdowns: DataFrame) -> DataFrame:
    """Each service's language breakdowns, answered under the key it had at the time.

    ``breakdowns`` has ``request_key``, ``fetched_at`` and ``languages``. A response counts for every
    service that bore its key at that moment, so a name that passed from one service to another counts
    for each in its own time.
    """
    keyed = periods.select("service_id", "valid_from", "valid_to", language_request_key(
        "application", "service_type", "service_name").alias("request_key"))
    in_force = ((F.col("valid_from").isNull() | (F.col("fetched_at") >= F.col("valid_from")))
                & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    return (breakdowns.dropDuplicates(["request_key", "fetched_at", "languages"])
            .join(keyed, "request_key").where(in_force)
            .select("service_id", "fetched_at", "request_key", "languages"))


def _keys_by_api(catalog: DataFrame, environments: DataFrame) -> DataFrame:
    """``service_id, environment, api, request_key`` of both lookups; NULL names give no key."""
    language = with_language_key(catalog).select(
        "service_id", F.lit("").alias("environment"), F.lit("language").alias("api"), "request_key")
    health = environment_fanout(catalog, environments).select(
        "service_id", "environment", F.lit("health").alias("api"), "request_key")
    return language.unionByName(health).where(F.col("request_key").isNotNull())


def key_renames(catalog: DataFrame, periods: DataFrame, environments: DataFrame,
                language_responses: DataFrame, health_responses: DataFrame) -> DataFrame:
    """Current request keys whose key from before a rename still has the newest responses.

    Every period that ended gave the service a key; keys that some service bears now are left out.
    ``old_fetched_at`` and ``fetched_at`` are the latest response of the old and the current key.
    """
    current = _keys_by_api(catalog, environments)
    former = _keys_by_api(periods.where(F.col("valid_to").isNotNull()), environments)
    pairs = (former.withColumnRenamed("request_key", "old_key")
             .join(current, ["service_id", "environment", "api"])
             .select("api", "request_key", "old_key").distinct()
             .join(current.select("api", F.col("request_key").alias("old_key")), ["api", "old_key"], "left_anti"))
    newest = (language_responses.select(F.lit("language").alias("api"), "request_key", "fetched_at")
              .unionByName(health_responses.select(F.lit("health").alias("api"), "request_key", "fetched_at"))
              .groupBy("api", "request_key").agg(F.max("fetched_at").alias("fetched_at")))
    old = newest.select("api", F.col("request_key").alias("old_key"), F.col("fetched_at").alias("old_fetched_at"))
    return (pairs.join(old, ["api", "old_key"]).join(newest, ["api", "request_key"], "left")
            .where(F.col("fetched_at").isNull() | (F.col("old_fetched_at") > F.col("fetched_at")))
            .select("api", "request_key", "old_key", "old_fetched_at", "fetched_at"))

"""The service catalog both sync jobs start from, and the views derived from it.

The catalog is ``services`` joined to ``applications`` and ``service_types`` by id, keeping
rows whose three names are non-NULL. Written as outer joins plus a NOT NULL filter, that is
exactly an inner join, so it is expressed as one: NULL ids are filtered before the join and
adaptive execution broadcasts the dimensions if they turn out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.functions.keys import (
    DEFAULT_CLUSTER, health_prefix, health_request_key, language_request_key,
)
from fleetsync.operators.distribute import global_rank

CATALOG_COLUMNS = ["application", "application_id", "service_id", "service_name",
                   "service_type", "service_type_id"]
NATURAL_KEY = ["application", "service_name", "service_type"]


def _dimensions(applications: DataFrame, service_types: DataFrame):
    apps = applications.select(F.col("id").alias("application_id"), "application")
    types = service_types.select(F.col("id").alias("service_type_id"), "service_type")
    return apps, types


def service_catalog(services: DataFrame, applications: DataFrame,
                    service_types: DataFrame) -> DataFrame:
    """One row per service whose application, type and own name all resolve to non-NULL names."""
    apps, types = _dimensions(applications, service_types)
    svc = (services
           .where(F.col("application").isNotNull() & F.col("service_type").isNotNull()
                  & F.col("service_name").isNotNull())
           .select(F.col("id").alias("service_id"), F.col("application").alias("application_id"),
                   F.col("service_type").alias("service_type_id"), "service_name"))
    apps = apps.where(F.col("application").isNotNull())
    types = types.where(F.col("service_type").isNotNull())
    return svc.join(apps, "application_id").join(types, "service_type_id").select(*CATALOG_COLUMNS)


def catalog_full_outer(services: DataFrame, applications: DataFrame,
                       service_types: DataFrame) -> DataFrame:
    """Services, applications and types matched by id, keeping unmatched rows of every side."""
    s = services.select(F.col("id").alias("service_id"), F.col("application").alias("s_app"),
                        F.col("service_type").alias("s_type"), "service_name")
    a = applications.select(F.col("id").alias("application_id"), "application")
    t = service_types.select(F.col("id").alias("service_type_id"), "service_type")
    joined = (s.join(a, s["s_app"] == a["application_id"], "full")
              .join(t, F.col("s_type") == t["service_type_id"], "full"))
    return joined.select(*CATALOG_COLUMNS)


def catalog_rejects(services: DataFrame, applications: DataFrame,
                    service_types: DataFrame) -> DataFrame:
    """Services the catalog drops, with the first reason that applies."""
    apps, types = _dimensions(applications, service_types)
    apps = apps.withColumn("_app_found", F.lit(True))
    types = types.withColumn("_type_found", F.lit(True))
    s = services.select(F.col("id").alias("service_id"), F.col("application").alias("application_id"),
                        F.col("service_type").alias("service_type_id"), "service_name")
    joined = s.join(apps, "application_id", "left").join(types, "service_type_id", "left")
    reason = (F.when(F.col("_app_found").isNull(), F.lit("no_application"))
              .when(F.col("_type_found").isNull(), F.lit("no_type"))
              .when(F.col("application").isNull(), F.lit("no_application_name"))
              .when(F.col("service_type").isNull(), F.lit("no_type_name"))
              .when(F.col("service_name").isNull(), F.lit("no_service_name")))
    return (joined.select("service_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def catalog_order(catalog: DataFrame, job: str = "status") -> DataFrame:
    """The catalog with a dense rank in the order a sync job processes it.

    ``status`` orders by application name then service id; ``languages`` by application name,
    service name, then service id. Text order is binary.
    """
    if job == "status":
        order = ["application", "service_id"]
    elif job == "languages":
        order = ["application", "service_name", "service_id"]
    else:
        raise ValueError(f"unknown job {job!r}; expected 'status' or 'languages'")
    return global_rank(catalog, order, "rank").select(*CATALOG_COLUMNS, "rank")


def environment_list(environments: DataFrame) -> DataFrame:
    """Environments with a name, as stored: no de-duplication and no case folding."""
    return environments.where(F.col("environment").isNotNull()).select("env_pos", "environment")


def environment_fanout(catalog: DataFrame, environments: DataFrame,
                       cluster: str = DEFAULT_CLUSTER) -> DataFrame:
    """Every catalog service paired with every environment, with its deployment request key."""
    return (catalog.crossJoin(environment_list(environments))
            .withColumn("cluster", F.lit(cluster))
            .withColumn("request_key", health_request_key("service_type", "service_name",
                                                          "environment", "cluster")))


def with_language_key(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn(
        "request_key", language_request_key("application", "service_type", "service_name"))


def language_requests(catalog: DataFrame) -> DataFrame:
    """One row per distinct project lookup, with the number of catalog rows that share it."""
    return (with_language_key(catalog).groupBy("request_key")
            .agg(F.count(F.lit(1)).alias("services")))


def duplicate_natural_keys(services: DataFrame) -> DataFrame:
    """Natural keys held by two or more services rows; a keyed update changes them together."""
    return (services.where(F.col("application").isNotNull() & F.col("service_name").isNotNull()
                           & F.col("service_type").isNotNull())
            .groupBy(*NATURAL_KEY)
            .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("min_id"),
                 F.max("id").alias("max_id"))
            .where(F.col("n") >= 2))


def shared_health_keys(catalog: DataFrame) -> DataFrame:
    """Health prefixes carried by services of two or more applications, which share health."""
    return (catalog.withColumn("prefix", health_prefix("service_type", "service_name"))
            .groupBy("prefix")
            .agg(F.countDistinct("application_id").alias("applications"),
                 F.count(F.lit(1)).alias("services"))
            .where(F.col("applications") >= 2))


def duplicate_services(services: DataFrame) -> DataFrame:
    """``id, stays_id`` of every row whose natural key others share; the lowest id stays."""
    keyed = services.where(F.col("application").isNotNull() & F.col("service_name").isNotNull()
                           & F.col("service_type").isNotNull())
    groups = (keyed.groupBy(*NATURAL_KEY).agg(F.min("id").alias("stays_id"), F.count("*").alias("n"))
              .where("n > 1"))
    return keyed.join(groups, NATURAL_KEY).select("id", "stays_id")


def merge_duplicate_services(services: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Services with one row per natural key, and the history with the ids of removed rows replaced.

    A row that had duplicates gets the newest status in the history of any of them, or else their first
    stored one, and their first stored languages. All other rows stay as they are.
    """
    moved = duplicate_services(services)
    renamed = history.join(moved.withColumnRenamed("id", "service_id"), "service_id", "left").withColumn(
        "service_id", F.coalesce("stays_id", "service_id")).drop("stays_id").select(*history.columns)
    newest = (history.where(F.col("status").isNotNull() & F.col("date_created").isNotNull())
              .join(moved.withColumnRenamed("id", "service_id"), "service_id").groupBy("stays_id")
              .agg(F.max_by("status", F.struct("date_created", "id")).alias("newest")))
    first = lambda name: F.min_by(name, F.when(F.col(name).isNotNull(), F.col("id"))).alias(f"first_{name}")
    stored = (services.select("id", "languages", "status").join(moved, "id").groupBy("stays_id")
              .agg(first("languages"), first("status")))
    values = stored.join(newest, "stays_id", "left").withColumnRenamed("stays_id", "id")
    rows = (services.join(moved.where("id <> stays_id").select("id"), "id", "left_anti").join(values, "id", "left")
            .withColumn("languages", F.coalesce("first_languages", "languages"))
            .withColumn("status", F.coalesce("newest", "first_status", "status")))
    return rows.select(*services.columns), renamed

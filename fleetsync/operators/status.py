"""Deployment health per service and environment, folded into status documents and records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.functions.health import UNKNOWN, health_class, health_raw
from fleetsync.functions.json_text import (
    json_string_literal_lower, last_occurrences, object_entries, strict_json_valid,
)
from fleetsync.functions.keys import record_id
from fleetsync.operators.catalog import environment_fanout, environment_list
from fleetsync.operators.responses import latest_responses


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every response row with ``raw`` (the health text, if any) and its health class."""
    raw = health_raw("status_code", "body")
    return (responses.withColumn("raw", raw)
            .withColumn("health", health_class("raw"))
            .select("request_key", "fetched_at", "status_code", "raw", "health"))


def probe_health(catalog: DataFrame, environments: DataFrame,
                 health_responses: DataFrame) -> DataFrame:
    """Catalog × environments, each probe with its chosen response and health.

    Probes without a response, or whose response failed or lacks a health string, are
    ``unknown``. The chosen responses are one per request key, so the join is many-to-one;
    adaptive execution splits a probe partition that a widely shared key makes large.
    """
    chosen = (latest_responses(health_responses)
              .withColumn("raw", health_raw("status_code", "body"))
              .select("request_key", "status_code", "raw",
                      strict_json_valid("body").alias("valid_json"),
                      F.col("fetched_at").alias("response_fetched_at")))
    probes = environment_fanout(catalog, environments)
    return (probes.join(chosen, "request_key", "left")
            .withColumn("health", F.when(F.col("status_code").isNull(), F.lit(UNKNOWN))
                        .otherwise(health_class("raw"))))


def service_health_matrix(catalog, environments, health_responses) -> DataFrame:
    """Health of every catalog service in every named environment."""
    return probe_health(catalog, environments, health_responses).select(
        "service_id", "application", "service_name", "service_type", "env_pos", "environment",
        "request_key", "health")


def unknown_health_causes(catalog, environments, health_responses) -> DataFrame:
    """Counts of unknown probes per environment, by the first cause that applies."""
    probes = probe_health(catalog, environments, health_responses).where(
        F.col("health") == UNKNOWN)
    cause = (F.when(F.col("status_code").isNull(), F.lit("no_response"))
             .when(F.col("status_code") != 200, F.lit("failed"))
             .when(~F.col("valid_json"), F.lit("invalid_json"))
             .when(F.col("raw").isNull(), F.lit("no_health_value"))
             .otherwise(F.lit("other_value")))
    return (probes.groupBy("environment", cause.alias("cause"))
            .agg(F.count(F.lit(1)).alias("probes")))


def _environment_keys(environments: DataFrame) -> DataFrame:
    """Per distinct environment name: its first position and its JSON key text.

    Environments with exactly equal names appear once in a document, at the first position.
    Keys are lower-cased after JSON escaping, so ``Dev`` and ``dev`` stay two keys.
    """
    envs = environment_list(environments)
    return (envs.groupBy("environment").agg(F.min("env_pos").alias("doc_pos"),
                                            F.max("env_pos").alias("last_pos"))
            .withColumn("key_text", json_string_literal_lower(F.col("environment"))))


def check_environments(environments: DataFrame) -> None:
    """Fail with a clear error when there is no environment to probe."""
    if environment_list(environments).limit(1).count() == 0:
        raise ValueError("no environment with a name: a status run needs at least one environment")


def fold_documents(probes: DataFrame, environments: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: the status document, ``observed_at`` and the number of ``answers``.

    ``probes`` has one row per key and environment with ``env_pos``, ``environment``, ``health`` and
    ``response_fetched_at`` (NULL without a response). Each group holds one row per environment, a
    bounded number, so collecting it is safe; the order inside the document comes from sorting on the
    position.
    """
    check_environments(environments)
    names = _environment_keys(environments)
    top_pos = environment_list(environments).agg(F.max("env_pos").alias("top_pos"))
    parts = (probes.join(names, "environment")
             .join(F.broadcast(top_pos), F.lit(True))
             .select(*keys, "env_pos", "doc_pos", "last_pos", "response_fetched_at",
                     F.concat(F.col("key_text"), F.lit(':"'), F.col("health"), F.lit('"'))
                     .alias("fragment"),
                     F.when(F.col("env_pos") == F.col("top_pos"),
                            F.col("response_fetched_at")).alias("top_fetched_at")))
    folded = parts.groupBy(*keys).agg(
        F.max("top_fetched_at").alias("observed_at"),
        F.count("response_fetched_at").alias("answers"),
        F.array_sort(F.collect_list(
            F.when(F.col("env_pos") == F.col("last_pos"),
                   F.struct("doc_pos", "fragment")))).alias("_parts"))
    return folded.select(
        *keys,
        F.concat(F.lit("{"), F.array_join(F.transform("_parts", lambda p: p["fragment"]), ","),
                 F.lit("}")).alias("status"),
        "observed_at", "answers")


def status_documents(catalog: DataFrame, environments: DataFrame,
                     health_responses: DataFrame) -> DataFrame:
    """One status document per catalog service, with the time of its last environment's response.

    Environments with exactly equal names appear once, at the first position, with the
    health of the last.
    """
    return fold_documents(probe_health(catalog, environments, health_responses), environments,
                          ["service_id"]).drop("answers")


def status_records(catalog: DataFrame, environments: DataFrame, health_responses: DataFrame,
                   run_id: str, run_time: dt.datetime) -> DataFrame:
    """One status record per catalog service for the run ``run_id`` at ``run_time``.

    The catalog columns depend on the service id alone, so grouping on them too keeps the groups and
    spares a join back to the catalog.
    """
    docs = fold_documents(
        probe_health(catalog, environments, health_responses), environments,
        ["service_id", "application_id", "service_name", "service_type", "service_type_id"])
    return (docs
            .select(record_id(run_id, "service_id").alias("id"), "application_id", "service_id",
                    "service_name", "service_type", "service_type_id", "status",
                    F.coalesce("observed_at", F.lit(run_time).cast("timestamp"))
                    .alias("date_created")))


def daily_health(health_responses: DataFrame, hour: int) -> DataFrame:
    """Per request key ``changes``: its health as known at ``hour`` o'clock of each ``day`` with an answer.

    They are in the order of days, at most one a day, and hold until the next. A response that came after the
    hour counts from the next day.
    """
    run_day = F.to_date(F.col("fetched_at") + F.make_dt_interval(
        hours=F.lit(24 - hour), secs=F.lit(-0.000001)))
    chosen = latest_responses(health_responses.withColumn("day", run_day), ("request_key", "day")).select(
        "request_key", "day", health_class(health_raw("status_code", "body")).alias("health"))
    return chosen.groupBy("request_key").agg(F.sort_array(F.collect_list(F.struct("day", "health"))).alias("changes"))


def status_backfill(catalog: DataFrame, environments: DataFrame, health_responses: DataFrame,
                    history: DataFrame, hour: int = 23) -> DataFrame:
    """Records for the days on which a catalog service has none, from responses known at the time.

    Each day from the first to the last response has a run at ``hour``. A service without a status on
    a day gets the document that the run would have written, provided that one of its keys had been
    answered by then. What was known of a service over time is brought together once, in a row whose size
    is bounded by the days; its missed days are laid out only then, and each is written from that row.
    """
    check_environments(environments)
    span = health_responses.agg(F.sequence(F.to_date(F.min("fetched_at")), F.to_date(F.max("fetched_at")))
                                .alias("days"))
    recorded = (history.where(F.col("status").isNotNull() & F.col("date_created").isNotNull())
                .groupBy("service_id").agg(F.collect_set(F.to_date("date_created")).alias("recorded")))
    probes = (environment_fanout(catalog.select("service_id", "service_type", "service_name"), environments)
              .join(daily_health(health_responses, hour), "request_key", "left")
              .join(F.broadcast(_environment_keys(environments)), "environment"))
    # A given number of partitions is kept; merged by their present size, they would be too few for all the days.
    parts = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = probes.repartition(parts, "service_id").groupBy("service_id").agg(F.sort_array(F.collect_list(F.struct(
        "doc_pos", (F.col("env_pos") == F.col("last_pos")).alias("written"), "key_text", "changes"))).alias("known"))
    missed = F.array_except("days", F.coalesce("recorded", F.array().cast("array<date>")))
    each = (known.join(recorded, "service_id", "left").crossJoin(F.broadcast(span))
            .select("service_id", "known", F.explode(missed).alias("day")))
    in_force = lambda place: F.try_element_at(
        F.filter(place["changes"], lambda change: change["day"] <= F.col("day")), F.lit(-1))["health"]
    fragments = F.transform(F.filter("known", lambda place: place["written"]), lambda place: F.concat(
        place["key_text"], F.lit(':"'), F.coalesce(in_force(place), F.lit(UNKNOWN)), F.lit('"')))
    answered = F.exists("known", lambda place: F.coalesce(place["changes"][0]["day"] <= F.col("day"), F.lit(False)))
    moment = F.col("day").cast("timestamp") + F.make_dt_interval(hours=F.lit(hour))
    return each.where(answered).select(
        record_id("backfill", F.concat_ws("/", "service_id", "day")).alias("id"), "service_id",
        F.concat(F.lit("{"), F.array_join(fragments, ","), F.lit("}")).alias("status"), moment.alias("date_created"))


def run_health_summary(records: DataFrame) -> DataFrame:
    """Per environment key and health class, the services one run's records put there.

    A check before a run is applied: a run in which most services turn ``unknown`` points at
    the remote API, not at the fleet. Documents are the run's own, so every key is valid JSON;
    a key repeated through case folding counts once, with its last value.
    """
    entries = last_occurrences(object_entries("status"))
    return (records.select("service_id", F.explode(entries).alias("e"))
            .groupBy(F.col("e.key").alias("environment"), F.col("e.value").alias("health"))
            .agg(F.count(F.lit(1)).alias("services")))

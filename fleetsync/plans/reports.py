"""Fleet reports over stored breakdowns, response logs and current status documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsync.functions.json_text import (
    last_occurrences, object_entries, strict_json_object,
)
from fleetsync.operators.catalog import environment_fanout, language_requests
from fleetsync.operators.distribute import previous_in_sequence
from fleetsync.operators.history import newest_status
from fleetsync.operators.languages import compact_languages
from fleetsync.operators.responses import distinct_rows, latest_responses


def current_status(history: DataFrame, services: DataFrame) -> DataFrame:
    """Each existing service's newest status from the history (batch form of the stream)."""
    ids = services.select(F.col("id").alias("service_id"))
    return newest_status(history).join(ids, "service_id")


def _current_entries(current: DataFrame) -> DataFrame:
    entries = F.when(strict_json_object("status"), last_occurrences(object_entries("status")))
    return (current.select("service_id", F.explode(entries).alias("e"))
            .select("service_id", F.col("e.key").alias("environment"),
                    F.col("e.value").alias("health")))


def environment_health_counts(current: DataFrame) -> DataFrame:
    """Services per environment key and health value in their current documents."""
    return (_current_entries(current).groupBy("environment", "health")
            .agg(F.count(F.lit(1)).alias("services")))


def health_by_application(current: DataFrame, services: DataFrame,
                          applications: DataFrame) -> DataFrame:
    """Per application and environment key: services with a value and the healthy share."""
    owners = services.where(F.col("application").isNotNull()).select(
        F.col("id").alias("service_id"), F.col("application").alias("application_id"))
    names = applications.select(F.col("id").alias("application_id"), "application")
    rows = _current_entries(current).join(owners, "service_id")
    agg = (rows.groupBy("application_id", "environment")
           .agg(F.count(F.lit(1)).alias("services"),
                F.avg((F.col("health") == "healthy").cast("double")).alias("healthy_share")))
    return (agg.join(names, "application_id", "left")
            .select("application_id", "application", "environment", "services",
                    "healthy_share"))


def language_coverage(catalog: DataFrame, synced: DataFrame) -> DataFrame:
    """Per application, catalog services whose breakdown after the sync has at least one key."""
    texts = synced.select(F.col("id").alias("service_id"), "languages")
    rows = catalog.join(texts, "service_id", "left")
    has_key = F.coalesce(strict_json_object("languages")
                         & (F.size(F.json_object_keys("languages")) > 0), F.lit(False))
    return (rows.groupBy("application_id")
            .agg(F.first("application").alias("application"),
                 F.count(F.lit(1)).alias("services"),
                 F.count(F.when(has_key, True)).alias("covered"))
            .withColumn("coverage", F.col("covered") / F.col("services")))


def language_share_by_application(exploded: DataFrame) -> DataFrame:
    rows = exploded.where(F.col("application").isNotNull() & F.col("share").isNotNull())
    return (rows.groupBy("application", "language")
            .agg(F.count(F.lit(1)).alias("services"), F.avg("share").alias("mean_share")))


def top_languages(exploded: DataFrame, top: int = 10) -> DataFrame:
    counts = (exploded.where(F.col("share") > 0).groupBy("language")
              .agg(F.count(F.lit(1)).alias("services")))
    order = [F.col("services").desc(), F.col("language")]
    return (counts.orderBy(*order).limit(top)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))


def language_mix_by_type(exploded: DataFrame) -> DataFrame:
    rows = exploded.where(F.col("service_type").isNotNull() & F.col("share").isNotNull())
    sums = rows.groupBy("service_type", "language").agg(F.sum("share").alias("_s"))
    total = Window.partitionBy("service_type")
    return sums.select("service_type", "language",
                       F.try_divide("_s", F.sum("_s").over(total)).alias("weight"))


def polyglot_services(exploded: DataFrame, minimum: int = 5) -> DataFrame:
    main = F.min(F.struct(F.col("share").isNull().alias("n"), (-F.col("share")).alias("s"),
                          F.col("language").alias("language"), F.col("share").alias("share")))
    return (exploded.groupBy("service_id")
            .agg(F.count(F.lit(1)).alias("languages"), main.alias("_m"))
            .where(F.col("languages") >= minimum)
            .select("service_id", "languages", F.col("_m.language").alias("main_language"),
                    F.col("_m.share").alias("main_share")))


def language_share_quantiles(exploded: DataFrame) -> DataFrame:
    """Exact median and 90th percentile: the value at position ceil(q·n) of the sorted shares.

    Equal shares are counted first, so a language that most services use is one row per distinct
    share; running sums of the counts give the positions.
    """
    counts = (exploded.where(F.col("share").isNotNull())
              .groupBy("language", "share").agg(F.count("*").alias("_n")))
    language = Window.partitionBy("language")
    placed = (counts.withColumn("_to", F.sum("_n").over(language.orderBy("share")))
              .withColumn("n", F.sum("_n").over(language)))
    at = lambda q: F.min(F.when(F.col("_to") >= F.ceil(F.col("n") * q), F.col("share")))
    return (placed.groupBy("language")
            .agg(F.first("n").cast("long").alias("n"), at(0.5).alias("median"),
                 at(0.9).alias("p90")))


def language_drift(language_responses: DataFrame) -> DataFrame:
    """Changes of a project's breakdown between successive qualifying responses."""
    rows = compact_languages(language_responses).dropDuplicates(
        ["request_key", "fetched_at", "languages"])
    seq = previous_in_sequence(rows, "request_key", ["fetched_at", "languages"], ["languages"])
    return (seq.where(F.col("prev_languages").isNotNull()
                      & (F.col("prev_languages") != F.col("languages")))
            .select("request_key", "fetched_at", F.col("prev_languages").alias("previous"),
                    "languages"))


def response_failure_rates(language_responses: DataFrame,
                           health_responses: DataFrame) -> DataFrame:
    both = (distinct_rows(language_responses).withColumn("api", F.lit("language"))
            .unionByName(distinct_rows(health_responses).withColumn("api", F.lit("health"))))
    counts = (both.groupBy("api", F.to_date("fetched_at").alias("day"), "status_code")
              .agg(F.count(F.lit(1)).alias("responses")))
    day = Window.partitionBy("api", "day")
    return counts.withColumn("day_share", F.col("responses") / F.sum("responses").over(day))


def orphan_responses(catalog: DataFrame, environments: DataFrame,
                     language_responses: DataFrame, health_responses: DataFrame) -> DataFrame:
    """Response keys no catalog row produces, per API, for clean-up."""
    lang_keys = language_requests(catalog).select("request_key")
    health_keys = environment_fanout(catalog, environments).select("request_key").distinct()

    def orphans(responses, keys, api):
        return (distinct_rows(responses).join(keys, "request_key", "left_anti")
                .groupBy("request_key")
                .agg(F.count(F.lit(1)).alias("responses"),
                     F.max("fetched_at").alias("last_fetched_at"))
                .select(F.lit(api).alias("api"), "request_key", "responses", "last_fetched_at"))

    return (orphans(language_responses, lang_keys, "language")
            .unionByName(orphans(health_responses, health_keys, "health")))



def response_freshness(catalog: DataFrame, environments: DataFrame,
                       language_responses: DataFrame, health_responses: DataFrame,
                       as_of) -> DataFrame:
    """Per API and catalog request key, the response that counts and its age in hours at ``as_of``.

    Keys without any response keep NULL code, time and age, so a project or deployment that
    was never fetched stands out next to those fetched long ago.
    """
    lang_keys = language_requests(catalog).select("request_key")
    health_keys = environment_fanout(catalog, environments).select("request_key").distinct()
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("fetched_at")) / 3.6e9

    def fresh(keys, responses, api):
        chosen = latest_responses(responses).select("request_key", "status_code", "fetched_at")
        return keys.join(chosen, "request_key", "left").select(
            F.lit(api).alias("api"), "request_key", "status_code", "fetched_at",
            age.alias("age_hours"))

    return (fresh(lang_keys, language_responses, "language")
            .unionByName(fresh(health_keys, health_responses, "health")))

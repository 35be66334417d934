"""Language breakdowns: normalising responses, records per service, and typed views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.functions.json_text import (
    compact_json_lower, last_occurrences, strict_json_object, strict_json_valid,
)
from fleetsync.operators.catalog import CATALOG_COLUMNS, with_language_key
from fleetsync.operators.distribute import with_columns_once
from fleetsync.operators.responses import latest_responses

EMPTY_OBJECT = "{}"


def normalised(responses: DataFrame) -> DataFrame:
    """Successful responses with ``languages``: the stored text, NULL when the body is invalid.

    The Python step runs only on rows with code 200 and a strictly valid body.
    """
    ok = responses.where(F.col("status_code") == 200)
    text = F.when(strict_json_valid("body"), compact_json_lower(F.col("body")))
    return with_columns_once(ok, {"languages": text})


def qualifies(languages_col="languages"):
    c = F.col(languages_col)
    return c.isNotNull() & (c != EMPTY_OBJECT)


def compact_languages(language_responses: DataFrame) -> DataFrame:
    """Every qualifying response row as stored text; empty objects and invalid bodies drop out."""
    return (normalised(language_responses).where(qualifies())
            .select("request_key", "fetched_at", "languages"))


def chosen_language_responses(catalog: DataFrame, language_responses: DataFrame) -> DataFrame:
    """Catalog rows with their request key and the chosen response (NULLs where none)."""
    keyed = with_language_key(catalog)
    latest = latest_responses(language_responses)
    return keyed.join(latest, "request_key", "left")


def language_records(catalog: DataFrame, language_responses: DataFrame) -> DataFrame:
    """The new breakdown of each catalog service whose chosen response qualifies.

    Only the chosen response of each key is normalised, so the Python step runs once per
    distinct project, however often it was fetched.
    """
    latest = latest_responses(language_responses)
    good = (normalised(latest).where(qualifies())
            .select("request_key", "languages"))
    keyed = with_language_key(catalog)
    return keyed.join(good, "request_key").select("service_id", *[
        c for c in CATALOG_COLUMNS if c != "service_id"], "languages")


def stale_values_report(catalog: DataFrame, services: DataFrame,
                        language_responses: DataFrame) -> DataFrame:
    """Catalog services a language sync cannot refresh, with the reason and the stored text."""
    chosen = chosen_language_responses(catalog, language_responses)
    body_ok = strict_json_valid("body")
    empty = body_ok & strict_json_object("body") & (
        F.size(F.from_json(F.col("body"), "map<string,string>")) == 0)
    reason = (F.when(F.col("status_code").isNull(), F.lit("no_response"))
              .when(F.col("status_code") != 200, F.lit("failed"))
              .when(~body_ok, F.lit("invalid"))
              .when(empty, F.lit("empty")))
    stored = services.select(F.col("id").alias("service_id"), F.col("languages").alias("stored"))
    return (with_columns_once(chosen.select("service_id", "request_key", "status_code", "body"),
                              {"reason": reason})
            .where(F.col("reason").isNotNull())
            .select("service_id", "request_key", "reason")
            .join(stored, "service_id", "left"))


# Variant types of JSON numbers: integers, decimals and doubles.
NUMBER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def languages_exploded(services: DataFrame) -> DataFrame:
    """One row per service and language of a stored breakdown; a repeated key keeps its last value.

    Values are read as variants, so ``share`` is set only where the value is a JSON number
    (a string holding digits is not a share). The de-duplication happens inside each row's
    array, so no shuffle is needed.
    """
    typed = F.from_json(F.col("languages"), "map<string,variant>")
    entries = F.when(strict_json_object("languages"), last_occurrences(F.map_entries(typed)))
    kind = F.schema_of_variant(F.col("e.value"))
    number = kind.isin(NUMBER_TYPES) | kind.startswith("DECIMAL")
    return (services.select("id", "application", "service_type",
                            F.explode(entries).alias("e"))
            .select(F.col("id").alias("service_id"), "application", "service_type",
                    F.col("e.key").alias("language"),
                    F.when(number, F.try_variant_get(F.col("e.value"), "$", "double"))
                    .alias("share")))

"""Recorded response logs: choosing the response that counts, routing and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.functions.json_text import strict_json_valid

RESPONSE_COLUMNS = ["request_key", "status_code", "body", "fetched_at"]


def latest_responses(responses: DataFrame, keys: tuple[str, ...] = ("request_key",)) -> DataFrame:
    """Per request key, or other ``keys``, the response with the latest ``fetched_at``.

    Ties go to the lower status code, then the lower body (a NULL body last). The choice is
    a ``min`` over a struct, so it aggregates partially before the shuffle: a key fetched a
    million times sends one row per task, not a million.
    """
    pick = F.struct(
        (-F.unix_micros("fetched_at")).alias("neg_micros"),
        F.col("status_code").alias("status_code"),
        F.col("body").isNull().alias("body_null"),
        F.col("body").alias("body"),
        F.col("fetched_at").alias("fetched_at"),
    )
    return (responses.groupBy(*keys).agg(F.min(pick).alias("_p"))
            .select(*keys, "_p.status_code", "_p.body", "_p.fetched_at"))


def response_routing(chosen: DataFrame) -> DataFrame:
    """Outcome of each chosen response: ``ok`` for exactly 200, ``failed`` otherwise."""
    return chosen.select(
        "request_key", "status_code",
        F.when(F.col("status_code") == 200, F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"))


def failure_report(chosen: DataFrame) -> DataFrame:
    """Chosen responses that failed, with key and code, for the operators of the remote API."""
    return chosen.where(~F.col("status_code").eqNullSafe(200)).select(
        "request_key", "status_code", "fetched_at")


def response_validation(responses: DataFrame) -> DataFrame:
    """Successful responses whose body is not exactly one valid JSON value (to quarantine)."""
    return (responses.where((F.col("status_code") == 200) & ~strict_json_valid("body"))
            .select("request_key", "fetched_at", "body"))


def distinct_rows(responses: DataFrame) -> DataFrame:
    """The log with exact repeated rows counted once."""
    return responses.dropDuplicates(RESPONSE_COLUMNS)

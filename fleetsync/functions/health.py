"""Deployment health: read ``status.health.status`` and reduce it to three classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetsync.functions.json_text import strict_json_valid

HEALTH_PATH = "$.status.health.status"

# Raw values that count as degraded; only the exact text "Healthy" counts as healthy.
DEGRADED_VALUES = ["Suspended", "Progressing", "Missing", "Degraded"]

HEALTHY, DEGRADED, UNKNOWN = "healthy", "degraded", "unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def health_raw(status_code, body) -> Column:
    """The string at ``status.health.status`` of a 200 response with a valid body, else NULL.

    A number, an object or a JSON null at that place is not a string and gives NULL, as
    does a path through something that is not an object.
    """
    code, text = _col(status_code), _col(body)
    value = F.try_variant_get(F.try_parse_json(text), HEALTH_PATH, "variant")
    is_string = F.schema_of_variant(value) == F.lit("STRING")
    return F.when(
        (code == 200) & strict_json_valid(text) & F.coalesce(is_string, F.lit(False)),
        F.try_variant_get(value, "$", "string"),
    )


def health_class(raw) -> Column:
    """healthy / degraded / unknown from a raw value; case matters, NULL is unknown."""
    r = _col(raw)
    return (F.when(r == "Healthy", F.lit(HEALTHY))
            .when(r.isin(DEGRADED_VALUES), F.lit(DEGRADED))
            .otherwise(F.lit(UNKNOWN)))

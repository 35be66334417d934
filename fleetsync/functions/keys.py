"""Request keys, URL templates, record ids and time stamps as column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CLUSTER = "drc"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def language_request_key(application, service_type, service_name) -> Column:
    """``application/service_type/service_name``, names as stored and unescaped."""
    return F.concat(_col(application), F.lit("/"), _col(service_type), F.lit("/"),
                    _col(service_name))


def health_prefix(service_type, service_name) -> Column:
    """The part of a deployment key shared by all environments of one type and name."""
    return F.concat(_col(service_type), F.lit("-"), _col(service_name))


def health_request_key(service_type, service_name, environment, cluster) -> Column:
    """``service_type-service_name-environment-cluster``; no application part."""
    return F.concat(health_prefix(service_type, service_name), F.lit("-"), _col(environment),
                    F.lit("-"), _col(cluster))


def fill_template(template: str, **columns) -> Column:
    """Fill ``{name}`` placeholders of a URL template with column values, unescaped.

    ``concat`` keeps literal ``%2F`` and similar sequences intact and yields NULL when a
    value is NULL, so no request is built from a missing name.
    """
    parts = []
    for literal, field, _spec, _conv in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field is not None:
            if field not in columns:
                raise KeyError(f"template placeholder {{{field}}} has no column")
            parts.append(_col(columns[field]))
    return F.concat(*parts) if parts else F.lit("")


def record_id(run_id: str, service_id) -> Column:
    """A UUID-shaped id derived from the run and the service.

    Replaying a run gives the same ids, so appends can be made idempotent; another run
    gives a new set. The version nibble is 4 and the variant bits are RFC 4122's.
    """
    h = F.md5(F.concat_ws("/", F.lit(run_id), _col(service_id).cast("string")))
    variant = F.substring(F.lit("89ab"),
                          (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def iso_timestamp(ts) -> Column:
    """ISO-8601 text without zone and with six fraction digits, in the session zone (UTC)."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def run_stamp(ts) -> Column:
    """The 14-digit ``yyyyMMddHHmmss`` label of a run."""
    return F.date_format(_col(ts), "yyyyMMddHHmmss")

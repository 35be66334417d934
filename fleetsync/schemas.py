"""Declared schemas of the stored tables and of the frames the jobs exchange."""

from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


APPLICATIONS = _schema(("id", LongType()), ("application", StringType()))
SERVICE_TYPES = _schema(("id", LongType()), ("service_type", StringType()))
ENVIRONMENTS = _schema(("env_pos", IntegerType()), ("environment", StringType()))
SERVICES = _schema(
    ("id", LongType()), ("application", LongType()), ("service_type", LongType()),
    ("service_name", StringType()), ("languages", StringType()), ("status", StringType()),
)
RESPONSES = _schema(
    ("request_key", StringType()), ("status_code", IntegerType()), ("body", StringType()),
    ("fetched_at", TimestampType()),
)
STATUS_HISTORY = _schema(
    ("id", StringType()), ("service_id", LongType()), ("status", StringType()),
    ("date_created", TimestampType()),
)
APPLICATION_RENAMES = _schema(
    ("id", LongType()), ("application_id", LongType()), ("old_name", StringType()),
    ("changed_at", TimestampType()),
)
SERVICE_RENAMES = _schema(
    ("id", LongType()), ("service_id", LongType()), ("old_name", StringType()),
    ("changed_at", TimestampType()),
)

TABLE_SCHEMAS = {
    "applications": APPLICATIONS,
    "service_types": SERVICE_TYPES,
    "environments": ENVIRONMENTS,
    "services": SERVICES,
    "language_responses": RESPONSES,
    "health_responses": RESPONSES,
    "status_history": STATUS_HISTORY,
    "application_renames": APPLICATION_RENAMES,
    "service_renames": SERVICE_RENAMES,
}

CATALOG = _schema(
    ("application", StringType()), ("application_id", LongType()), ("service_id", LongType()),
    ("service_name", StringType()), ("service_type", StringType()), ("service_type_id", LongType()),
)

STATUS_RECORDS = _schema(
    ("id", StringType()), ("application_id", LongType()), ("service_id", LongType()),
    ("service_name", StringType()), ("service_type", StringType()),
    ("service_type_id", LongType()), ("status", StringType()), ("date_created", TimestampType()),
)

LANGUAGE_RECORDS = _schema(
    ("service_id", LongType()), ("application", StringType()), ("application_id", LongType()),
    ("service_name", StringType()), ("service_type", StringType()),
    ("service_type_id", LongType()), ("languages", StringType()),
)

FAILURE_REPORT = _schema(
    ("request_key", StringType()), ("status_code", IntegerType()),
    ("fetched_at", TimestampType()),
)

QUARANTINE = _schema(
    ("request_key", StringType()), ("fetched_at", TimestampType()), ("body", StringType()),
)


"""The language sync: refresh each service's stored language breakdown.

Steps: catalog → request key per service → chosen response per key → routing (failures are
reported) → validation (invalid 200 bodies are quarantined, not fatal) → compact lower-case
text for qualifying answers → keyed update of ``services.languages`` by natural key,
written as a new version. Failed, empty or missing answers keep the stored value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.functions.json_text import strict_json_valid
from fleetsync.operators.catalog import service_catalog, with_language_key
from fleetsync.operators.languages import language_records
from fleetsync.operators.merge import keyed_update
from fleetsync.operators.responses import failure_report, latest_responses
from fleetsync.sources.snapshots import write_snapshot, write_version
from fleetsync.sources.tables import Tables

NATURAL_KEY = ["application", "service_name", "service_type"]
RECORD_KEY = ["application_id", "service_name", "service_type_id"]


@dataclass
class LanguageRun:
    records: DataFrame
    failures: DataFrame
    quarantine: DataFrame


@dataclass
class LanguageSyncResult:
    services_path: str
    run: LanguageRun


def apply_languages(services: DataFrame, records: DataFrame) -> DataFrame:
    """Services with ``languages`` replaced where a record's natural key matches."""
    per_key = records.groupBy(*RECORD_KEY).agg(F.max("languages").alias("languages"))
    return keyed_update(services, per_key, NATURAL_KEY, RECORD_KEY, "languages")


def synced_services(tables: Tables) -> DataFrame:
    """The services table after a language sync, as a frame (no sink)."""
    catalog = service_catalog(tables.services, tables.applications, tables.service_types)
    return apply_languages(tables.services, language_records(catalog, tables.language_responses))


def language_run(tables: Tables, out_root: str, catalog: DataFrame | None = None,
                 responses: DataFrame | None = None) -> LanguageRun:
    """New breakdowns of one run, with its reports written under ``out_root``.

    ``catalog`` and ``responses`` replace the stored catalog and language responses. The responses
    that count are chosen and written once; records and both reports start from them.
    """
    if catalog is None:
        catalog = service_catalog(tables.services, tables.applications, tables.service_types)
    keys = with_language_key(catalog).select("request_key").distinct()
    log = tables.language_responses if responses is None else responses
    chosen = write_snapshot(latest_responses(log).join(keys, "request_key", "left_semi"),
                            f"{out_root}/responses")
    failures = write_snapshot(failure_report(chosen), f"{out_root}/failures")
    invalid = chosen.where((F.col("status_code") == 200) & ~strict_json_valid("body"))
    quarantine = write_snapshot(invalid.select("request_key", "fetched_at", "body"),
                                f"{out_root}/quarantine")
    return LanguageRun(language_records(catalog, chosen), failures, quarantine)


def run_language_sync(tables: Tables, out_root: str, catalog: DataFrame | None = None,
                      responses: DataFrame | None = None) -> LanguageSyncResult:
    """Run one language sync into ``out_root`` and return what it wrote."""
    run = language_run(tables, out_root, catalog, responses)
    services_path = write_version(apply_languages(tables.services, run.records),
                                  f"{out_root}/services")
    return LanguageSyncResult(services_path, run)

"""The status sync: probe every catalog service in every environment and record the result.

Steps: catalog → environments fan-out → chosen health response per request key → health
class → status document per service → records stamped with the run → one uncompressed
snapshot, which both sinks read: first the services table gets a new version with the
status replaced by natural key, then the records are appended to the history, exactly
once per run id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.functions.keys import iso_timestamp
from fleetsync.operators.catalog import environment_fanout, service_catalog
from fleetsync.operators.merge import keyed_update, last_write_wins
from fleetsync.operators.responses import failure_report, latest_responses
from fleetsync.operators.status import status_records
from fleetsync.sources.snapshots import (
    HistoryTable, run_label, write_snapshot, write_version,
)
from fleetsync.sources.tables import Tables

NATURAL_KEY = ["application", "service_name", "service_type"]
RECORD_KEY = ["application_id", "service_name", "service_type_id"]


def run_label_of(run_time: dt.datetime) -> str:
    return run_time.strftime("%Y%m%d%H%M%S")


@dataclass
class StatusSyncResult:
    records: DataFrame
    services_path: str
    history: HistoryTable
    failures: DataFrame


def stage_records(records: DataFrame, out_root: str, run_id: str,
                  run_time: dt.datetime) -> DataFrame:
    """Write one run's records once, labelled by the run time, and read them back."""
    label = run_label_of(run_time)
    staged = (records.withColumn("date_created_text", iso_timestamp("date_created"))
              .withColumn("run_label", F.lit(label)))
    return write_snapshot(staged, f"{out_root}/records/{label}-{run_label(run_id)}")


def apply_status(services: DataFrame, records: DataFrame) -> DataFrame:
    """Services with the status of every matching natural key replaced whole."""
    winners = last_write_wins(records, RECORD_KEY, "status", ["date_created", "id"])
    return keyed_update(services, winners, NATURAL_KEY, RECORD_KEY, "status")


@dataclass
class StatusRun:
    records: DataFrame
    failures: DataFrame


def status_run(tables: Tables, out_root: str, run_id: str, run_time: dt.datetime,
               catalog: DataFrame | None = None, responses: DataFrame | None = None) -> StatusRun:
    """The records of one run and its failure report, written under ``out_root``; no sink yet.

    ``catalog`` and ``responses`` replace the stored catalog and health responses, for instance by
    those read from a database and fetched live. The responses that count are chosen and written
    once; documents and the failure report both start from them.
    """
    if catalog is None:
        catalog = service_catalog(tables.services, tables.applications, tables.service_types)
    run = f"{run_label_of(run_time)}-{run_label(run_id)}"
    probed = environment_fanout(catalog, tables.environments).select("request_key").distinct()
    log = tables.health_responses if responses is None else responses
    used = write_snapshot(latest_responses(log).join(probed, "request_key", "left_semi"),
                          f"{out_root}/responses/{run}")
    records = status_records(catalog, tables.environments, used, run_id, run_time)
    return StatusRun(stage_records(records, out_root, run_id, run_time),
                     write_snapshot(failure_report(used), f"{out_root}/failures/{run}"))


def run_status_sync(tables: Tables, out_root: str, run_id: str, run_time: dt.datetime,
                    history: HistoryTable | None = None, catalog: DataFrame | None = None,
                    responses: DataFrame | None = None) -> StatusSyncResult:
    """Run one status sync into ``out_root`` and return what it wrote; see :func:`status_run`."""
    run = status_run(tables, out_root, run_id, run_time, catalog, responses)
    services_path = write_version(apply_status(tables.services, run.records), f"{out_root}/services")
    if history is None:
        history = HistoryTable(tables.spark, f"{out_root}/history", tables.status_history)
    history.append(run.records, run_id)
    return StatusSyncResult(run.records, services_path, history, run.failures)

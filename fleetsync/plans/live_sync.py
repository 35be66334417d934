"""One run from the catalog to the history: ask both APIs, then change all tables in one commit.

Steps: catalog → one request per distinct project and deployment → a log of the answers → new
languages and statuses → a new version of services, then one history record per catalog service,
made visible together by a manifest. Failed requests are reported, invalid bodies quarantined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.operators.catalog import service_catalog
from fleetsync.operators.responses import latest_responses, response_validation
from fleetsync.plans.language_sync import apply_languages, language_run
from fleetsync.plans.live_fetch import (
    HEALTH_PATH, LANGUAGE_PATH, health_fetch_requests, language_fetch_requests,
)
from fleetsync.plans.status_sync import apply_status, status_run
from fleetsync.sources.http import TransportFactory, fetch_responses
from fleetsync.sources.snapshots import run_label, write_snapshot
from fleetsync.sources.table_set import TableSet
from fleetsync.sources.tables import Tables

# Takes requests (``request_key``, ``url``) and a folder; returns the answers it wrote there:
# ``request_key``, ``status_code``, ``body``, ``fetched_at``.
Api = Callable[[DataFrame, str], DataFrame]


def http_api(transport_factory: TransportFactory, concurrency: int = 3, on_error: str = "fail") -> Api:
    """An API asked over HTTP, with at most ``concurrency`` calls in flight."""
    def ask(requests: DataFrame, folder: str) -> DataFrame:
        return fetch_responses(requests, F.col("url"), folder, transport_factory, concurrency, on_error)
    return ask


def recorded_api(log: DataFrame, asked_at: dt.datetime) -> Api:
    """An API that gives its newest recorded answers again, and 404 for keys without one."""
    def ask(requests: DataFrame, folder: str) -> DataFrame:
        known = latest_responses(log).drop("fetched_at").withColumn("known", F.lit(True))
        answers = requests.select("request_key").join(known, "request_key", "left")
        return write_snapshot(answers.select(
            "request_key", F.when(F.col("known"), F.col("status_code")).otherwise(404).alias("status_code"),
            F.when(F.col("known"), F.col("body")).otherwise("").alias("body"),
            F.lit(asked_at).cast("timestamp").alias("fetched_at")), folder)
    return ask


def table_set(tables: Tables, root: str) -> TableSet:
    """The tables that a run changes together, starting from the stored ones."""
    return TableSet(tables.spark, root, {"services": tables.services, "status_history": tables.status_history})


def run_live_sync(tables: Tables, target: TableSet, run_id: str, run_time: dt.datetime,
                  language_api: Api, health_api: Api, base_urls: tuple[str, str] = ("", "")) -> None:
    """Refresh services and history under ``target`` from both APIs, all or nothing.

    A run that stopped before its commit left the tables as they were; started again under its
    ``run_id``, it uses the answers it already has. A run that was committed changes nothing again.
    """
    if target.has_run(run_id):
        return
    seen = target.manifest()
    services = target.read("services", seen)
    catalog = service_catalog(services, tables.applications, tables.service_types)
    out = f"{target.root}/runs/{run_label(run_id)}"
    projects = language_fetch_requests(catalog, base_urls[0].rstrip("/") + LANGUAGE_PATH)
    deployments = health_fetch_requests(catalog, tables.environments, base_urls[1].rstrip("/") + HEALTH_PATH)
    breakdowns = language_api(projects, f"{out}/language_answers")
    health = health_api(deployments, f"{out}/health_answers")

    languages = language_run(tables, f"{out}/languages", catalog, breakdowns)
    statuses = status_run(tables, f"{out}/statuses", run_id, run_time, catalog, health)
    write_snapshot(response_validation(health), f"{out}/statuses/quarantine")
    refreshed = apply_status(apply_languages(services, languages.records), statuses.records)
    history = statuses.records.select("id", "service_id", "status", "date_created")
    target.commit(run_id, seen, {"services": refreshed}, {"status_history": history})

"""Streaming jobs equal their batch forms, across micro-batches and a stop and restart.

The stored table is cut into six files; the stream reads three, stops, and is restarted on
the same checkpoint after the other three arrive. Jobs that promise independence from batch
boundaries get the rows in a shuffled order (repeats, late rows and one service's records
fall into different micro-batches). Jobs with a 72-hour lateness bound get the rows in
stored (arrival) order, in which no row is more than two days late.
"""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetsync.operators import history as HI
from fleetsync.operators.catalog import service_catalog
from fleetsync.operators.languages import language_records
from fleetsync.plans.reports import current_status
from fleetsync.sources.tables import load, table_path
from fleetsync.streaming import streams as SS

PARTS = 6


def _split(root, table, shuffled):
    data = pq.read_table(table_path(root, table))
    order = data.num_rows
    idx = list(range(order))
    if shuffled:
        idx.sort(key=lambda i: (i * 7919) % 104729)
    folder = tempfile.mkdtemp(prefix=f"stream-{table}-")
    step = -(-order // PARTS)
    files = []
    for p in range(PARTS):
        part = data.take(idx[p * step:(p + 1) * step])
        files.append((os.path.join(folder, f"part-{p}.parquet"), part))
    return folder, files


def _run_twice(root, table, run, shuffled=True):
    folder, files = _split(root, table, shuffled)
    for path, part in files[:PARTS // 2]:
        pq.write_table(part, path)
    work = tempfile.mkdtemp(prefix="stream-work-")
    source = SS.StreamSource(folder, max_files_per_trigger=1)
    run(source, work)
    for path, part in files[PARTS // 2:]:
        pq.write_table(part, path)
    return run(source, work)


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@pytest.fixture(scope="module")
def tables(spark):
    return load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_incremental_status_equals_batch(spark, tables):
    got = _run_twice(tables.root, "status_history",
                     lambda s, w: SS.incremental_status(spark, s, tables.services, w))
    _same(got.select("service_id", "status", "date_created"),
          current_status(tables.status_history, tables.services))


def test_streaming_dedup_equals_batch(spark, tables):
    got = _run_twice(tables.root, "status_history",
                     lambda s, w: SS.streaming_history_dedup(spark, s, w))
    _same(got, HI.history_dedup(tables.status_history))


def test_streaming_hourly_health_equals_batch(spark, tables):
    got = _run_twice(tables.root, "status_history",
                     lambda s, w: SS.streaming_hourly_health(spark, s, w), shuffled=False)
    _same(got.select("window_start", "environment", "health", "records"),
          HI.hourly_health_counts(tables.status_history))


def test_streaming_alerts_equal_batch(spark, tables):
    got = _run_twice(tables.root, "status_history",
                     lambda s, w: SS.streaming_status_alerts(spark, s, w))
    _same(got, HI.healthy_to_degraded_alerts(tables.status_history))


def test_streaming_failure_counts_equal_batch(spark, tables):
    got = _run_twice(tables.root, "health_responses",
                     lambda s, w: SS.streaming_failure_counts(spark, s, w), shuffled=False)
    rows = tables.health_responses.dropDuplicates().where(F.col("status_code") != 200)
    want = (rows.groupBy(F.window("fetched_at", "15 minutes").start.alias("window_start"),
                         "status_code")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.countDistinct("request_key").alias("keys")))
    _same(got.select("window_start", "status_code", "responses", "keys"), want)


def test_incremental_language_sync_equals_batch(spark, tables):
    catalog = service_catalog(tables.services, tables.applications, tables.service_types)
    got = _run_twice(tables.root, "language_responses",
                     lambda s, w: SS.incremental_language_sync(spark, s, catalog, w))
    want = language_records(catalog, tables.language_responses).select("service_id", "languages")
    _same(got.select("service_id", "languages"), want)


def test_alert_log_emits_each_batch_alert_once(spark, tables):
    """The log holds every alert of the final sequence that no late row undid, once each."""
    work = {}

    def run(source, w):
        work["dir"] = w
        return SS.streaming_status_alerts(spark, source, w)

    final = _run_twice(tables.root, "status_history", run, shuffled=False)
    log = spark.read.parquet(f"{work['dir']}/alerts")
    assert log.count() == log.select("id").distinct().count()
    assert log.join(final, "id", "left_anti").count() <= 0.01 * max(1, final.count())
    assert final.join(log, "id", "left_anti").count() == 0

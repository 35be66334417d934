"""Runs that change several tables at once, names over time, and sweeps, against brute force."""

import datetime as dt
import json
import os
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetsync.operators import catalog as CA
from fleetsync.operators.distribute import running_total
from fleetsync.operators.history import history_retention, last_known_health
from fleetsync.operators.outages import shared_outages
from fleetsync.plans import jobs
from fleetsync.plans.live_sync import http_api, recorded_api, run_live_sync, table_set
from fleetsync.session import fresh_dir
from fleetsync.sources.table_set import ConcurrentRun, TableSet
from fleetsync.sources.tables import load
from tests.test_language_jobs import Brute, _parse, _rows, _same_rows

UTC = dt.timezone.utc
RUN_TIME = dt.datetime(2027, 1, 1, tzinfo=UTC)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def small(spark):
    return load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def recorded(tables):
    return recorded_api(tables.language_responses, RUN_TIME), recorded_api(tables.health_responses, RUN_TIME)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_sync_equals_both_syncs(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    languages = jobs.language_sync(spark, root).drop("status")
    statuses = jobs.status_sync_services(spark, root).select("id", "status")
    got = jobs.live_sync(spark, root)
    assert rows_of(got) == rows_of(languages.join(statuses, "id"))


def test_a_live_run_is_seen_whole_or_not_at_all(spark, small):
    target = table_set(small, fresh_dir(spark, "live_test"))
    before = {name: rows_of(target.read(name)) for name in ("services", "status_history")}
    languages, health = recorded(small)

    def broken(requests, folder):
        raise OSError("made-up outage of the deployment API")

    with pytest.raises(OSError):
        run_live_sync(small, target, "run", RUN_TIME, languages, broken)
    assert all(rows_of(target.read(name)) == rows for name, rows in before.items())

    run_live_sync(small, target, "run", RUN_TIME, languages, health)
    services, history = rows_of(target.read("services")), rows_of(target.read("status_history"))
    catalog = CA.service_catalog(small.services, small.applications, small.service_types).count()
    assert services != before["services"] and len(history) == len(before["status_history"]) + catalog > catalog
    run_live_sync(small, target, "run", RUN_TIME, languages, health)  # a replay
    assert rows_of(target.read("status_history")) == history
    run_live_sync(small, target, "next run", RUN_TIME, languages, health)
    assert rows_of(target.read("services")) == services
    assert target.read("status_history").count() == len(history) + catalog


def test_a_live_run_asks_over_http_once_per_key(spark, small, tmp_path):
    calls = str(tmp_path)

    def transport():
        import tempfile

        def get(url):
            with tempfile.NamedTemporaryFile("w", dir=calls, delete=False) as note:
                note.write(url)
            # Made-up answers of the two APIs.
            return (200, '{"Go": 100}') if "/languages" in url else (200, '{"status":{"health":{"status":"Healthy"}}}')
        return get

    target = table_set(small, fresh_dir(spark, "http_test"))
    run_live_sync(small, target, "run", RUN_TIME, http_api(transport), http_api(transport),
                  ("api://languages", "api://deployments/"))
    catalog = CA.service_catalog(small.services, small.applications, small.service_types)
    after = target.read("services").join(catalog.select(F.col("service_id").alias("id")), "id")
    assert {r["languages"] for r in after.collect()} == {'{"go":100}'}
    assert not after.where("status like '%unknown%'").count()
    urls = [(tmp_path / name).read_text() for name in os.listdir(calls)]
    keys = (CA.language_requests(catalog).count()
            + CA.environment_fanout(catalog, small.environments).select("request_key").distinct().count())
    assert len(urls) == len(set(urls)) == keys


def test_two_runs_at_one_time_cannot_both_commit(spark):
    base = spark.range(3)
    tables = TableSet(spark, fresh_dir(spark, "two_at_once"), {"a": base, "b": base})
    seen = tables.manifest()
    tables.commit("one", seen, {"a": spark.range(5)}, {"b": spark.range(2)})
    with pytest.raises(ConcurrentRun):
        tables.commit("two", seen, {"a": spark.range(7)})
    assert tables.read("a").count() == 5 and tables.read("b").count() == 5
    assert tables.read("a", seen).count() == 3  # a reader keeps to the state it began with


def test_retention_keeps_every_newest_status_and_archives_once(spark, root_sf001):
    history = load(spark, root_sf001).status_history
    flagged = history_retention(history)
    kept = flagged.where("kept").drop("kept").cache()
    assert rows_of(flagged.drop("kept")) == rows_of(history.dropDuplicates(["id"]))
    assert 0 < kept.count() < flagged.count()
    assert not history_retention(kept).where("not kept").count()
    timed = "status is not null and date_created is not null"
    newest = lambda rows, until: rows_of(rows.where(timed).where(F.col("date_created") <= F.lit(until)).groupBy(
        "service_id").agg(F.max_by("status", F.struct("date_created", "id"))))
    for day in (2, 20, 45):
        moment = dt.datetime(2026, 11, 1, 7, tzinfo=UTC) + dt.timedelta(days=day)
        assert newest(kept, moment) == newest(history, moment)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_service_language_history(spark, scale):
    """Names at each response's moment, found by looking through the whole rename logs."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    logs = {}
    for table, owner in (("application_renames", "application_id"), ("service_renames", "service_id")):
        for r in _rows(root, table):
            logs.setdefault((owner, r[owner]), set()).add((r["changed_at"], r["id"], r["old_name"]))

    def name_at(owner, key, current, moment):
        later = [entry for entry in logs.get((owner, key), ()) if entry[0] > moment]
        return min(later)[2] if later else current

    answers = {}
    for r in _rows(root, "language_responses"):
        ok, value = _parse(r["body"])
        if r["status_code"] == 200 and ok and value != {}:
            text = json.dumps(value, separators=(",", ":")).lower()
            answers.setdefault(r["fetched_at"], {}).setdefault(r["request_key"], set()).add(text)
    catalog, want = Brute(root).catalog, []
    for moment, texts in answers.items():
        for c in catalog:
            app = name_at("application_id", c["application_id"], c["application"], moment)
            name = name_at("service_id", c["service_id"], c["service_name"], moment)
            if app is not None and name is not None:
                key = f"{app}/{c['service_type']}/{name}"
                want += [(c["service_id"], moment, key, text) for text in texts.get(key, ())]
    got = [(r[0], r[1].timestamp(), r[2], r[3]) for r in jobs.service_language_history(spark, root).collect()]
    _same_rows(got, [(s, m.timestamp(), key, text) for s, m, key, text in want])
    assert {w[2] for w in want} - {c["key"] for c in catalog}  # some keys are of the past


def test_running_total_crosses_partitions(spark):
    rng = random.Random(4)
    moments = rng.sample(range(10_000), 900)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), m, rng.randint(-3, 5)) for m in moments]
    frame = spark.createDataFrame(rows, "k long, m long, v long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = rows_of(running_total(frame, "k", ["m"], "v", "total"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    plain = Window.partitionBy("k").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    assert got == rows_of(frame.withColumn("total", F.sum("v").over(plain)))


def test_an_end_and_a_start_at_one_moment_do_not_overlap(spark):
    at = lambda hour: dt.datetime(2026, 12, 1, hour, tzinfo=UTC)
    catalog = spark.createDataFrame(
        [(7, "shop", s) for s in (1, 2, 3)] + [(8, "shop", 4), (9, "calm", 5)],
        "application_id long, application string, service_id long")
    episodes = spark.createDataFrame(
        [(1, at(1), at(3)), (2, at(3), at(5)), (3, at(4), None), (4, at(2), at(2)), (None, at(1), None)],
        "service_id long, started_at timestamp, ended_at timestamp")
    got = [tuple(r) for r in shared_outages(catalog, episodes).collect()]
    assert [(*r[:4], r[4].astimezone(UTC)) for r in got] == [(7, "shop", 3, 2, at(4))]


def repaired(rows):
    """``last_known_health`` of (id, service_id, status, date_created) rows, record by record."""
    known, out = {}, {}

    def complete(row):
        try:
            return None not in row and isinstance(json.loads(row[2]), dict)
        except ValueError:
            return False

    for row in sorted(set(rows), key=lambda r: (complete(r), (r[3], r[0]) if complete(r) else ())):
        status = row[2]
        if complete(row):
            pairs = json.loads(status, object_pairs_hook=list)
            for key, value in pairs:
                if value == "unknown" and (row[1], key) in known:
                    status = re.sub(rf'("{re.escape(key)}"\s*:\s*)"unknown"',
                                    lambda m: m[1] + json.dumps(known[row[1], key]), status)
            known |= {(row[1], key): value for key, value in dict(pairs).items() if value not in ("unknown", None)}
        out[row[0]] = (row[0], row[1], status, row[3])
    return sorted(out.values(), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_known_health_of_stored_history(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    history = [tuple(r) for r in load(spark, root).status_history.select(
        "id", "service_id", "status", "date_created").collect()]
    got = rows_of(jobs.last_known_health(spark, root))
    assert got == repaired(history)
    assert set(got) != set(history)


def test_last_known_health_keeps_text_and_settles(spark):
    at = lambda hour: dt.datetime(2026, 12, 1, hour)
    rows = [("a", 1, '{"dev":"healthy","a.b$":"degraded"}', at(1)),
            ("b", 1, '{ "dev" : "unknown", "a.b$":"unknown","new":"unknown"}', at(2)),
            ("c", 1, '{"dev":"unknown","dev":"degraded","note":"dev unknown"}', at(3)),
            ("d", 1, '{"dev":"unknown"}', at(3)), ("d", 1, '{"dev":"unknown"}', at(3)),
            ("e", 2, '{"dev":"unknown"}', at(4)), ("f", 1, '{"dev":"unknown"', at(5)),
            ("g", 1, None, at(5)), ("h", None, '{"dev":"unknown"}', at(5)), ("i", 1, '{"dev":"unknown"}', None)]
    schema = "id string, service_id long, status string, date_created timestamp"
    once = last_known_health(spark.createDataFrame(rows[::-1], schema))
    status = {r["id"]: r["status"] for r in once.collect()}
    assert status["b"] == '{ "dev" : "healthy", "a.b$":"degraded","new":"unknown"}'
    assert status["c"] == '{"dev":"healthy","dev":"degraded","note":"dev unknown"}'
    assert status["d"] == '{"dev":"degraded"}'
    assert all(status[i] == s for i, _, s, _ in rows if i in "aefghi")
    assert rows_of(last_known_health(once)) == rows_of(once)
    assert last_known_health(spark.createDataFrame([], schema)).count() == 0

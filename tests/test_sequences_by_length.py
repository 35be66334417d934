"""Jobs over services' sequences: the same rows whether a sequence fits a task or is spread, and few shuffles."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fleetsync.operators import catalog as CA
from fleetsync.operators import distribute
from fleetsync.operators.history import last_known_health
from fleetsync.operators.outages import outage_early_warnings
from fleetsync.operators.status import status_backfill
from fleetsync.sources.tables import load
from tests.test_table_sets_and_renames import repaired, rows_of

SCHEMA = "id string, service_id long, status string, date_created timestamp"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small(spark):
    return load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(params=[20, 10**6], ids=["spread", "whole"])
def longest(request, monkeypatch):
    monkeypatch.setattr(distribute, "LONG_SEQUENCE", request.param)


def episodes(records, environment):
    """Start and end of each run of degraded records, read one by one."""
    found, since = [], None
    for _, moment, document in records:
        value = document.get(environment)
        if value == "degraded":
            since = since or moment
        elif value is not None and since:
            found, since = [*found, (since, moment)], None
    return found + [(since, None)] * (since is not None)


def test_early_warnings_pair_every_outage_with_every_episode(spark, small, longest):
    services = {}
    for r in small.status_history.distinct().collect():
        try:
            document = json.loads(r["status"] or "")
        except ValueError:
            continue
        if isinstance(document, dict) and r["date_created"] and r["service_id"] is not None:
            services.setdefault(r["service_id"], []).append((r["id"], r["date_created"], document))
    want = set()
    for service, records in services.items():
        records.sort(key=lambda r: (r[1], r[0]))
        for start, _ in episodes(records, "prod"):
            want |= {(service, start, name, since, (start - since).total_seconds() / 3600)
                     for name in ("dev", "staging") for since, until in episodes(records, name)
                     if since < start and (until is None or until > start)}
    got = outage_early_warnings(small.status_history, small.environments).collect()
    assert len(got) == len(want) > 0
    assert {tuple(r)[:4] for r in got} == {w[:4] for w in want}
    assert sum(r[4] for r in got) == pytest.approx(sum(w[4] for w in want))


def test_early_warnings_at_one_moment(spark, longest):
    at = lambda hour: dt.datetime(2026, 12, 1, hour)
    rows = [("a", 1, '{"dev":"degraded","prod":"healthy"}', at(1)), ("b", 1, '{"dev":"healthy","prod":"degraded"}', at(2)),
            ("c", 2, '{"dev":"healthy","prod":"healthy"}', at(1)), ("d", 2, '{"dev":"degraded","prod":"degraded"}', at(2)),
            ("e", 3, '{"dev":"degraded","prod":"healthy"}', at(1)), ("f", 3, '{"prod":"degraded"}', at(3))]
    environments = spark.createDataFrame([(0, "Dev"), (1, "prod")], "env_pos int, environment string")
    got = outage_early_warnings(spark.createDataFrame(rows, SCHEMA), environments)
    assert rows_of(got) == [(3, at(3), "dev", at(1), 2.0)]
    assert not outage_early_warnings(spark.createDataFrame(rows, SCHEMA), environments.where("env_pos = 1")).count()


def test_early_warnings_shuffle_the_history_once(small):
    plan = plan_of(outage_early_warnings(small.status_history, small.environments))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_last_known_health_for_any_length(small, longest):
    history = [tuple(r) for r in small.status_history.select("id", "service_id", "status", "date_created").collect()]
    assert rows_of(last_known_health(small.status_history)) == repaired(history)


def test_last_known_health_passes_over_a_record_that_asks_and_tells(spark, longest):
    at = lambda hour: dt.datetime(2026, 12, 1, hour)
    rows = [("a", 1, '{"dev":"degraded"}', at(1)), ("b", 1, '{"dev":"unknown","dev":"healthy"}', at(2)),
            ("c", 1, "no document", at(3)), ("d", 1, '{"dev":"unknown"}', at(4))]
    got = {r["id"]: r["status"] for r in last_known_health(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"a": '{"dev":"degraded"}', "b": '{"dev":"degraded","dev":"healthy"}', "c": "no document",
                   "d": '{"dev":"healthy"}'}


def test_last_known_health_shuffles_each_record_once(small):
    plan = plan_of(last_known_health(small.status_history))
    assert plan.count("Exchange") == 2 and "Join" not in plan  # complete records, and the others


def test_backfill_lays_out_days_after_all_shuffles(small):
    catalog = CA.service_catalog(small.services, small.applications, small.service_types)
    filled = status_backfill(catalog, small.environments, small.health_responses, small.status_history)
    after_days = plan_of(filled).split("Generate explode")[0]
    assert "Exchange" not in after_days and "Join" not in after_days
    assert filled.select(F.count_distinct("id") == F.count("*")).first()[0] and filled.count()

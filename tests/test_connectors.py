"""Live lookups with an injected transport, and the database sinks on a sqlite3 file.

No server is involved: the transport is a plain function and the database is a file that
each Spark task opens by path.
"""

import os
import sqlite3
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetsync.functions.keys import fill_template
from fleetsync.sources.database import apply_statement, keyed_update
from fleetsync.sources.http import fetch_responses


def _answers_by_url():
    # Made-up answers for the test: the status code depends on the key only.
    def factory():
        def get(url):
            if "broken" in url:
                raise ConnectionError("refused")
            if url.endswith("missing"):
                return 404, '{"message":"404 Not Found"}'
            return 200, '{"Python": 100}'
        return get
    return factory


def test_fetch_calls_once_per_distinct_key_and_keeps_the_log(spark):
    rows = [("a/x", "ok1"), ("a/x", "ok1"), ("b/y", "ok2"), ("c/z", "missing")] * 5
    df = spark.createDataFrame(rows, "request_key string, path string")
    out = tempfile.mkdtemp(prefix="fetch-")
    log = fetch_responses(df, fill_template("https://api.example/{p}", p="path"),
                          f"{out}/log", _answers_by_url(), concurrency=2)
    got = sorted((r.request_key, r.status_code) for r in log.collect())
    assert got == [("a/x", 200), ("b/y", 200), ("c/z", 404)]
    assert log.where(F.col("fetched_at").isNull()).count() == 0
    first = sorted((r.request_key, r.fetched_at) for r in log.collect())
    again = sorted((r.request_key, r.fetched_at) for r in log.collect())
    assert first == again  # read back from the snapshot, not fetched a second time


def test_fetch_errors_fail_or_are_recorded(spark):
    df = spark.createDataFrame([("k1", "fine"), ("k2", "broken")], "request_key string, path string")
    out = tempfile.mkdtemp(prefix="fetch-")
    log = fetch_responses(df, F.col("path"), f"{out}/log", _answers_by_url(), concurrency=1,
                          on_error="record")
    rows = {r.request_key: r for r in log.collect()}
    assert rows["k1"].status_code == 200 and rows["k1"].error is None
    assert rows["k2"].status_code is None and "refused" in rows["k2"].error
    with pytest.raises(Exception):
        fetch_responses(df, F.col("path"), f"{out}/log2", _answers_by_url(), concurrency=1,
                        on_error="fail").collect()
    with pytest.raises(ValueError):
        fetch_responses(df, F.col("path"), f"{out}/log3", _answers_by_url(), concurrency=0)


def _sqlite(path):
    def factory():
        return sqlite3.connect(path, timeout=30)
    return factory


def _services_db():
    path = os.path.join(tempfile.mkdtemp(prefix="db-"), "ops.sqlite")
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE services (id INTEGER, application INTEGER, service_type INTEGER, "
                "service_name TEXT, status TEXT)")
    con.executemany("INSERT INTO services VALUES (?, ?, ?, ?, ?)", [
        (1, 10, 1, "api", "old"), (2, 10, 1, "api", "old"), (3, 10, 2, "api", "old"),
        (4, None, 1, "api", "old"), (5, 11, 1, "web", None)])
    con.commit()
    con.close()
    return path


def test_statement_sink_applies_each_row_and_ignores_other_columns(spark):
    path = _services_db()
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE history (id TEXT, service_id INTEGER, status TEXT)")
    con.commit()
    con.close()
    rows = spark.createDataFrame([(f"h{i}", i % 5, "{}", "unused") for i in range(40)],
                                 "id string, service_id long, status string, other string")
    apply_statement(rows.repartition(4), "INSERT INTO history VALUES (:id, :service_id, :status)",
                    _sqlite(path), batch_size=7)
    con = sqlite3.connect(path)
    assert con.execute("SELECT count(*), count(DISTINCT id) FROM history").fetchone() == (40, 40)


def test_a_failing_row_leaves_the_database_unchanged(spark):
    path = _services_db()
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE history (id TEXT PRIMARY KEY)")
    con.commit()
    rows = spark.createDataFrame([(f"h{i % 39}",) for i in range(40)], "id string")  # one id twice
    with pytest.raises(Exception, match="UNIQUE"):
        apply_statement(rows.repartition(4), "INSERT INTO history VALUES (:id)", _sqlite(path), batch_size=3)
    assert con.execute("SELECT count(*) FROM history").fetchone() == (0,)


def test_database_keyed_update_matches_natural_keys_only(spark):
    path = _services_db()
    records = spark.createDataFrame([
        (10, "api", 1, "new-a", 1), (10, "api", 1, "newer-a", 2), (10, "api", 2, "new-b", 1),
        (None, "api", 1, "never", 1), (99, "gone", 1, "nobody", 1)],
        "application_id long, service_name string, service_type_id long, status string, seq int")
    changed = keyed_update(records, _sqlite(path), "services",
                           ["application", "service_name", "service_type"], "status",
                           order=["seq"],
                           record_keys=["application_id", "service_name", "service_type_id"])
    con = sqlite3.connect(path)
    got = dict(con.execute("SELECT id, status FROM services").fetchall())
    assert got == {1: "newer-a", 2: "newer-a", 3: "new-b", 4: "old", 5: None}
    assert changed == 3
    tables = [r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type='table'")]
    assert sorted(tables) == ["services"]  # the staging table is gone


def test_database_keyed_update_rejects_odd_identifiers(spark):
    records = spark.createDataFrame([(1, "x")], "id long, status string")
    with pytest.raises(ValueError):
        keyed_update(records, _sqlite(_services_db()), "services; DROP TABLE x", ["id"], "status")


def test_catalog_read_over_jdbc_matches_the_catalog(spark, root_sf001):
    """The jobs' own catalog query, run by an embedded Derby database over JDBC."""
    from fleetsync.operators.catalog import service_catalog
    from fleetsync.sources.database import read_catalog, read_environments
    from fleetsync.sources.tables import load

    url = f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/ops;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    t = load(spark, root_sf001)
    for name in ["services", "applications", "service_types", "environments"]:
        df = getattr(t, name)
        if name == "services":
            df = df.drop("languages", "status")
        df.toDF(*[c.upper() for c in df.columns]).write.jdbc(
            url, name.upper(), mode="overwrite", properties=props)
    read = read_catalog(spark, url, props, job="status", num_partitions=4, id_bounds=(0, 2000))
    read = read.toDF(*[c.lower() for c in read.columns])
    expected = service_catalog(t.services, t.applications, t.service_types)
    assert read.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, expected.collect()))
    envs = read_environments(spark, url, props)
    assert envs.count() == t.environments.where(F.col("environment").isNotNull()).count()


def test_live_fetch_requests_one_call_per_distinct_key(spark, root_sf001):
    """Both live lookups call once per distinct request key of the catalog."""
    from fleetsync.operators.catalog import environment_fanout, language_requests, service_catalog
    from fleetsync.plans.live_fetch import live_health_fetch, live_language_fetch
    from fleetsync.sources.tables import load

    t = load(spark, root_sf001)
    catalog = service_catalog(t.services, t.applications, t.service_types)

    def factory():
        # Made-up answers for the test: every deployment is healthy, every project is Go.
        def get(url):
            if "/languages" in url:
                return 200, '{"Go": 100}'
            return 200, '{"status":{"health":{"status":"Healthy"}}}'
        return get

    out = tempfile.mkdtemp(prefix="live-")
    langs = live_language_fetch(t, "https://git.example/api", f"{out}/lang", factory,
                                concurrency=3)
    health = live_health_fetch(t, "https://deploy.example/api", f"{out}/health", factory,
                               concurrency=3)
    assert langs.count() == language_requests(catalog).count()
    assert langs.select("request_key").distinct().count() == langs.count()
    keys = environment_fanout(catalog, t.environments).select("request_key").distinct()
    assert health.count() == keys.count()
    assert health.join(keys, "request_key", "left_anti").count() == 0

"""Operators on small frames built here, checked against brute-force forms.

Sequence helpers are compared with plain windows on data where one key holds most rows and
the layout has many partitions, so predecessors cross partition boundaries.
"""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetsync.operators.catalog import catalog_order
from fleetsync.operators.chunks import contiguous_chunks, row_slice
from fleetsync.operators.distribute import carry_forward, global_rank, previous_in_sequence
from fleetsync.operators.merge import keyed_update, last_write_wins
from fleetsync.operators.responses import latest_responses
from fleetsync.operators.status import status_documents


def _chunks(spark, n, k):
    ranked = spark.createDataFrame([(i + 1,) for i in range(n)], "rank long")
    return [r.chunk for r in contiguous_chunks(ranked, k).orderBy("rank").collect()]


def test_chunks_last_takes_the_remainder(spark):
    assert _chunks(spark, 11, 3) == [0, 0, 0, 1, 1, 1, 2, 2, 2, 2, 2]
    assert _chunks(spark, 2, 3) == [2, 2]
    assert _chunks(spark, 5, 1) == [0] * 5
    with pytest.raises(ValueError):
        _chunks(spark, 5, 0)


@settings(max_examples=12, deadline=None)
@given(n=st.integers(0, 60), k=st.integers(1, 9))
def test_chunks_cover_rows_contiguously(spark, n, k):
    got = _chunks(spark, n, k)
    assert len(got) == n and got == sorted(got)
    size = n // k
    for c in range(k - 1):
        assert got.count(c) == (size if size else 0)


def _skewed(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 11, 1)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 40)
        if rnd.random() < 0.02:
            key = None
        t = base + dt.timedelta(minutes=rnd.randint(0, 5000))
        val = rnd.choice(["healthy", "degraded", None])
        rows.append((key, t, f"id{i:05d}", val))
    return spark.createDataFrame(rows, "k long, t timestamp, id string, v string")


def test_global_rank_equals_row_number(spark):
    df = _skewed(spark).repartition(7)
    got = global_rank(df, ["t", "id"], "rank").select("id", "rank")
    want = df.select("id", F.row_number().over(Window.orderBy("t", "id")).alias("rank"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_previous_in_sequence_equals_lag(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        df = _skewed(spark)
        got = previous_in_sequence(df, "k", ["t", "id"], ["v", "id"]).select(
            "id", "prev_v", "prev_id")
        w = Window.partitionBy("k").orderBy("t", "id")
        want = df.select("id", F.lag("v").over(w).alias("prev_v"),
                         F.lag("id").over(w).alias("prev_id"))
        assert sorted(got.collect()) == sorted(want.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_carry_forward_equals_last_ignoring_nulls(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        df = _skewed(spark)
        got = carry_forward(df, "k", ["t", "id"], "v", "carried").select("id", "carried")
        w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
        want = df.select("id", F.last("v", ignorenulls=True).over(w).alias("carried"))
        assert sorted(got.collect()) == sorted(want.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_keyed_update_matches_keys_only_and_is_idempotent(spark):
    target = spark.createDataFrame([
        (1, 10, "a", "x"), (2, 10, "a", "x"), (3, 11, "a", "y"), (4, None, "a", "z"),
        (5, 12, None, "w")], "id long, app long, name string, status string")
    records = spark.createDataFrame([
        (10, "a", "new", 1), (10, "a", "newer", 2), (None, "a", "never", 9),
        (11, "a", None, 1), (99, "b", "nobody", 1)],
        "app long, name string, status string, seq int")
    winners = last_write_wins(records, ["app", "name"], "status", ["seq"])
    once = keyed_update(target, winners, ["app", "name"], ["app", "name"], "status")
    twice = keyed_update(once, winners, ["app", "name"], ["app", "name"], "status")
    want = {1: "newer", 2: "newer", 3: None, 4: "z", 5: "w"}
    assert {r.id: r.status for r in once.collect()} == want
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_latest_response_ties(spark):
    t1, t2 = dt.datetime(2026, 12, 1, 1), dt.datetime(2026, 12, 1, 2)
    rows = [("k", 500, "b", t1), ("k", 404, "z", t2), ("k", 200, "y", t2), ("k", 200, "x", t2),
            ("k", 200, "x", t2), ("j", 200, None, t1), ("j", 200, "a", t1)]
    df = spark.createDataFrame(rows, "request_key string, status_code int, body string, "
                                     "fetched_at timestamp")
    got = {r.request_key: (r.status_code, r.body) for r in latest_responses(df).collect()}
    assert got == {"k": (200, "x"), "j": (200, "a")}


def test_status_document_order_and_repeated_names(spark):
    catalog = spark.createDataFrame([("app", 1, 7, "api", "web", 2)],
                                    "application string, application_id long, service_id long, "
                                    "service_name string, service_type string, "
                                    "service_type_id long")
    envs = spark.createDataFrame([(2, "prod"), (0, "Dev"), (1, "dev"), (3, "prod"), (4, None)],
                                 "env_pos int, environment string")
    t = dt.datetime(2026, 12, 1)
    body = lambda h: '{"status":{"health":{"status":"%s"}}}' % h
    responses = spark.createDataFrame([
        ("web-api-Dev-drc", 200, body("Healthy"), t), ("web-api-dev-drc", 200, body("Degraded"), t),
        ("web-api-prod-drc", 500, body("Healthy"), t + dt.timedelta(hours=1))],
        "request_key string, status_code int, body string, fetched_at timestamp")
    doc = status_documents(catalog, envs, responses).collect()[0]
    assert doc.status == '{"dev":"healthy","dev":"degraded","prod":"unknown"}'
    assert doc.observed_at == t + dt.timedelta(hours=1)
    with pytest.raises(ValueError):
        status_documents(catalog, envs.where("environment is null"), responses).collect()


def test_order_and_slice(spark):
    catalog = spark.createDataFrame(
        [("b", 1, i, f"s{9 - i}", "t", 1) for i in range(5)] + [("a", 2, 10 + i, "s", "t", 1)
                                                                 for i in range(3)],
        "application string, application_id long, service_id long, service_name string, "
        "service_type string, service_type_id long")
    ranked = catalog_order(catalog, "status")
    assert [r.service_id for r in ranked.orderBy("rank").collect()] == [10, 11, 12, 0, 1, 2, 3, 4]
    by_name = catalog_order(catalog, "languages")
    assert [r.service_id for r in by_name.orderBy("rank").collect()] == [10, 11, 12, 4, 3, 2, 1, 0]
    assert [r.rank for r in row_slice(ranked, 6, 5).orderBy("rank").collect()] == [7, 8]
    assert row_slice(ranked, 20, 3).count() == 0


def test_counted_snapshot_counts_during_the_write(spark):
    import tempfile

    from fleetsync.sources.snapshots import write_counted_snapshot

    df = spark.range(0, 1234).withColumnRenamed("id", "service_id").repartition(5)
    path = f"{tempfile.mkdtemp(prefix='snap-')}/catalog"
    staged, rows = write_counted_snapshot(df, path)
    assert rows == 1234 and staged.count() == 1234
    again, rows_again = write_counted_snapshot(df.limit(3), path)
    assert rows_again == 1234 and again.count() == 1234  # a replay reuses the snapshot


def test_exploded_shares_only_for_numbers(spark):
    from fleetsync.operators.languages import languages_exploded

    services = spark.createDataFrame([
        (1, 10, 2, '{"go": 100, "c": "12.5", "b": true, "n": null, "c": 3, "\\u00fc": 1.5}'),
        (2, 10, 2, '[{"go": 1}]'), (3, None, None, '{}'), (4, 11, 3, '{"go": 1} junk'),
        (5, 11, 3, None)],
        "id long, application long, service_type long, languages string")
    got = {(r.service_id, r.language): r.share for r in languages_exploded(services).collect()}
    assert got == {(1, "go"): 100.0, (1, "c"): 3.0, (1, "b"): None, (1, "n"): None,
                   (1, "ü"): 1.5}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_and_rejects_partition_the_services(spark, scale):
    import os

    from fleetsync.operators.catalog import catalog_rejects, service_catalog
    from fleetsync.sources.tables import load

    t = load(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    kept = {r.service_id for r in service_catalog(
        t.services, t.applications, t.service_types).select("service_id").collect()}
    dropped = [r.service_id for r in catalog_rejects(
        t.services, t.applications, t.service_types).select("service_id").collect()]
    ids = {r.id for r in t.services.select("id").collect()}
    assert len(dropped) == len(set(dropped)) and not kept & set(dropped)
    assert kept | set(dropped) == ids


@pytest.mark.parametrize("k", [1, 7])
def test_chunked_runs_equal_unchunked_for_any_k(spark, k):
    import os

    from fleetsync.plans import jobs

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    langs = {(r.service_id, r.languages) for r in jobs.chunked_language_records(spark, root, k)
             .collect()}
    assert langs == {(r.service_id, r.languages) for r in jobs.language_records(spark, root)
                     .collect()}
    chunked = jobs.chunked_status_sync(spark, root, k)
    assert {r.chunk for r in chunked.collect()} <= set(range(k))
    assert ({(r.service_id, r.status, r.date_created) for r in chunked.collect()}
            == {(r.service_id, r.status, r.date_created)
                for r in jobs.status_sync(spark, root).collect()})

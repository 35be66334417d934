"""Tables stored in parts, runs that are repeated or interrupted, and rows at the edges of a rule."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fleetsync.functions.json_text import strict_json_object
from fleetsync.operators import chunks, history, models
from fleetsync.plans import jobs, reports
from fleetsync.plans.status_sync import run_status_sync
from fleetsync.schemas import STATUS_HISTORY, TABLE_SCHEMAS
from fleetsync.session import fresh_dir
from fleetsync.sources.snapshots import write_snapshot
from fleetsync.sources.tables import load

STREAMS = [jobs.incremental_status, jobs.incremental_language_sync, jobs.streaming_hourly_health,
           jobs.streaming_status_alerts, jobs.streaming_history_dedup, jobs.streaming_failure_counts]
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables as they are, and with every table as a folder of three files."""
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    parts = str(tmp_path_factory.mktemp("parts"))
    for name in TABLE_SCHEMAS:
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(
            f"{parts}/{name}.parquet")
    return small, parts


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_streams_read_tables_of_one_file_and_of_many(spark, folders, job):
    one, many = (sorted(map(str, job(spark, folder).collect())) for folder in folders)
    assert one and one == many


def test_a_stream_called_again_reads_only_new_files(spark, folders, tmp_path):
    work, root = f"{tmp_path}/work", f"{tmp_path}/tables"
    def add(moment, row_id):
        # Made-up history records for the test.
        spark.createDataFrame([(row_id, 1, json.dumps({"prod": "healthy"}), moment)],
                              STATUS_HISTORY).write.mode("append").parquet(f"{root}/status_history.parquet")
    newest = dt.datetime(2026, 12, 10, 12, tzinfo=UTC)
    add(newest, "a")
    assert jobs.streaming_hourly_health(spark, root, work).count() == 1
    add(newest - dt.timedelta(hours=72), "b")  # exactly as late as is allowed
    assert jobs.streaming_hourly_health(spark, root, work).count() == 2
    assert jobs.streaming_hourly_health(spark, root, work).agg(F.sum("records")).first()[0] == 2


def test_partition_map_calls_once_per_chunk(spark):
    def count(frames, step):
        import pandas as pd
        yield pd.DataFrame({"n": [sum(len(f) for f in frames) * step]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        got = chunks.partition_map(spark.range(300), count, "n long", 3, step=2).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 3 and sum(r["n"] for r in got) == 600


def test_stored_texts_are_checked_whole(spark, tmp_path):
    # Made-up texts: a valid one of over a million characters, a broken one, and none.
    texts = [json.dumps(["x" * 1_200_000]), '{"go":', None]
    rows = [(i, 1, 1, "s", t, "{}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["services"]).write.parquet(f"{tmp_path}/services.parquet")
    got = jobs.partition_map(spark, str(tmp_path)).orderBy("id").collect()
    assert [(r["languages_valid"], r["status_valid"]) for r in got] == [
        (True, True), (False, True), (False, True)]


def test_two_run_ids_at_one_time_add_two_sets(spark, folders):
    t, out = load(spark, folders[0]), fresh_dir(spark, "two_runs")
    moment = dt.datetime(2027, 1, 1, tzinfo=UTC)
    first = run_status_sync(t, out, "run one", moment)
    run_status_sync(t, out, "run one", moment, first.history)
    second = run_status_sync(t, out, "run two", moment, first.history)
    added = first.history.read().select("id").subtract(t.status_history.select("id"))
    assert added.count() == 2 * second.records.count() > 0


def test_a_sync_takes_other_responses(spark, folders):
    t = load(spark, folders[0])
    none = run_status_sync(t, fresh_dir(spark, "own_log"), "r", dt.datetime(2027, 1, 1, tzinfo=UTC),
                           responses=t.health_responses.limit(0))
    assert not none.records.where("status like '%healthy%'").count() and none.records.count()


def test_an_interrupted_snapshot_is_written_again(spark):
    path = fresh_dir(spark, "interrupted")
    spark.range(3).write.parquet(f"{path}/attempt-0")
    success = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/attempt-0/_SUCCESS")
    success.getFileSystem(spark._jsc.hadoopConfiguration()).delete(success, False)
    assert write_snapshot(spark.range(5), path).count() == 5
    assert write_snapshot(spark.range(9), path).count() == 5


def test_json_objects_may_follow_any_white_space(spark):
    texts = ['\n{}', '\t {"a":1}\r\n', '[1]', '\n[{}]', '{} {}', '{"a":1}, {"b":2}', '', None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in frame.select(strict_json_object("t")).collect()]
    assert got == [True, True] + [False] * 6


def test_steady_services_fill_the_flapping_list(spark):
    def row(i, service, prod, hour):
        return (f"r{i}", service, json.dumps({"prod": prod}), dt.datetime(2026, 12, 1, hour, tzinfo=UTC))
    rows = [row(0, 1, "healthy", 1), row(1, 1, "healthy", 2), row(2, 2, "healthy", 1),
            row(3, 2, "degraded", 2), row(4, 3, "healthy", 5)]
    got = history.flapping_services(spark.createDataFrame(rows, STATUS_HISTORY)).orderBy("rank")
    assert [tuple(r) for r in got.collect()] == [(2, 1, 1), (1, 0, 2), (3, 0, 3)]


def test_long_run_shares_of_a_periodic_chain(spark):
    moves = [("a", "b", 1.0), ("b", "a", 0.5), ("b", "c", 0.5), ("c", "b", 1.0)]
    frame = spark.createDataFrame(moves, "from_health string, to_health string, share double")
    got = {r["health"]: r["share"] for r in models.stationary_distribution(frame).collect()}
    assert got == pytest.approx({"a": 0.25, "b": 0.5, "c": 0.25})
    assert not models.stationary_distribution(frame.limit(0)).count()


def test_shares_of_zero_and_quantiles(spark):
    rows = [(1, "web", "go", 0.0), (2, "job", "go", 30.0), (3, "job", "c", 10.0), (4, "job", "go", 30.0),
            (5, "job", "go", 50.0)]
    frame = spark.createDataFrame(rows, "service_id long, service_type string, language string, share double")
    mix = {(r[0], r[1]): r[2] for r in reports.language_mix_by_type(frame).collect()}
    assert mix[("web", "go")] is None and mix[("job", "c")] == pytest.approx(10 / 120)
    shares = {r["language"]: tuple(r)[1:] for r in reports.language_share_quantiles(frame).collect()}
    assert shares == {"go": (4, 30.0, 50.0), "c": (1, 10.0, 10.0)}


def test_a_saved_risk_model_scores_again(spark, folders, tmp_path):
    path = f"{tmp_path}/model"
    first = {tuple(r) for r in jobs.degradation_risk_model(spark, folders[0], path).collect()}
    feats = models.labelled_features(load(spark, folders[0]).status_history)
    again = models.score_risk(feats, *models.load_risk_model(spark, path)).collect()
    assert first and first == {tuple(r) for r in again}


def test_an_empty_history_has_no_risks(spark, tmp_path):
    spark.createDataFrame([], STATUS_HISTORY).write.parquet(f"{tmp_path}/status_history.parquet")
    got = jobs.degradation_risk_model(spark, str(tmp_path))
    assert got.columns == ["id", "p_degraded"] and not got.count()

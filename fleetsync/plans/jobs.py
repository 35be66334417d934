"""Entry points: one function per job, each taking a session and the folder of the tables.

Every function reads the stored tables under ``root`` and returns a DataFrame. Jobs with
sinks write into a fresh folder under the cluster's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back. Parameters of the jobs (run id and time, chunk
count, slice bounds) take the defaults below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.operators import approx as AP
from fleetsync.operators import catalog as CA
from fleetsync.operators import chunks as CH
from fleetsync.operators import history as HI
from fleetsync.operators import languages as LA
from fleetsync.operators import models as MO
from fleetsync.operators import outages as OU
from fleetsync.operators import renames as RN
from fleetsync.operators import responses as RE
from fleetsync.operators import status as ST
from fleetsync.plans import reports as RP
from fleetsync.plans.language_sync import language_run, run_language_sync, synced_services
from fleetsync.plans.live_sync import recorded_api, run_live_sync, table_set
from fleetsync.plans.status_sync import apply_status, run_status_sync, stage_records
from fleetsync.session import fresh_dir
from fleetsync.sources.snapshots import (
    HistoryTable, write_counted_snapshot, write_snapshot, write_version,
)
from fleetsync.sources.table_set import TableSet
from fleetsync.sources.tables import Tables, load
from fleetsync.streaming import streams as SS

RUN_ID = "status-run-2027-01-01T00:00:00Z"
RUN_TIME = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
CHUNKS = 3
SLICE_OFFSET, SLICE_LENGTH = 10, 25
RESPONSE_API = "language"


def _catalog(t: Tables) -> DataFrame:
    return CA.service_catalog(t.services, t.applications, t.service_types)


def _responses(t: Tables, api: str) -> DataFrame:
    if api == "language":
        return t.language_responses
    if api == "health":
        return t.health_responses
    raise ValueError(f"unknown api {api!r}; expected 'language' or 'health'")


# --- catalog -------------------------------------------------------------------------------

def service_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog, staged once as an uncompressed snapshot with its row count, read back.

    The count, taken during the write, is what sizes the chunks of a chunked run.
    """
    t = load(spark, root)
    staged, _rows = write_counted_snapshot(_catalog(t),
                                           f"{fresh_dir(spark, 'service_catalog')}/catalog")
    return staged


def catalog_full_outer(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return CA.catalog_full_outer(t.services, t.applications, t.service_types)


def catalog_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected services, written to a quarantine table and read back."""
    t = load(spark, root)
    rejects = CA.catalog_rejects(t.services, t.applications, t.service_types)
    return write_snapshot(rejects, f"{fresh_dir(spark, 'catalog_rejects')}/quarantine")


def catalog_order(spark: SparkSession, root: str, job: str = "status") -> DataFrame:
    return CA.catalog_order(_catalog(load(spark, root)), job)


def environment_list(spark: SparkSession, root: str) -> DataFrame:
    return CA.environment_list(load(spark, root).environments)


def environment_fanout(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return CA.environment_fanout(_catalog(t), t.environments).select(
        "service_id", "env_pos", "environment", "cluster", "request_key")


def language_requests(spark: SparkSession, root: str) -> DataFrame:
    return CA.language_requests(_catalog(load(spark, root)))


def duplicate_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    return CA.duplicate_natural_keys(load(spark, root).services)


def merge_duplicate_services(spark: SparkSession, root: str) -> DataFrame:
    """Services without duplicates; the history moves to the rows that stay in the same commit."""
    t = load(spark, root)
    target = table_set(t, fresh_dir(spark, "merge_duplicate_services"))
    seen = target.manifest()
    services, history = CA.merge_duplicate_services(t.services, t.status_history)
    target.commit("merge", seen, {"services": services, "status_history": history})
    return target.read("services")


def shared_health_keys(spark: SparkSession, root: str) -> DataFrame:
    return CA.shared_health_keys(_catalog(load(spark, root)))


def contiguous_chunks(spark: SparkSession, root: str, k: int = CHUNKS) -> DataFrame:
    """Chunk of each catalog row (status order), staged as one dataset per chunk."""
    ranked = CA.catalog_order(_catalog(load(spark, root)), "status")
    chunked = CH.contiguous_chunks(ranked, k).select("service_id", "chunk")
    staged = write_snapshot(chunked, f"{fresh_dir(spark, 'contiguous_chunks')}/chunks",
                            partition_by=["chunk"])
    return staged.select("service_id", F.col("chunk").cast("int"))


def row_slice(spark: SparkSession, root: str, offset: int = SLICE_OFFSET,
              length: int = SLICE_LENGTH) -> DataFrame:
    return CH.row_slice(CA.catalog_order(_catalog(load(spark, root)), "status"), offset, length)


def staged_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    catalog = _catalog(t)
    return CH.row_counts({
        "catalog_status": catalog,
        "catalog_languages": catalog.drop("service_id"),
        "environments": CA.environment_list(t.environments),
    })


def partition_map(spark: SparkSession, root: str, chunks: int = CHUNKS) -> DataFrame:
    """Check stored texts of every service in ``chunks`` parallel parts with a caller's function."""
    from fleetsync.plans.table_functions import STORED_TEXT_CHECK_SCHEMA, stored_text_check
    services = load(spark, root).services.select("id", "languages", "status")
    return CH.partition_map(services, stored_text_check, STORED_TEXT_CHECK_SCHEMA, chunks,
                            columns=["languages", "status"])


# --- responses -------------------------------------------------------------------------------

def latest_responses(spark: SparkSession, root: str, api: str = RESPONSE_API) -> DataFrame:
    return RE.latest_responses(_responses(load(spark, root), api))


def response_routing(spark: SparkSession, root: str, api: str = RESPONSE_API) -> DataFrame:
    """Outcome per chosen response; failures are written to a report table."""
    chosen = RE.latest_responses(_responses(load(spark, root), api))
    RE.failure_report(chosen).write.parquet(f"{fresh_dir(spark, 'response_routing')}/failures")
    return RE.response_routing(chosen)


def response_validation(spark: SparkSession, root: str, api: str = RESPONSE_API) -> DataFrame:
    """Invalid successful bodies, written to a quarantine table and read back."""
    bad = RE.response_validation(_responses(load(spark, root), api))
    return write_snapshot(bad, f"{fresh_dir(spark, 'response_validation')}/quarantine")


def health_class(spark: SparkSession, root: str) -> DataFrame:
    return ST.classify_responses(load(spark, root).health_responses)


def compact_languages(spark: SparkSession, root: str) -> DataFrame:
    return LA.compact_languages(load(spark, root).language_responses)


def response_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return RP.response_failure_rates(t.language_responses, t.health_responses)


def response_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Age at the run time of the response that counts, for every catalog request key."""
    t = load(spark, root)
    return RP.response_freshness(_catalog(t), t.environments, t.language_responses,
                                 t.health_responses, RUN_TIME)


def orphan_responses(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return RP.orphan_responses(_catalog(t), t.environments, t.language_responses,
                               t.health_responses)


def degraded_resources(spark: SparkSession, root: str) -> DataFrame:
    return OU.degraded_resources(load(spark, root).health_responses)


# --- health and status -------------------------------------------------------------------------

def service_health_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return ST.service_health_matrix(_catalog(t), t.environments, t.health_responses)


def unknown_health_causes(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return ST.unknown_health_causes(_catalog(t), t.environments, t.health_responses)


def status_documents(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return ST.status_documents(_catalog(t), t.environments, t.health_responses)


def _status_run(spark, root, name):
    t = load(spark, root)
    return t, run_status_sync(t, fresh_dir(spark, name), RUN_ID, RUN_TIME)


def status_sync(spark: SparkSession, root: str) -> DataFrame:
    """One status run with both sinks; returns the records read back from the snapshot."""
    _t, result = _status_run(spark, root, "status_sync")
    return result.records.select("id", "application_id", "service_id", "service_name",
                                 "service_type", "service_type_id", "status", "date_created")


def status_sync_services(spark: SparkSession, root: str) -> DataFrame:
    """The services table version written by one status run."""
    _t, result = _status_run(spark, root, "status_sync_services")
    return spark.read.parquet(result.services_path)


def status_history_append(spark: SparkSession, root: str) -> DataFrame:
    """The history after one status run, with the run replayed to show it appends once."""
    t = load(spark, root)
    out = fresh_dir(spark, "status_history_append")
    history = HistoryTable(spark, f"{out}/history", t.status_history)
    run_status_sync(t, out, RUN_ID, RUN_TIME, history)
    run_status_sync(t, out, RUN_ID, RUN_TIME, history)
    return history.read()


def status_records_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    recs = ST.status_records(_catalog(t), t.environments, t.health_responses, RUN_ID, RUN_TIME)
    snap = stage_records(recs, fresh_dir(spark, "status_records_snapshot"), RUN_ID, RUN_TIME)
    return snap.select("id", "service_id", "status", "date_created", "date_created_text",
                       "run_label")


def run_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many catalog services one status run puts in each environment and health class."""
    t = load(spark, root)
    recs = ST.status_records(_catalog(t), t.environments, t.health_responses, RUN_ID, RUN_TIME)
    return ST.run_health_summary(recs)


def status_changes_this_run(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    recs = ST.status_records(_catalog(t), t.environments, t.health_responses, RUN_ID, RUN_TIME)
    new = apply_status(t.services, recs).select("id", F.col("status").alias("new_status"))
    old = t.services.select("id", F.col("status").alias("old_status"))
    return (old.join(new, "id").where(~F.col("old_status").eqNullSafe(F.col("new_status")))
            .select(F.col("id").alias("service_id"), "old_status", "new_status"))


def keyed_update(spark: SparkSession, root: str) -> DataFrame:
    """Newest history status applied by natural key; written as a new services version."""
    t = load(spark, root)
    keyed = t.services.select(F.col("id").alias("service_id"), "application", "service_name",
                              "service_type")
    rows = (t.status_history.where(F.col("status").isNotNull() & F.col("date_created").isNotNull())
            .join(keyed, "service_id")
            .where(F.col("application").isNotNull() & F.col("service_name").isNotNull()
                   & F.col("service_type").isNotNull()))
    from fleetsync.operators.merge import keyed_update as apply_keyed
    from fleetsync.operators.merge import last_write_wins
    winners = last_write_wins(rows, CA.NATURAL_KEY, "status", ["date_created", "id"])
    updated = apply_keyed(t.services, winners, CA.NATURAL_KEY, CA.NATURAL_KEY, "status")
    return spark.read.parquet(write_version(updated, fresh_dir(spark, "keyed_update")))


def live_sync(spark: SparkSession, root: str) -> DataFrame:
    """Services after one run that asked both APIs, here their recorded answers, about everything."""
    t = load(spark, root)
    target = table_set(t, fresh_dir(spark, "live_sync"))
    run_live_sync(t, target, RUN_ID, RUN_TIME, recorded_api(t.language_responses, RUN_TIME),
                  recorded_api(t.health_responses, RUN_TIME))
    return target.read("services")


def status_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Records for days that a service missed, appended to the history once and read back."""
    t = load(spark, root)
    out = fresh_dir(spark, "status_backfill")
    filled = write_snapshot(ST.status_backfill(_catalog(t), t.environments, t.health_responses,
                                               t.status_history), f"{out}/records")
    HistoryTable(spark, f"{out}/history", t.status_history).append(filled, "backfill")
    return filled


# --- history ------------------------------------------------------------------------------------

def history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated history, written as a new table and read back."""
    dedup = HI.history_dedup(load(spark, root).status_history)
    return write_snapshot(dedup, f"{fresh_dir(spark, 'history_dedup')}/history")


def last_known_health(spark: SparkSession, root: str) -> DataFrame:
    """The history with failed lookups repaired, written as a new table and read back."""
    repaired = HI.last_known_health(load(spark, root).status_history)
    return write_snapshot(repaired, f"{fresh_dir(spark, 'last_known_health')}/history")


def history_retention(spark: SparkSession, root: str, keep_days: int = 30) -> DataFrame:
    """The history cut down to recent rows and changes; the rest is moved to an archive.

    Both tables are written in one pass and become visible in one commit.
    """
    history = load(spark, root).status_history
    target = TableSet(spark, fresh_dir(spark, "history_retention"),
                      {"status_history": history, "archive": history.limit(0)})
    seen, parts = target.manifest(), f"{target.root}/parts"
    HI.history_retention(history, keep_days).write.partitionBy("kept").parquet(parts)
    target.commit("retention", seen, {"status_history": f"{parts}/kept=true"}, {"archive": f"{parts}/kept=false"})
    return target.read("status_history")


def outage_early_warnings(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return OU.outage_early_warnings(t.status_history, t.environments)


def shared_outages(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return OU.shared_outages(_catalog(t), HI.degraded_episodes(t.status_history))


def status_history_explode(spark, root):
    return HI.status_history_explode(load(spark, root).status_history)


def status_transitions(spark, root):
    return HI.status_transitions(load(spark, root).status_history)


def degraded_episodes(spark, root):
    return HI.degraded_episodes(load(spark, root).status_history)


def recovery_times(spark, root):
    return HI.recovery_times(load(spark, root).status_history)


def service_availability(spark, root):
    return HI.service_availability(load(spark, root).status_history)


def hourly_health_counts(spark, root):
    return HI.hourly_health_counts(load(spark, root).status_history)


def flapping_services(spark, root):
    return HI.flapping_services(load(spark, root).status_history)


def history_gaps(spark, root):
    return HI.history_gaps(load(spark, root).status_history)


def health_markov_transitions(spark, root):
    return HI.health_markov_transitions(load(spark, root).status_history)


def daily_distinct_services(spark, root):
    return HI.daily_distinct_services(load(spark, root).status_history)


def daily_status_snapshot(spark, root):
    return HI.daily_status_snapshot(load(spark, root).status_history)


def orphan_history(spark, root):
    t = load(spark, root)
    return HI.orphan_history(t.status_history, t.services)


def status_reconciliation(spark, root):
    t = load(spark, root)
    return HI.status_reconciliation(t.services, t.status_history)


def environment_health_counts(spark, root):
    t = load(spark, root)
    return RP.environment_health_counts(RP.current_status(t.status_history, t.services))


def health_by_application(spark, root):
    t = load(spark, root)
    return RP.health_by_application(RP.current_status(t.status_history, t.services),
                                    t.services, t.applications)


# --- languages ------------------------------------------------------------------------------------

def language_records(spark, root):
    """One run's new breakdowns; failed lookups and invalid bodies are written to reports."""
    return language_run(load(spark, root), fresh_dir(spark, "language_records")).records


def language_sync(spark, root):
    """One language run with its reports; returns the services version it wrote."""
    t = load(spark, root)
    result = run_language_sync(t, fresh_dir(spark, "language_sync"))
    return spark.read.parquet(result.services_path)


def language_changes_this_run(spark, root):
    """Services whose stored breakdown a language run changes, with the old and new text."""
    t = load(spark, root)
    new = synced_services(t).select("id", F.col("languages").alias("new_languages"))
    old = t.services.select("id", F.col("languages").alias("old_languages"))
    return (old.join(new, "id").where(~F.col("old_languages").eqNullSafe(F.col("new_languages")))
            .select(F.col("id").alias("service_id"), "old_languages", "new_languages"))


def stale_values_report(spark, root):
    t = load(spark, root)
    return LA.stale_values_report(_catalog(t), t.services, t.language_responses)


def _exploded(t: Tables) -> DataFrame:
    return LA.languages_exploded(synced_services(t))


def languages_exploded(spark, root):
    return _exploded(load(spark, root))


def language_share_by_application(spark, root):
    return RP.language_share_by_application(_exploded(load(spark, root)))


def top_languages(spark, root):
    return RP.top_languages(_exploded(load(spark, root)))


def language_mix_by_type(spark, root):
    return RP.language_mix_by_type(_exploded(load(spark, root)))


def polyglot_services(spark, root):
    return RP.polyglot_services(_exploded(load(spark, root)))


def language_share_quantiles(spark, root):
    return RP.language_share_quantiles(_exploded(load(spark, root)))


def language_coverage(spark, root):
    t = load(spark, root)
    return RP.language_coverage(_catalog(t), synced_services(t))


def key_renames(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    periods = RN.catalog_periods(_catalog(t), t.application_renames, t.service_renames)
    return RN.key_renames(_catalog(t), periods, t.environments, t.language_responses, t.health_responses)


def service_language_history(spark: SparkSession, root: str) -> DataFrame:
    """Language breakdowns of every service over time, under the names it had."""
    t = load(spark, root)
    periods = RN.catalog_periods(_catalog(t), t.application_renames, t.service_renames)
    return RN.service_language_history(periods, LA.compact_languages(t.language_responses))


def language_drift(spark, root):
    return RP.language_drift(load(spark, root).language_responses)


# --- chunked runs -----------------------------------------------------------------------------------

def chunked_status_sync(spark, root, k: int = CHUNKS):
    """Status records computed per contiguous chunk, staged per chunk and unioned."""
    t = load(spark, root)
    catalog = _catalog(t)
    chunked = CH.contiguous_chunks(CA.catalog_order(catalog, "status"), k)
    recs = ST.status_records(catalog, t.environments, t.health_responses, RUN_ID, RUN_TIME)
    per_chunk = (recs.join(chunked.select("service_id", "chunk"), "service_id")
                 .select("service_id", "chunk", "status", "date_created"))
    staged = write_snapshot(per_chunk, f"{fresh_dir(spark, 'chunked_status_sync')}/chunks",
                            partition_by=["chunk"])
    return staged.select("service_id", F.col("chunk").cast("int"), "status", "date_created")


def chunked_language_records(spark, root, k: int = CHUNKS):
    t = load(spark, root)
    catalog = _catalog(t)
    chunked = CH.contiguous_chunks(CA.catalog_order(catalog, "languages"), k)
    recs = LA.language_records(catalog, t.language_responses)
    per_chunk = (recs.join(chunked.select("service_id", "chunk"), "service_id")
                 .select("service_id", "chunk", "languages"))
    staged = write_snapshot(per_chunk, f"{fresh_dir(spark, 'chunked_language_records')}/chunks",
                            partition_by=["chunk"])
    return staged.select("service_id", F.col("chunk").cast("int"), "languages")


# --- streaming ----------------------------------------------------------------------------------------

def _source(root: str, table: str) -> SS.StreamSource:
    """The table as a stream, stored as one file or as a folder of files.

    A stream reads a folder by its plain path and a single file only by a pattern; the bracket
    makes the path a pattern that both match.
    """
    return SS.StreamSource(f"{root.rstrip('/')}/{table}.parque[t]")


# Each stream keeps its checkpoint and results under ``work``: a later call with the same folder
# reads only what is new. Without one it starts afresh.

def incremental_status(spark, root, work: str | None = None):
    t = load(spark, root)
    work = work or fresh_dir(spark, "incremental_status")
    current = SS.incremental_status(spark, _source(root, "status_history"), t.services, work)
    staged = spark.read.parquet(write_version(current, f"{work}/current"))
    write_version(apply_current_status(t.services, staged), f"{work}/services")
    return staged


def apply_current_status(services: DataFrame, current: DataFrame) -> DataFrame:
    from fleetsync.operators.merge import keyed_update as apply_keyed
    return apply_keyed(services, current, ["id"], ["service_id"], "status")


def incremental_language_sync(spark, root, work: str | None = None):
    t = load(spark, root)
    work = work or fresh_dir(spark, "incremental_language_sync")
    return SS.incremental_language_sync(spark, _source(root, "language_responses"),
                                        _catalog(t), work)


def streaming_hourly_health(spark, root, work: str | None = None):
    return SS.streaming_hourly_health(spark, _source(root, "status_history"),
                                      work or fresh_dir(spark, "streaming_hourly_health"))


def streaming_status_alerts(spark, root, work: str | None = None):
    return SS.streaming_status_alerts(spark, _source(root, "status_history"),
                                      work or fresh_dir(spark, "streaming_status_alerts"))


def streaming_history_dedup(spark, root, work: str | None = None):
    return SS.streaming_history_dedup(spark, _source(root, "status_history"),
                                      work or fresh_dir(spark, "streaming_history_dedup"))


def streaming_failure_counts(spark, root, work: str | None = None):
    return SS.streaming_failure_counts(spark, _source(root, "health_responses"),
                                       work or fresh_dir(spark, "streaming_failure_counts"))


# --- approximate and learned ----------------------------------------------------------------------------

def approx_daily_distinct_services(spark, root):
    return AP.approx_daily_distinct_services(load(spark, root).status_history)


def approx_language_share_quantiles(spark, root):
    return AP.approx_language_share_quantiles(_exploded(load(spark, root)))


def approx_degraded_heavy_hitters(spark, root):
    return AP.degraded_heavy_hitters(load(spark, root).status_history)


def degradation_risk_model(spark, root, model_path: str | None = None):
    """Fit on records before the cut-off, keep the model, and score the records after it.

    The model is saved under ``model_path``; ``models.load_risk_model`` reads it for later scoring.
    Without records to learn from there is no model and no row.
    """
    feats = MO.labelled_features(load(spark, root).status_history)
    if feats.where(F.col("date_created") < F.lit(MO.DEFAULT_TRAIN_END)).isEmpty():
        return feats.select("id", F.lit(0.0).alias("p_degraded")).limit(0)
    path = model_path or fresh_dir(spark, "degradation_risk_model")
    model, rates, fleet = MO.fit_risk_model(feats, model_path=path)
    return MO.score_risk(feats, model, rates, fleet)


def language_clusters(spark, root):
    return MO.language_clusters(_exploded(load(spark, root)))


def health_stationary_distribution(spark, root):
    return MO.stationary_distribution(HI.health_markov_transitions(load(spark, root).status_history))

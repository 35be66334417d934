"""Streaming jobs over the status history and the response logs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from fleetsync.functions.json_text import last_occurrences, object_entries, strict_json_object
from fleetsync.operators.history import HISTORY_COLUMNS, newest_status, with_prod
from fleetsync.operators.languages import normalised, qualifies
from fleetsync.operators.catalog import with_language_key
from fleetsync.operators.responses import RESPONSE_COLUMNS, latest_responses, response_validation
from fleetsync.schemas import RESPONSES, STATUS_HISTORY
from fleetsync.sources.snapshots import read_parquet_or_empty

# Rows up to and including 72 hours late count; a watermark drops those exactly at its delay.
LATE_TOLERANCE = "72 hours 1 second"


@dataclass
class StreamSource:
    """A folder of Parquet files, or a pattern of paths."""

    folder: str
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.folder)


def _run(query_writer, checkpoint: str) -> None:
    """Start a stream over everything available, wait for it and surface failures."""
    q = (query_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")


def _batch_writer(root: str, build):
    """A ``foreachBatch`` function writing ``build(batch, batch_id)`` to ``root/batch=<id>``.

    A replayed batch overwrites its own folder with the same rows, so replays change nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = build(batch, batch_id)
        if out is not None:
            out.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
    return write


def _read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batch folders under ``root``, with the batch id as column ``batch``."""
    with_batch = StructType(list(schema.fields) + [StructField("batch", LongType())])
    return read_parquet_or_empty(spark, root, with_batch)


# --- current status -------------------------------------------------------------------

def incremental_status(spark: SparkSession, source: StreamSource, services: DataFrame,
                       work: str) -> DataFrame:
    """Keep every service's newest status current from the history stream.

    Each micro-batch contributes its newest row per service (a partial aggregate, so a hot
    service costs one row per task); the current status is the newest over all batches.
    Replays overwrite their own batch, late rows lose to newer ones, and the result does
    not depend on how the stream was cut.
    """
    updates = f"{work}/updates"

    def build_with_id(batch, _batch_id):
        rows = batch.where(F.col("status").isNotNull() & F.col("date_created").isNotNull())
        return (rows.groupBy("service_id")
                .agg(F.max(F.struct("date_created", "id", "status")).alias("_n"))
                .select("service_id", F.col("_n.id").alias("id"),
                        F.col("_n.status").alias("status"),
                        F.col("_n.date_created").alias("date_created")))

    stream = source.read(spark, STATUS_HISTORY)
    _run(stream.writeStream.foreachBatch(_batch_writer(updates, build_with_id)),
         f"{work}/checkpoint")
    current = newest_status(_read_batches(spark, updates, STATUS_HISTORY).select(*HISTORY_COLUMNS))
    ids = services.select(F.col("id").alias("service_id"))
    return current.join(ids, "service_id")


# --- de-duplication and hourly counts -----------------------------------------------------

def streaming_history_dedup(spark: SparkSession, source: StreamSource, work: str) -> DataFrame:
    """Append each history id once, whatever the batch boundaries and restarts.

    Seen ids live in the stream's state store; the file sink commits each batch once.
    """
    out = f"{work}/dedup"
    stream = source.read(spark, STATUS_HISTORY).dropDuplicates(["id"])
    _run(stream.writeStream.format("parquet").option("path", out).outputMode("append"),
         f"{work}/checkpoint")
    return spark.read.schema(STATUS_HISTORY).parquet(out).select(*HISTORY_COLUMNS)


def _changed_counts(counts: DataFrame, work: str, value: str) -> DataFrame:
    """Run a windowed count in update mode and return its present rows.

    Window state lives in the checkpoint. Each batch writes the counts it changed; of each key the
    newest batch's count is in force, so a replayed batch changes nothing.
    """
    spark, out = counts.sparkSession, f"{work}/counts"
    keys = [c for c in counts.columns if c != value]
    _run(counts.writeStream.outputMode("update").foreachBatch(_batch_writer(out, lambda b, _id: b)),
         f"{work}/checkpoint")
    return (_read_batches(spark, out, counts.schema).groupBy(*keys)
            .agg(F.max_by(value, "batch").alias(value)))


def streaming_hourly_health(spark: SparkSession, source: StreamSource, work: str) -> DataFrame:
    """Hourly counts of health values per environment from the history stream.

    Replayed ids are dropped within a 72-hour event-time watermark, so state stays bounded
    and rows up to 72 hours behind the newest seen still count.
    """
    entries = (source.read(spark, STATUS_HISTORY)
               .where(F.col("status").isNotNull() & F.col("date_created").isNotNull())
               .withWatermark("date_created", LATE_TOLERANCE)
               .dropDuplicatesWithinWatermark(["id"])
               .where(strict_json_object("status"))
               .select("date_created", F.explode(last_occurrences(object_entries("status"))).alias("e")))
    counts = (entries.groupBy(F.window("date_created", "1 hour").alias("hour"),
                              F.col("e.key").alias("environment"), F.col("e.value").alias("health"))
              .agg(F.count(F.lit(1)).alias("records"))
              .select(F.col("hour.start").alias("window_start"), "environment", "health", "records"))
    return _changed_counts(counts, work, "records")


def streaming_failure_counts(spark: SparkSession, source: StreamSource, work: str) -> DataFrame:
    """Failing deployment lookups per quarter hour, repeats counted once, 72 hours late allowed.

    State and stored counts are per request key, since a stream cannot count distinct keys.
    """
    failures = (source.read(spark, RESPONSES)
                .where(F.col("status_code") != 200)
                .withWatermark("fetched_at", LATE_TOLERANCE)
                .dropDuplicatesWithinWatermark(RESPONSE_COLUMNS))
    counts = (failures.groupBy(F.window("fetched_at", "15 minutes").alias("quarter"), "status_code",
                               "request_key")
              .agg(F.count(F.lit(1)).alias("responses"))
              .select(F.col("quarter.start").alias("window_start"), "status_code", "request_key",
                      "responses"))
    return (_changed_counts(counts, work, "responses").groupBy("window_start", "status_code")
            .agg(F.sum("responses").alias("responses"), F.count("request_key").alias("keys")))


# --- alerts --------------------------------------------------------------------------------

def _day_summary(records: DataFrame) -> DataFrame:
    """Per service and day: its first and last record, and the alerts between its own records."""
    ordered = records.withColumn("records", F.array_sort("records"))
    turned = F.filter("records", lambda r, i: (r["prod"] == "degraded") & (i > 0) & (
        F.get("records", F.greatest(i - 1, F.lit(0)))["prod"] == "healthy"))
    return ordered.select("service_id", "day", F.struct(
        F.get("records", F.lit(0)).alias("first"), F.element_at("records", -1).alias("last"),
        turned.alias("alerts")).alias("summary"))


def _alerts_of_days(days: DataFrame) -> DataFrame:
    """Alerts within days, and between the last record of a day and the first of the next one.

    ``days`` may hold several summaries of a service's day; that of the newest batch counts. A service
    has one row per day on which it was recorded, so its window is bounded by time.
    """
    current = days.groupBy("service_id", "day").agg(F.max_by("summary", "batch").alias("s"))
    before = F.lag("s.last.prod").over(Window.partitionBy("service_id").orderBy("day"))
    across = F.when((before == "healthy") & (F.col("s.first.prod") == "degraded"), F.array("s.first"))
    return (current.select("service_id", "s", across.alias("across"))
            .select("service_id", F.inline(F.concat("s.alerts", F.coalesce("across", F.array()))))
            .select("service_id", "id", "date_created"))


def streaming_status_alerts(spark: SparkSession, source: StreamSource, work: str) -> DataFrame:
    """Healthy-to-degraded turns of production health, from the history stream.

    The state holds each service's production records by day, since a late row may fall between
    any two of them; a service with much of the history has its days spread over many tasks. A batch
    reads the state of the days it touches and writes their summaries. Alerts not logged before are
    added to ``<work>/alerts``, so each is emitted once; one that a late row undoes stays in that log,
    but not in the result, which equals that of the whole sequence.
    """
    summaries, log = f"{work}/days", f"{work}/alerts"
    record = "struct<date_created: timestamp, id: string, prod: string>"
    day_schema = StructType([
        StructField("service_id", LongType()), StructField("day", DateType()),
        StructField("summary", StructType.fromDDL(
            f"first {record}, last {record}, alerts array<{record}>"))])
    alert_schema = StructType([f for f in STATUS_HISTORY.fields
                               if f.name in ("service_id", "id", "date_created")])

    def write(batch: DataFrame, batch_id: int) -> None:
        _day_summary(batch).write.mode("overwrite").parquet(f"{summaries}/batch={batch_id}")
        known = _read_batches(spark, summaries, day_schema).where(F.col("batch") <= batch_id)
        touched = known.where(F.col("batch") == batch_id).select("service_id").distinct()
        own = known.join(touched, known["service_id"].eqNullSafe(touched["service_id"]), "left_semi")
        logged = _read_batches(spark, log, alert_schema).where(F.col("batch") < batch_id)
        (_alerts_of_days(own).join(logged.select("id"), "id", "left_anti")
         .select("service_id", "id", "date_created").write.mode("overwrite").parquet(f"{log}/batch={batch_id}"))

    timed = source.read(spark, STATUS_HISTORY).where(
        F.col("status").isNotNull() & F.col("date_created").isNotNull())
    by_day = (with_prod(timed).groupBy("service_id", F.to_date("date_created").alias("day"))
              .agg(F.collect_set(F.struct("date_created", "id", "prod")).alias("records")))
    _run(by_day.writeStream.outputMode("update").foreachBatch(write), f"{work}/checkpoint")
    return _alerts_of_days(_read_batches(spark, summaries, day_schema))


# --- language breakdowns ---------------------------------------------------------------------

def incremental_language_sync(spark: SparkSession, source: StreamSource, catalog: DataFrame,
                              work: str) -> DataFrame:
    """Current language breakdowns from the language response stream.

    Each batch stores its chosen response per key (a partial aggregate) and quarantines
    successful bodies that are not valid JSON; the chosen response per key over all batches
    decides, so a late older response changes nothing and batch boundaries do not matter.
    """
    chosen_root = f"{work}/chosen"
    quarantine = f"{work}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        latest_responses(batch).write.mode("overwrite").parquet(f"{chosen_root}/batch={batch_id}")
        response_validation(batch).write.mode("overwrite").parquet(
            f"{quarantine}/batch={batch_id}")

    _run(source.read(spark, RESPONSES).writeStream.foreachBatch(write), f"{work}/checkpoint")
    chosen = latest_responses(_read_batches(spark, chosen_root, RESPONSES).select(*RESPONSE_COLUMNS))
    good = normalised(chosen).where(qualifies()).select("request_key", "languages", "fetched_at")
    return (with_language_key(catalog).join(good, "request_key")
            .select("service_id", "languages", "fetched_at"))

"""The status history: de-duplication, typed views and per-service sequences.

A status document is a JSON object of environment to health, stored as text. Records are
history rows with a status and a time; the sequence of a service orders its records by
``date_created`` then ``id``. One service may own a large share of the history, so nothing
here runs a window over a whole service: sequences use ``previous_in_sequence``, and
per-service aggregates aggregate partially before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsync.functions.json_text import (
    last_values, object_entries, object_last_values, strict_json_object,
)
from fleetsync.operators.distribute import (
    by_length, carry_forward, previous_in_sequence, with_columns_once,
)

HISTORY_COLUMNS = ["id", "service_id", "status", "date_created"]
PROD = "prod"
UNKNOWN = "unknown"


def history_dedup(history: DataFrame) -> DataFrame:
    """One row per distinct id; rows that share an id are copies, so any one is kept."""
    return history.dropDuplicates(["id"]).select(*HISTORY_COLUMNS)


def _timed(history: DataFrame, dedup: bool) -> DataFrame:
    rows = history_dedup(history) if dedup else history.select(*HISTORY_COLUMNS)
    return rows.where(F.col("status").isNotNull() & F.col("date_created").isNotNull())


def records(history: DataFrame, dedup: bool = True) -> DataFrame:
    """De-duplicated rows with a status that is a JSON object and a time, with a ``health`` map.

    ``health`` maps each environment key to the value written last under it. With
    ``dedup=False`` replayed copies stay, for callers that drop them after a sort anyway.
    """
    return _with_health(_timed(history, dedup))


def with_prod(rows: DataFrame, environment: str = PROD) -> DataFrame:
    """Rows whose status is a JSON object holding a value for ``environment``, as ``prod``.

    The value is read from the same parse that checks the document, keeping the last
    occurrence of a repeated key, without building the whole map.
    """
    value = F.try_variant_get(F.try_parse_json("status"), f"$['{environment}']", "string")
    return (with_columns_once(rows, {"prod": F.when(strict_json_object("status"), value)})
            .where(F.col("prod").isNotNull())
            .select("id", "service_id", "date_created", "prod"))


def prod_records(history: DataFrame, environment: str = PROD, dedup: bool = True) -> DataFrame:
    """Records that carry a value for ``environment``, with it as ``prod``."""
    return with_prod(_timed(history, dedup), environment)


def _with_health(rows: DataFrame) -> DataFrame:
    return (with_columns_once(rows, {"health": object_last_values("status")})
            .where(F.col("health").isNotNull()))


def _sequence_without_copies(rows: DataFrame, values: list[str]) -> DataFrame:
    """``previous_in_sequence`` over records that may hold replayed copies, then without them.

    Copies share service, time and id, so they sort next to each other: a row whose predecessor has
    its id is a copy and is dropped, and the row after a pair sees the copy's values, which are the
    original's. This spares the history a separate shuffle by id.
    """
    wanted = values if "id" in values else [*values, "id"]
    seq = previous_in_sequence(rows, "service_id", ["date_created", "id"], wanted)
    seq = seq.where(~F.col("prev_id").eqNullSafe(F.col("id")))
    return seq if "id" in values else seq.drop("prev_id")


def history_retention(history: DataFrame, keep_days: int = 30) -> DataFrame:
    """The de-duplicated history with ``kept``: whether a row stays or goes to the archive.

    Rows of the last ``keep_days`` times 24 hours stay. Of older ones those stay that changed their
    service's status text, its first one included, so the newest status at any moment stays the same.
    Copies are dropped after the sequence sort, as they sit side by side there; only rows without a
    status or time, which belong to no sequence, are de-duplicated by id.
    """
    cutoff = history.agg((F.max("date_created") - F.make_dt_interval(days=F.lit(keep_days))).alias("cutoff"))
    recent = F.coalesce(F.col("date_created") >= F.col("cutoff"), F.lit(False))
    changed = ~F.col("status").eqNullSafe(F.col("prev_status"))
    timed = _sequence_without_copies(_timed(history, dedup=False), ["status"]).crossJoin(F.broadcast(cutoff))
    others = history_dedup(history.where(F.col("status").isNull() | F.col("date_created").isNull()))
    return timed.select(*HISTORY_COLUMNS, (recent | changed).alias("kept")).unionByName(
        others.crossJoin(F.broadcast(cutoff)).select(*HISTORY_COLUMNS, recent.alias("kept")))


def last_known_health(history: DataFrame) -> DataFrame:
    """The de-duplicated history with ``unknown`` replaced by the health last known before it.

    Failed lookups are recorded as unknown. Each such value takes the health that the service's nearest
    earlier record with another one has under the same key; where there is none it stays. The rest of
    the text, key order and repeats included, is unchanged, and so are rows that lack a value or whose
    status is not a JSON object. Documents are flat, their keys written without needless escapes.
    """
    complete = " and ".join(f"{c} is not null" for c in HISTORY_COLUMNS)
    return by_length(history.select(*HISTORY_COLUMNS).where(complete), "service_id", _last_known).unionByName(
        history_dedup(history.where(f"not ({complete})")))


def _last_known(rows: DataFrame, long: bool) -> DataFrame:
    """:func:`last_known_health` of complete rows; copies of a record end up in one group."""
    parsed = with_columns_once(rows, {"entries": F.when(strict_json_object("status"), object_entries("status"))})
    keys = lambda entries: F.transform(entries, lambda e: e["key"])
    parsed = parsed.select(
        *HISTORY_COLUMNS,
        F.array_distinct(keys(F.filter("entries", lambda e: e["value"] == UNKNOWN))).alias("asked"),
        F.filter(F.map_entries(last_values("entries")), lambda e: e["value"] != UNKNOWN).alias("told"))
    # What the next record tells without asking need not be carried past it.
    following = Window.partitionBy("service_id").orderBy("date_created", "id")
    renewed = F.array().cast("array<string>") if long else F.lead(F.array_except(keys("told"), "asked")).over(following)
    parsed = parsed.withColumn("renewed", F.coalesce(renewed, F.array().cast("array<string>")))

    def move(turn, environment=None, known=None):
        return F.struct(F.lit(environment).cast("string").alias("environment"), F.lit(turn).alias("turn"),
                        F.lit(known).cast("string").alias("known"))

    # A record asks before it tells, so that a key it repeats is not answered by the record itself.
    asks = F.transform("asked", lambda key: move(0, key))
    tells = F.transform(F.filter("told", lambda e: ~F.array_contains("renewed", e["key"])),
                        lambda e: move(1, e["key"], e["value"]))
    text = F.array(move(2))
    moves = (parsed.select("id", "service_id", "date_created", "status",
                           F.inline(F.coalesce(F.concat(text, asks, tells), text)))
             .withColumn("status", F.when(F.col("turn") == 2, F.col("status"))))
    order = ["date_created", "id", "turn"]
    if long:
        carried = carry_forward(moves.withColumn("place", F.struct("service_id", "environment")), "place", order,
                                "known", "health")
    else:
        upto = Window.partitionBy("service_id", "environment").orderBy(*order)
        carried = moves.withColumn("health", F.last("known", ignorenulls=True).over(
            upto.rowsBetween(Window.unboundedPreceding, 0)))
    record = Window.partitionBy("service_id", "date_created", "id").orderBy(F.desc("turn"))
    answer = F.when((F.col("turn") == 0) & F.col("health").isNotNull(), F.struct("environment", "health"))
    answers = F.collect_list(answer).over(record.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))

    def answered(text, answer):
        key = F.concat(F.lit(r'("\Q'), F.replace(answer["environment"], F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                       F.lit(r'\E"\s*:\s*)"unknown"'))
        health = F.regexp_replace(answer["health"], r"([\\$])", r"\\$1")
        return F.regexp_replace(text, key, F.concat(F.lit('$1"'), health, F.lit('"')))

    return (carried.withColumns({"answers": answers, "copy": F.row_number().over(record)}).where("copy = 1")
            .withColumn("status", F.aggregate("answers", F.col("status"), answered)).select(*HISTORY_COLUMNS))


def status_history_explode(history: DataFrame) -> DataFrame:
    """One row per record and key, in key order; a repeated key gives one row per occurrence."""
    dedup = history_dedup(history)
    entries = F.when(F.col("status").isNotNull() & strict_json_object("status"),
                     object_entries("status"))
    return (dedup.select("id", "service_id", "date_created",
                         F.posexplode(entries).alias("pos", "e"))
            .select("id", "service_id", "date_created", F.col("pos").cast("int").alias("pos"),
                    F.col("e.key").alias("environment"), F.col("e.value").alias("health")))


def health_entries(history: DataFrame) -> DataFrame:
    """One row per record and distinct key, with the value written last under it."""
    return (records(history)
            .select("id", "service_id", "date_created",
                    F.explode("health").alias("environment", "health")))


def newest_status(history: DataFrame) -> DataFrame:
    """Per service id, the status of its newest row (greatest time, then greatest id).

    Rows with a NULL status or time are skipped; late rows never replace newer ones.
    """
    rows = history.where(F.col("status").isNotNull() & F.col("date_created").isNotNull())
    return (rows.groupBy("service_id")
            .agg(F.max(F.struct("date_created", "id", "status")).alias("_n"))
            .select("service_id", F.col("_n.status").alias("status"),
                    F.col("_n.date_created").alias("date_created")))


def status_transitions(history: DataFrame) -> DataFrame:
    """Every record whose status text differs from the service's previous record."""
    rows = records(history, dedup=False).select("id", "service_id", "date_created", "status")
    seq = _sequence_without_copies(rows, ["status"])
    return (seq.where(F.col("prev_status").isNotNull()
                      & (F.col("prev_status") != F.col("status")))
            .select("service_id", "id", "date_created",
                    F.col("prev_status").alias("previous"), "status"))


def _prod_sequence(history: DataFrame, environment: str = PROD) -> DataFrame:
    return _sequence_without_copies(prod_records(history, environment, dedup=False),
                                    ["prod", "id", "date_created"])


def health_markov_transitions(history: DataFrame) -> DataFrame:
    """Counts and shares of moves of production health between consecutive records."""
    seq = _prod_sequence(history).where(F.col("prev_id").isNotNull())
    counts = (seq.groupBy(F.col("prev_prod").alias("from_health"),
                          F.col("prod").alias("to_health"))
              .agg(F.count(F.lit(1)).alias("n")))
    total = Window.partitionBy("from_health")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(total))


def flapping_services(history: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` services whose production value changed most often (ties: smaller id)."""
    changed = F.coalesce(F.col("prod") != F.col("prev_prod"), F.lit(False))
    changes = (_prod_sequence(history).groupBy("service_id")
               .agg(F.count_if(changed).alias("changes")))
    ranked = changes.orderBy(F.col("changes").desc(), F.col("service_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("service_id")))
    return ranked.withColumn("rank", rank.cast("int"))


def degraded_episodes(history: DataFrame, environment: str = PROD) -> DataFrame:
    """Maximal runs of degraded records of an environment, with start, end and length."""
    return by_length(_timed(history, dedup=False), "service_id",
                     lambda rows, long: episodes_of(rows, [environment], long),
                     lambda rows: with_degraded(rows, [environment])).drop("environment")


def with_degraded(rows: DataFrame, environments: list[str]) -> DataFrame:
    """Records with ``degraded``: for each of ``environments`` whether it was, NULL without a value."""
    parsed = with_columns_once(rows, {"document": F.when(strict_json_object("status"), F.try_parse_json("status"))})
    values = [F.try_variant_get("document", f"$['{name}']", "string") == "degraded" for name in environments]
    return parsed.select("service_id", "id", "date_created", F.array(*values).alias("degraded"))


def episodes_of(rows: DataFrame, environments: list[str], long: bool) -> DataFrame:
    """Degraded episodes in each of ``environments``, from rows of :func:`with_degraded` by length.

    A run starts at a degraded record whose predecessor is not degraded; the start is carried
    forward along the sequence, so every degraded record and the record that ends the run
    (the first non-degraded one after it) know which run they belong to.
    """
    values = F.array(*[F.struct(F.lit(name).alias("environment"), F.col("degraded")[i].alias("_deg"))
                       for i, name in enumerate(environments)])
    each = rows.select("service_id", "id", "date_created", F.inline(values)).where(F.col("_deg").isNotNull())
    order = ["date_created", "id"]
    if long:
        each = each.withColumn("_place", F.struct("service_id", "environment"))
        seq = previous_in_sequence(each, "_place", order, ["_deg", "id"])
    else:
        place = Window.partitionBy("service_id", "environment").orderBy(*order)
        seq = each.withColumns({"prev__deg": F.lag("_deg").over(place), "prev_id": F.lag("id").over(place)})
    # Copies of a record stand side by side.
    seq = (seq.where(~F.col("prev_id").eqNullSafe(F.col("id")))
           .withColumn("_pdeg", F.coalesce("prev__deg", F.lit(False))).where(F.col("_deg") | F.col("_pdeg"))
           .withColumn("_start", F.when(F.col("_deg") & ~F.col("_pdeg"), F.struct(*order))))
    if long:
        runs = carry_forward(seq, "_place", order, "_start", "_run")
    else:
        runs = seq.withColumn("_run", F.last("_start", ignorenulls=True).over(
            place.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("service_id", "environment", "_run")
            .agg(F.max(F.when(~F.col("_deg"), F.col("date_created"))).alias("ended_at"),
                 F.count_if("_deg").alias("records"))
            .select("service_id", "environment", F.col("_run.date_created").alias("started_at"), "ended_at",
                    "records"))


def recovery_times(history: DataFrame) -> DataFrame:
    """Per service with a degraded production episode: how often and how fast it recovered.

    ``episodes`` counts the episodes, ``recovered`` those that ended; the mean and longest
    time to recover are over ended episodes, in hours; ``open_since`` is the start of an
    episode still running at the end of the history. One aggregate per service, combined
    partially before its shuffle.
    """
    hours = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 3.6e9
    return (degraded_episodes(history).groupBy("service_id")
            .agg(F.count(F.lit(1)).alias("episodes"), F.count("ended_at").alias("recovered"),
                 F.avg(hours).alias("mean_hours_to_recover"), F.max(hours).alias("longest_hours"),
                 F.max(F.when(F.col("ended_at").isNull(), F.col("started_at")))
                 .alias("open_since")))


def service_availability(history: DataFrame) -> DataFrame:
    """Per service, the share of records with a production value in which it was healthy."""
    recs = prod_records(history)
    return (recs.groupBy("service_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("prod") == "healthy", True)).alias("healthy"))
            .withColumn("availability", F.col("healthy") / F.col("records")))


def hourly_health_counts(history: DataFrame) -> DataFrame:
    """Occurrences of each health value per UTC hour and environment key."""
    entries = health_entries(history)
    return (entries.groupBy(F.date_trunc("hour", "date_created").alias("window_start"),
                            "environment", "health")
            .agg(F.count(F.lit(1)).alias("records")))


def history_gaps(history: DataFrame, hours: float = 6.0) -> DataFrame:
    """Consecutive records of a service more than ``hours`` apart."""
    rows = records(history, dedup=False).select("id", "service_id", "date_created")
    seq = _sequence_without_copies(rows, ["date_created"])
    diff = (F.unix_micros("date_created") - F.unix_micros("prev_date_created")) / 3.6e9
    return (seq.where(F.col("prev_date_created").isNotNull())
            .withColumn("hours", diff)
            .where(F.col("hours") > hours)
            .select("service_id", F.col("prev_date_created").alias("gap_start"),
                    F.col("date_created").alias("gap_end"), "hours"))


def daily_distinct_services(history: DataFrame) -> DataFrame:
    """Per UTC day, distinct services recorded and those degraded under any key.

    A record without a service id marks its day but counts as no service.
    """
    recs = records(history).withColumn("day", F.to_date("date_created")).withColumn(
        "_degraded", F.exists(F.map_values("health"), lambda v: v == "degraded"))
    per_service = (recs.groupBy("day", "service_id")
                   .agg(F.max(F.col("_degraded").cast("int")).alias("_d")))
    known = F.col("service_id").isNotNull()
    return (per_service.groupBy("day")
            .agg(F.count("service_id").alias("services"),
                 F.coalesce(F.sum(F.when(known, F.col("_d"))), F.lit(0)).cast("long")
                 .alias("degraded_services")))


def daily_status_snapshot(history: DataFrame) -> DataFrame:
    """Each service's status at the end of every UTC day from its first record to the last day.

    Per service and day the newest record is found by a partial aggregate; the days are
    then filled forward. A service contributes one row per day of the history's span,
    a bound set by time, not by its number of records.
    """
    rows = (history_dedup(history)
            .where(F.col("status").isNotNull() & F.col("date_created").isNotNull())
            .withColumn("day", F.to_date("date_created")))
    daily = (rows.groupBy("service_id", "day")
             .agg(F.max(F.struct("date_created", "id", "status")).alias("_n")))
    last_day = rows.agg(F.max("day").alias("_last_day"))
    spans = (daily.groupBy("service_id").agg(F.min("day").alias("_first_day"))
             .crossJoin(F.broadcast(last_day))
             .select("service_id", F.explode(F.sequence("_first_day", "_last_day")).alias("day")))
    same = (spans["service_id"].eqNullSafe(daily["service_id"])) & (spans["day"] == daily["day"])
    filled = spans.join(daily, same, "left").select(spans["service_id"], spans["day"], "_n")
    upto = Window.partitionBy("service_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0)
    filled = filled.withColumn("_n", F.last("_n", ignorenulls=True).over(upto))
    return filled.select("service_id", "day", F.col("_n.status").alias("status"),
                         F.col("_n.date_created").alias("as_of"))


def orphan_history(history: DataFrame, services: DataFrame) -> DataFrame:
    """History rows (de-duplicated) whose service id is not a services id; NULL is its own group."""
    ids = services.select(F.col("id").alias("service_id"))
    orphans = history_dedup(history).join(ids, "service_id", "left_anti")
    return (orphans.groupBy("service_id")
            .agg(F.count(F.lit(1)).alias("records"), F.min("date_created").alias("first_at"),
                 F.max("date_created").alias("last_at")))


def status_reconciliation(services: DataFrame, history: DataFrame) -> DataFrame:
    """Services whose stored status differs from the newest status in their history."""
    newest = newest_status(history).select(
        "service_id", F.col("status").alias("newest"), F.col("date_created").alias("newest_at"))
    stored = services.select(F.col("id").alias("service_id"), F.col("status").alias("stored"))
    return (stored.join(newest, "service_id")
            .where(~F.col("stored").eqNullSafe(F.col("newest")))
            .select("service_id", "stored", "newest", "newest_at"))


def healthy_to_degraded_alerts(history: DataFrame) -> DataFrame:
    """Records whose production value is degraded right after a healthy one."""
    seq = _prod_sequence(history)
    return (seq.where((F.col("prod") == "degraded") & (F.col("prev_prod") == "healthy"))
            .select("service_id", "id", "date_created"))

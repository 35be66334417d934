"""Models over the history and the breakdowns: risk of degradation, clusters, long-run health."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsync.operators.distribute import materialize
from fleetsync.operators.history import _prod_sequence

DEFAULT_TRAIN_END = dt.datetime(2026, 12, 17, tzinfo=dt.timezone.utc)
# Pseudo-count that pulls the degraded rate of a rarely seen service toward the fleet's.
SMOOTHING = 20.0


def risk_features(history: DataFrame) -> DataFrame:
    """Per record with a production value: that value, the previous one, and the label.

    The label is 1.0 when the service's next record with a production value is degraded,
    0.0 otherwise, NULL for a service's last record. The next record is found by joining
    each record to the record whose predecessor it is: a one-to-one join on id.
    """
    seq = _prod_sequence(history)
    successors = seq.where(F.col("prev_id").isNotNull()).select(
        F.col("prev_id").alias("id"), F.col("prod").alias("next_prod"))
    return (seq.join(successors, "id", "left")
            .withColumn("label", (F.col("next_prod") == "degraded").cast("double"))
            .withColumn("prev_prod", F.coalesce("prev_prod", F.lit("none")))
            .select("id", "service_id", "date_created", "prod", "prev_prod", "label"))


def labelled_features(history: DataFrame) -> DataFrame:
    """The labelled records of :func:`risk_features`, materialised once.

    Fitting reads its input many times (indexing, target encoding, every optimiser pass)
    and scoring reads it again, so the sequence is computed once and written to the shared
    folder, which also cuts its lineage.
    """
    return materialize(risk_features(history).where(F.col("label").isNotNull()), "risk_features")


def _service_rates(train: DataFrame) -> DataFrame:
    """Smoothed share of degraded next records per service and current value, from training rows."""
    fleet = train.groupBy("prod").agg(F.avg("label").alias("_fleet"))
    per = (train.groupBy("service_id", "prod")
           .agg(F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n")))
    return (per.join(F.broadcast(fleet), "prod")
            .select("service_id", "prod",
                    ((F.col("_pos") + SMOOTHING * F.col("_fleet")) / (F.col("_n") + SMOOTHING))
                    .alias("service_rate")))


def _with_rates(rows: DataFrame, rates: DataFrame, fleet: DataFrame) -> DataFrame:
    return (rows.join(rates, ["service_id", "prod"], "left")
            .join(F.broadcast(fleet), "prod", "left")
            .withColumn("service_rate", F.coalesce("service_rate", "_fleet", F.lit(0.0)))
            .drop("_fleet"))


def fit_risk_model(feats: DataFrame, train_end: dt.datetime = DEFAULT_TRAIN_END,
                   model_path: str | None = None):
    """Fit the degradation-risk model on the labelled records (of
    :func:`labelled_features`) before ``train_end``.

    Features: the current and previous production value (one-hot) and the service's
    smoothed rate of degraded successors for its current value, a target encoding learned
    from training rows only. Returns the fitted model and the per-service rates; both
    are saved under ``model_path`` when given, which must not exist yet.
    """
    cutoff = F.lit(train_end).cast("timestamp")
    train = feats.where(F.col("date_created") < cutoff)
    rates = _service_rates(train)
    fleet = train.groupBy("prod").agg(F.avg("label").alias("_fleet"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["prod", "prev_prod"], outputCols=["_prod_i", "_prev_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_prod_i", "_prev_i"], outputCols=["_prod_v", "_prev_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["_prod_v", "_prev_v", "service_rate"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
    ])
    model = pipeline.fit(_with_rates(train, rates, fleet))
    if model_path:
        model.write().save(f"{model_path}/model")
        rates.write.mode("errorifexists").parquet(f"{model_path}/service_rates")
        fleet.write.mode("errorifexists").parquet(f"{model_path}/fleet_rates")
    return model, rates, fleet


def load_risk_model(spark: SparkSession, model_path: str):
    """The model and rates that :func:`fit_risk_model` saved, as :func:`score_risk` takes them."""
    return (PipelineModel.load(f"{model_path}/model"),
            spark.read.parquet(f"{model_path}/service_rates"),
            spark.read.parquet(f"{model_path}/fleet_rates"))


def score_risk(feats: DataFrame, model: PipelineModel, rates: DataFrame, fleet: DataFrame,
               since: dt.datetime = DEFAULT_TRAIN_END) -> DataFrame:
    """``p_degraded`` for every labelled record (of :func:`labelled_features`) from ``since`` on."""
    recent = feats.where(F.col("date_created") >= F.lit(since).cast("timestamp"))
    scored = model.transform(_with_rates(recent, rates, fleet))
    return scored.select("id", vector_to_array("probability")[1].alias("p_degraded"))


def language_clusters(exploded: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means over each service's language mix (shares normalised to sum 1).

    Languages are indexed, each service's breakdown becomes a dense vector over the
    indexed languages, and Spark ML's k-means groups them. Output: service_id, cluster,
    and the cluster's most used language.
    """
    rows = materialize(exploded.where(F.col("share").isNotNull() & (F.col("share") > 0))
                       .select("service_id", "language", "share"), "language_rows")
    langs = (rows.groupBy("language").agg(F.count(F.lit(1)).alias("_u"))
             .withColumn("_idx", F.row_number().over(
                 Window.orderBy(F.col("_u").desc(), "language")) - 1))
    width = langs.count()
    if width == 0:
        return rows.select("service_id", F.lit(0).alias("cluster"),
                           F.lit(None).cast("string").alias("main_language")).limit(0)
    indexed = rows.join(langs.select("language", "_idx"), "language")
    per = (indexed.groupBy("service_id")
           .agg(F.map_from_entries(F.collect_list(F.struct("_idx", "share"))).alias("_m"),
                F.sum("share").alias("_t")))
    dense = per.select("service_id", array_to_vector(F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)) / F.col("_t"))).alias("features"))
    dense = materialize(dense, "language_vectors")
    n = dense.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(dense)
    assigned = model.transform(dense).select("service_id", F.col("cluster").cast("int"))
    mains = (assigned.join(indexed, "service_id").groupBy("cluster", "language")
             .agg(F.count(F.lit(1)).alias("_c"))
             .groupBy("cluster").agg(F.max_by("language", "_c").alias("main_language")))
    return assigned.join(F.broadcast(mains), "cluster", "left").select(
        "service_id", "cluster", "main_language")


def stationary_distribution(transitions: DataFrame, tolerance: float = 1e-12,
                            max_doublings: int = 40) -> DataFrame:
    """The fixed point of ``p = p · M`` for the transition shares, reached from uniform.

    Averaging M with staying put keeps the fixed point and makes periodic chains converge. The
    matrix is squared until the distribution rests, so 2^n steps take n joins.
    """
    moves = transitions.select(F.col("from_health").alias("f"), F.col("to_health").alias("t"),
                               (F.col("share") / 2).alias("w"))
    states = moves.select(F.col("f").alias("t")).distinct()
    stay = states.select(F.col("t").alias("f"), "t", F.lit(0.5).alias("w"))
    power = materialize(moves.join(states, "t", "left_semi").unionByName(stay)
                        .groupBy("f", "t").agg(F.sum("w").alias("w")), "transition_power")

    def distribution(matrix: DataFrame) -> DataFrame:
        total = matrix.agg(F.sum("w").alias("total"))
        return (matrix.groupBy("t").agg(F.sum("w").alias("w")).crossJoin(total)
                .select("t", (F.col("w") / F.col("total")).alias("p")))

    for _ in range(max_doublings):
        left, right = power.withColumnRenamed("t", "k"), power.select(
            F.col("f").alias("k"), "t", F.col("w").alias("w2"))
        squared = left.join(right, "k").groupBy("f", "t").agg(F.sum(F.col("w") * F.col("w2")).alias("w"))
        # Probability that leaves the states seen shrinks all weights alike; only ratios matter.
        top = squared.agg(F.max("w").alias("top"))
        new = materialize(squared.crossJoin(top).select("f", "t", (F.col("w") / F.col("top")).alias("w")),
                          "transition_power")
        moved = (distribution(power).withColumnRenamed("p", "before").join(distribution(new), "t")
                 .agg(F.max(F.abs(F.col("p") - F.col("before")))).first()[0])
        power = new
        if moved is None or moved <= tolerance:
            return distribution(power).select(F.col("t").alias("health"), F.col("p").alias("share"))
    raise ValueError(f"the distribution still moves by {moved} after 2^{max_doublings} steps")

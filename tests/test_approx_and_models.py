"""Approximate and learned jobs, checked against exact forms and their stated tolerances."""

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fleetsync.operators import history as HI
from fleetsync.operators import models as MO
from fleetsync.plans import jobs
from fleetsync.sources.tables import load


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_approx_distinct_services_within_five_percent(spark, root):
    exact = {r.day: r.services for r in jobs.daily_distinct_services(spark, root).collect()}
    approx = {r.day: r.approx_services
              for r in jobs.approx_daily_distinct_services(spark, root).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_of_rank(spark, root):
    shares = {}
    for r in jobs.languages_exploded(spark, root).where(F.col("share").isNotNull()).collect():
        shares.setdefault(r.language, []).append(r.share)
    got = jobs.approx_language_share_quantiles(spark, root).collect()
    assert {r.language for r in got} == set(shares)
    for r in got:
        vals = sorted(shares[r.language])
        n = len(vals)
        assert r.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in [(0.5, r.median), (0.9, r.p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters_bounds(spark, root):
    degraded = (HI.prod_records(load(spark, root).status_history)
                .where(F.col("prod") == "degraded"))
    counts = {r.service_id: r["count"] for r in degraded.groupBy("service_id").count().collect()}
    total = sum(counts.values())
    got = {r.service_id: r.degraded for r in jobs.approx_degraded_heavy_hitters(spark, root).collect()}
    for sid, n in counts.items():
        if n > 0.01 * total:
            assert sid in got
        if n < 0.005 * total:
            assert sid not in got
    for sid, est in got.items():
        assert abs(est - counts[sid]) <= 0.001 * total


def test_risk_model_ranks_degradation(spark, root):
    scored = jobs.degradation_risk_model(spark, root)
    labels = MO.labelled_features(load(spark, root).status_history).select("id", "label")
    joined = scored.join(labels, "id")
    assert scored.count() == joined.count() > 0
    assert scored.where((F.col("p_degraded") < 0) | (F.col("p_degraded") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_degraded",
                                        labelCol="label").evaluate(joined)
    assert auc >= 0.6


def test_stationary_distribution_is_a_fixed_point(spark, root):
    moves = [(r.from_health, r.to_health, r.share)
             for r in jobs.health_markov_transitions(spark, root).collect()]
    p = {r.health: r.share for r in jobs.health_stationary_distribution(spark, root).collect()}
    assert set(p) == {f for f, _, _ in moves}
    assert math.isclose(sum(p.values()), 1.0, abs_tol=1e-9)
    for state in p:
        inflow = sum(p[f] * s for f, t, s in moves if t == state)
        assert math.isclose(inflow, p[state], abs_tol=1e-9)


def test_language_clusters_assign_each_service_once(spark, root):
    got = jobs.language_clusters(spark, root)
    users = (jobs.languages_exploded(spark, root).where(F.col("share") > 0)
             .select("service_id").distinct())
    assert got.count() == got.select("service_id").distinct().count() == users.count()
    assert got.where((F.col("cluster") < 0) | (F.col("cluster") >= 8)).count() == 0


def test_partition_map_checks_every_service(spark, root):
    got = jobs.partition_map(spark, root)
    services = load(spark, root).services
    assert got.count() == services.count()
    assert got.where(F.col("status_valid")).count() <= services.where(
        F.col("status").isNotNull()).count()

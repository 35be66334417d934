"""Results do not depend on how many partitions the shuffles use.

Each job runs with adaptive execution off (so the partition counts are really used) under
two shuffle partition counts, and the two results must be the same multiset of rows.
"""

import os

import pytest

from fleetsync.plans import jobs

JOBS = ["status_documents", "language_records", "status_transitions", "degraded_episodes",
        "catalog_order", "keyed_update", "daily_status_snapshot"]


@pytest.mark.parametrize("job", JOBS)
def test_same_rows_for_any_partition_count(spark, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    results = []
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, getattr(jobs, job)(spark, root).collect()),
                                  key=repr))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]

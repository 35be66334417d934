"""Every job with a DuckDB statement returns the same rows as DuckDB on the stored tables."""

import os

import pytest

from fleetsync.oracles import ORACLE_SQL
from fleetsync.plans import jobs
from tests.compare import assert_same

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, job, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.exists(os.path.join(root, "services.parquet")):
        pytest.skip(f"no tables at {root}")
    df = getattr(jobs, job)(spark, root)
    assert_same(df, root, ORACLE_SQL[job])

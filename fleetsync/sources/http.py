"""Live lookups: one GET per distinct request key, with bounded concurrency, into a response log.

The request frame is cut to one row per request key before any call is made, then
hash-partitioned into ``concurrency`` parts; each part is one Python task that opens one
HTTP session and fetches its keys in turn. So the remote API sees at most ``concurrency``
requests in flight, and one request per distinct key whatever the number of catalog rows.

Every response is stamped with the time it arrived and written once to a snapshot, which all
later steps read: re-evaluating the plan (a retry, a second sink) must not call the API
again, and must see the same times. Tokens are read from the executor's environment by the
transport and never enter a column, a plan or a log.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from fleetsync.sources.snapshots import write_snapshot

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A transport takes a URL and returns (status code, body text).
Transport = Callable[[str], tuple[int, str]]
# Built once per task, so a task reuses one connection pool for all its keys.
TransportFactory = Callable[[], Transport]

RESPONSE_LOG = StructType([
    StructField("request_key", StringType()),
    StructField("status_code", IntegerType()),
    StructField("body", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("error", StringType()),
])

ON_ERROR = ("fail", "record")


def requests_transport(token_env: str | None = None, header: str = "Authorization",
                       scheme: str = "Bearer", timeout: float = 30.0) -> TransportFactory:
    """A factory of GET transports over one ``requests`` session per task.

    ``token_env`` names the environment variable holding the token on the executors; the
    header is ``<header>: <scheme> <token>``, or the bare token when ``scheme`` is empty
    (as for a ``PRIVATE-TOKEN`` header).
    """
    def factory() -> Transport:
        import requests

        session = requests.Session()
        if token_env:
            token = os.environ.get(token_env)
            if not token:
                raise RuntimeError(f"environment variable {token_env} is not set on the executor")
            session.headers[header] = f"{scheme} {token}".strip() if scheme else token

        def get(url: str) -> tuple[int, str]:
            response = session.get(url, timeout=timeout)
            return response.status_code, response.text
        return get
    return factory


def _fetch_partition(factory: TransportFactory, on_error: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = None
        for batch in batches:
            if transport is None:
                transport = factory()
            codes, bodies, times, errors = [], [], [], []
            for url in batch["url"]:
                try:
                    code, body = transport(url)
                    error = None
                except Exception as err:  # a connection error or a timeout
                    if on_error == "fail":
                        raise
                    code, body, error = None, None, f"{type(err).__name__}: {err}"
                codes.append(code)
                bodies.append(body)
                errors.append(error)
                times.append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
            yield pd.DataFrame({
                "request_key": batch["request_key"].to_numpy(),
                "status_code": pd.array(codes, dtype="Int32"),
                "body": pd.Series(bodies, dtype=object),
                "fetched_at": pd.to_datetime(pd.Series(times)),
                "error": pd.Series(errors, dtype=object),
            })
    return run


def fetch_responses(requests_df: DataFrame, url: Column, snapshot_path: str,
                    transport_factory: TransportFactory, concurrency: int = 3,
                    on_error: str = "fail", key: str = "request_key") -> DataFrame:
    """GET ``url`` once per distinct ``key`` and return the response log, staged once.

    ``concurrency`` bounds the calls in flight. With ``on_error="fail"`` a connection error
    fails the task (Spark retries it); with ``"record"`` it becomes a row with a NULL code
    and the message in ``error``, so one outage does not hide the other answers.
    """
    if concurrency < 1:
        raise ValueError(f"concurrency must be at least 1, got {concurrency}")
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    calls = (requests_df.select(F.col(key).alias("request_key"), url.alias("url"))
             .where(F.col("request_key").isNotNull() & F.col("url").isNotNull())
             .dropDuplicates(["request_key"])
             .repartition(concurrency, "request_key"))
    fetched = calls.mapInPandas(_fetch_partition(transport_factory, on_error), RESPONSE_LOG)
    return write_snapshot(fetched, snapshot_path)

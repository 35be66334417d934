"""Live forms of the two lookups: fetch from the remote APIs into a response log.

The log has the columns of the recorded response tables (plus ``error``), so everything
downstream (choice of response, health classes, compact language text) runs unchanged on
live or recorded answers. URL templates are parameters: ``{application}``,
``{service_type}``, ``{service_name}``, ``{environment}`` and ``{cluster}`` are filled with
the names as stored, unescaped; any other text (a host, a ``%2F`` separator) is kept as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.functions.keys import DEFAULT_CLUSTER, fill_template
from fleetsync.operators.catalog import environment_fanout, service_catalog, with_language_key
from fleetsync.sources.http import TransportFactory, fetch_responses, requests_transport
from fleetsync.sources.tables import Tables

# Path shapes of the two lookups; the caller puts the API's base URL in front.
LANGUAGE_PATH = "/projects/{application}%2F{service_type}%2F{service_name}/languages"
HEALTH_PATH = "/applications/{service_type}-{service_name}-{environment}-{cluster}"


def language_fetch_requests(catalog: DataFrame, url_template: str) -> DataFrame:
    """One row per distinct project with its request key and URL."""
    return with_language_key(catalog).select("request_key", fill_template(
        url_template, application="application", service_type="service_type",
        service_name="service_name").alias("url")).dropDuplicates(["request_key"])


def health_fetch_requests(catalog: DataFrame, environments: DataFrame, url_template: str,
                          cluster: str = DEFAULT_CLUSTER) -> DataFrame:
    """One row per distinct deployment key with its URL; services sharing type and name share it."""
    probes = environment_fanout(catalog, environments, cluster)
    return probes.select("request_key", fill_template(
        url_template, service_type="service_type", service_name="service_name",
        environment="environment", cluster="cluster").alias("url")).dropDuplicates(["request_key"])


def live_language_fetch(tables: Tables, base_url: str, snapshot_path: str,
                        transport_factory: TransportFactory | None = None,
                        concurrency: int = 3, on_error: str = "fail",
                        token_env: str | None = None) -> DataFrame:
    """Fetch every catalog project's language breakdown into a staged response log."""
    catalog = service_catalog(tables.services, tables.applications, tables.service_types)
    reqs = language_fetch_requests(catalog, base_url.rstrip("/") + LANGUAGE_PATH)
    factory = transport_factory or requests_transport(token_env, header="PRIVATE-TOKEN",
                                                      scheme="")
    return fetch_responses(reqs, F.col("url"), snapshot_path, factory, concurrency, on_error)


def live_health_fetch(tables: Tables, base_url: str, snapshot_path: str,
                      transport_factory: TransportFactory | None = None,
                      concurrency: int = 3, on_error: str = "fail",
                      token_env: str | None = None, cluster: str = DEFAULT_CLUSTER) -> DataFrame:
    """Fetch every deployment's health document into a staged response log."""
    catalog = service_catalog(tables.services, tables.applications, tables.service_types)
    reqs = health_fetch_requests(catalog, tables.environments,
                                 base_url.rstrip("/") + HEALTH_PATH, cluster)
    factory = transport_factory or requests_transport(token_env)
    return fetch_responses(reqs, F.col("url"), snapshot_path, factory, concurrency, on_error)

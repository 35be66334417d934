"""fleetsync: keep a catalog of software services enriched from REST API responses, on Spark.

The library joins the service catalog, fans services out over environments, looks up each
project's language breakdown and each deployment's health from recorded (or live) responses,
normalises the JSON, and applies the results as keyed updates of the services table and an
append-only status history, in batch or incrementally with Structured Streaming. On top of
the history and the stored breakdowns it offers fleet reports: transitions, episodes,
availability, language mixes and their approximate forms.
"""

__version__ = "0.1.0"

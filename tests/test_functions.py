"""Column functions: JSON validity and compact text, health classes, keys, ids and stamps."""

import datetime as dt
import re

from pyspark.sql import functions as F

from fleetsync.functions.health import health_class, health_raw
from fleetsync.functions.json_text import (
    compact_json_lower, compact_lower_text, object_last_values, strict_json_valid,
)
from fleetsync.functions.keys import (
    fill_template, health_request_key, iso_timestamp, language_request_key, record_id, run_stamp,
)


def test_compact_text_keeps_order_and_number_forms():
    assert compact_lower_text('{"Python": 66.69, "C#": 3.0}') == '{"python":66.69,"c#":3.0}'
    assert compact_lower_text('{"Go": 100, "Rust": 100.0, "C": 1.50}') == \
        '{"go":100,"rust":100.0,"c":1.5}'
    assert compact_lower_text('{"Ü": 1}') == '{"\\u00dc":1}'
    assert compact_lower_text(' [] ') == '[]'
    assert compact_lower_text('null') == 'null'
    assert compact_lower_text('{"a": 1') is None
    assert compact_lower_text('{"a": NaN}') is None
    assert compact_lower_text(None) is None


def test_strict_validity_rejects_trailing_text_and_single_quotes(spark):
    texts = ['{"a":1}', '  {"a":1}  ', '{"a":1} junk', "{'a':1}", '', '{"a":', '[1,2]',
             'null', '"text"', '{"a":1}{"b":2}', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(strict_json_valid("t").alias("v")).collect()]
    assert got == [True, True, False, False, False, False, True, True, True, False, False]


def test_compact_udf_matches_python(spark):
    texts = ['{"Python": 66.69, "C#": 3.0}', '{"Ü": 1, "é": 2.50}', '[]', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(compact_json_lower("t").alias("v")).collect()]
    assert got == [compact_lower_text(t) for t in texts]


def test_health_raw_and_class(spark):
    rows = [
        (200, '{"status":{"health":{"status":"Healthy"}}}', "Healthy", "healthy"),
        (200, '{"status":{"health":{"status":"Degraded"}}}', "Degraded", "degraded"),
        (200, '{"status":{"health":{"status":"Suspended"}}}', "Suspended", "degraded"),
        (200, '{"status":{"health":{"status":"Progressing"}}}', "Progressing", "degraded"),
        (200, '{"status":{"health":{"status":"Missing"}}}', "Missing", "degraded"),
        (200, '{"status":{"health":{"status":"healthy"}}}', "healthy", "unknown"),
        (200, '{"status":{"health":{"status":""}}}', "", "unknown"),
        (200, '{"status":{"health":{"status":3}}}', None, "unknown"),
        (200, '{"status":null}', None, "unknown"),
        (200, '{"status":{"health":null}}', None, "unknown"),
        (200, '[]', None, "unknown"),
        (200, '{"status":{"health":{"status":"Healthy"}}', None, "unknown"),
        (200, '{"spec":{"x":1},"status":{"resources":[{"health":{"status":"Degraded"}}],'
              '"health":{"status":"Healthy"}}}', "Healthy", "healthy"),
        (503, '{"status":{"health":{"status":"Healthy"}}}', None, "unknown"),
        (201, '{"status":{"health":{"status":"Healthy"}}}', None, "unknown"),
    ]
    df = spark.createDataFrame([(c, b) for c, b, _, _ in rows], "code int, body string")
    got = df.select(health_raw("code", "body").alias("raw")).withColumn(
        "health", health_class("raw")).collect()
    assert [(r.raw, r.health) for r in got] == [(raw, h) for _, _, raw, h in rows]


def test_repeated_keys_keep_the_last_value(spark):
    df = spark.createDataFrame([('{"dev":"healthy","prod":"unknown","prod":"degraded"}',),
                                ('{"a":1} x',), (None,)], "s string")
    got = [r.m for r in df.select(object_last_values("s").alias("m")).collect()]
    assert got[0] == {"dev": "healthy", "prod": "degraded"}
    assert got[1] is None and got[2] is None


def test_keys_templates_ids_and_stamps(spark):
    df = spark.createDataFrame([("Shop App", "web", "api ", "Staging", 7),
                                (None, "web", "api", "dev", 8)],
                               "app string, type string, name string, env string, sid long")
    ts = dt.datetime(2027, 1, 1, 5, 6, 7)
    rows = df.select(
        language_request_key("app", "type", "name").alias("lk"),
        health_request_key("type", "name", "env", F.lit("drc")).alias("hk"),
        fill_template("https://h/{a}%2F{t}%2F{n}/languages", a="app", t="type", n="name")
        .alias("url"),
        record_id("run-1", "sid").alias("id"), record_id("run-1", "sid").alias("id2"),
        record_id("run-2", "sid").alias("other"),
        iso_timestamp(F.lit(ts)).alias("iso"), run_stamp(F.lit(ts)).alias("stamp")).collect()
    assert rows[0].lk == "Shop App/web/api " and rows[1].lk is None
    assert rows[0].hk == "web-api -Staging-drc"
    assert rows[0].url == "https://h/Shop App%2Fweb%2Fapi /languages" and rows[1].url is None
    uuid4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(uuid4.match(r.id) for r in rows)
    assert rows[0].id == rows[0].id2 and rows[0].id != rows[0].other and rows[0].id != rows[1].id
    assert rows[0].iso == "2027-01-01T05:06:07.000000" and rows[0].stamp == "20270101050607"

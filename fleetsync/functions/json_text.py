"""JSON text: strict validity, compact re-serialisation and typed views.

Validity stays on the JVM. ``try_parse_json`` rejects single quotes, ``NaN``, trailing
commas, raw control characters and truncation, but stops reading after the first complete
value, so text such as ``{"a":1} junk`` would pass. Parsing the body once more inside
``[...]`` and inside ``{"k":...}`` closes that gap: any trailing text breaks at least one of
the two wrappers, whose closing brackets differ.

The stored text of a language breakdown must be byte-exact: keys in document order, numbers
in shortest round-trip form with integers kept integral, non-ASCII as backslash-u escapes,
then lower-cased. Spark's JSON writers print doubles and escape characters differently, so
that one step runs as an Arrow-batched pandas UDF, applied after the data has been cut down
to one chosen response per request key.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


# Ship this module's helpers to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_json_valid(text) -> Column:
    """True when ``text`` is exactly one JSON value (surrounding whitespace allowed)."""
    t = _col(text)
    return F.coalesce(
        F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"k":'), t, F.lit("}"))).isNotNull(),
        F.lit(False),
    )


def strict_json_object(text) -> Column:
    """True when ``text`` is exactly one valid JSON object."""
    t = _col(text)
    return strict_json_valid(t) & F.ltrim(t, F.lit(" \t\r\n")).startswith("{")


def _reject_constant(name):
    raise ValueError(f"not a JSON value: {name}")


def compact_lower_text(text: str | None) -> str | None:
    """Compact, ASCII-escaped, lower-cased JSON text of ``text``; None when not valid JSON."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return json.dumps(value, separators=(",", ":")).lower()


@pandas_udf(StringType())
def compact_json_lower(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`compact_lower_text` over an Arrow batch."""
    return texts.map(compact_lower_text, na_action="ignore").astype(object)


def json_string_lower(text: str | None) -> str | None:
    """A string as a lower-cased JSON string literal, escaped the same way as documents."""
    if text is None:
        return None
    return json.dumps(text).lower()


@pandas_udf(StringType())
def json_string_literal_lower(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`json_string_lower`, for small dimension columns such as environments."""
    return texts.map(json_string_lower, na_action="ignore").astype(object)


def object_entries(text) -> Column:
    """All key/value pairs of a JSON object in document order, repeats kept.

    Values are returned as text: strings unquoted, other values as their JSON text. The
    caller gates on :func:`strict_json_object`, since the lenient map reader also accepts
    single quotes and trailing text.
    """
    return F.map_entries(F.from_json(_col(text), "map<string,string>"))


def last_values(entries) -> Column:
    """A map of each key of an array of key/value entries to the value written last under it.

    ``map_from_entries`` under the session's ``LAST_WIN`` key policy keeps a repeated key at
    its first position with its last value, as a JSON reader that fills a dictionary would;
    it is a single compiled pass over the entries.
    """
    return F.map_from_entries(_col(entries))


def last_occurrences(entries) -> Column:
    """The entries with one per key, each holding the value written last under it."""
    return F.map_entries(last_values(entries))


def object_last_values(text) -> Column:
    """A map of key to the value written last under it; NULL unless ``text`` is a JSON object."""
    return F.when(strict_json_object(text), last_values(object_entries(text)))

"""Table functions for ``partition_map``: frames of a chunk in, frames out."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STORED_TEXT_CHECK_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("languages_valid", BooleanType()),
    StructField("status_valid", BooleanType()),
])


def _valid(text) -> bool:
    if text is None:
        return False
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def stored_text_check(frames: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Whether the texts in ``columns`` parse as JSON, as ``<column>_valid`` per ``id``."""
    for frame in frames:
        yield pd.DataFrame({"id": frame["id"],
                            **{f"{c}_valid": frame[c].map(_valid).astype(bool) for c in columns}})

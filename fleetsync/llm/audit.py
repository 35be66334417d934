"""Audit of text filters: what each one removes, in any order and as its fair share.

Which of five filters a document fails is all that matters, so a part of the corpus comes down to
counts for 32 sets of failed filters. In the removal game a coalition of filters is worth the
documents that fail at least one of them. The Hart-Mas-Colell potential of a coalition follows from
those one filter smaller; a filter's Shapley value is the potential of all filters minus that of all
but this one. Differences between coalitions tell what each step of an order removes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.common import join_groups, ship, stage, table

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
FEWEST_WORDS = 50
LEAST_DISTINCT_WORDS, MOST_CAPITALS = 65, 5  # in percent of words and of characters
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")
# Parts of the corpus reported on at once; each gives 600 rows.
PARTS_AT_ONCE = 100

REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failed_by_text(text: str) -> int:
    """Bits of the filters A to D that a text fails: short, repetitive, loud, with odd symbols."""
    raw = text.encode()
    words = raw.split()
    return ((len(words) < FEWEST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT_WORDS * len(words)) << 1
            | (100 * (len(raw) - len(raw.translate(None, CAPITALS))) > MOST_CAPITALS * len(text)) << 2
            | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3)


def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        yield batch.drop_columns(["text"]).append_column(
            "failed", pa.array(map(failed_by_text, texts), pa.int32())).append_column(
            "digest", pa.array([hashlib.sha256(text.encode()).digest() for text in texts], pa.binary()))


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part and set of failed filters, the number of documents, of good and of toxic ones.

    Filter E fails every document whose text one of a smaller ``doc_id`` has. Only a digest of each
    text is shuffled. Rows without a ``doc_id`` never fail it, nor do they make others fail.
    """
    found = stage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        examine, "doc_id long, part string, failed int, digest binary"), "examined")
    texts = stage(found.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("group_size")), "distinct_texts")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.when(F.col("doc_id") > F.col("first"), COPY).otherwise(0)
    return (join_groups(found, texts, "digest").withColumn("failed", F.col("failed").bitwiseOR(copy))
            .select("doc_id", "part", "failed").join(marks, "doc_id", "left").groupBy("part", "failed")
            .agg(F.count("*").alias("documents"), F.count_if(F.col("good") == 1).alias("good"),
                 F.count_if(F.col("toxic") == 1).alias("toxic")))


def removed_by(counts: np.ndarray) -> np.ndarray:
    """Documents failing any filter of each coalition, from counts (parts, sets of failed filters)."""
    sets = np.arange(ALL + 1)
    return counts @ ((sets[:, None] & sets) > 0)


def scaled_potentials(worth: np.ndarray) -> np.ndarray:
    """Potential of each coalition times the factorial of its size, which keeps it a whole number.

    The potential of n filters is their worth plus the potentials without each of them, over n.
    """
    out = np.zeros_like(worth)
    for coalition in range(1, ALL + 1):
        own = [1 << i for i in range(len(FILTERS)) if coalition >> i & 1]
        out[:, coalition] = factorial(len(own) - 1) * worth[:, coalition] + sum(
            out[:, coalition ^ one] for one in own)
    return out


def report(parts: list[str], counts: np.ndarray) -> pd.DataFrame:
    """Rows of ``REPORT`` from counts (documents, good, toxic; part; set of failed filters)."""
    worth, good, toxic = map(removed_by, counts)
    total, potential = counts[0].sum(axis=1), scaled_potentials(worth)
    out = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, nth in enumerate(order, 1):
            one, after = 1 << nth, before | 1 << nth
            removed = worth[:, after] - worth[:, before]
            out.append(pd.DataFrame({
                "part": parts, "filter_order": "".join(FILTERS[i] for i in order), "step": np.int32(step),
                "kept": total - worth[:, after], "removed": removed, "redundant": worth[:, one] - removed,
                "unique_fails": worth[:, ALL] - worth[:, ALL ^ one],
                "good_lost": good[:, after] - good[:, before], "toxic_lost": toxic[:, after] - toxic[:, before],
                "shapley": potential[:, ALL] - len(FILTERS) * potential[:, ALL ^ one]}))
            before = after
    return pd.concat(out)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every place of every order, per source; see ``REPORT``.

    ``docs`` has ``doc_id``, ``source`` and ``text`` (null: empty), ``labels`` has ``doc_id``, ``quality``
    and ``toxic`` (if repeated, 1 wins). ``shapley`` is the filter's removals summed over all 120 orders.
    Repeated rows count as often as they occur; an empty table has no part and gives no row.
    """
    cells = F.collect_list(F.struct("failed", "documents", "good", "toxic"))  # 32 at most

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PARTS_AT_ONCE):
                some = batch[start:start + PARTS_AT_ONCE]
                counts = np.zeros((3, len(some), ALL + 1), dtype=np.int64)
                for i, own in enumerate(some["cells"]):
                    for cell in own:
                        counts[:, i, cell["failed"]] = cell["documents"], cell["good"], cell["toxic"]
                yield report(some["part"].tolist(), counts)

    return failures(docs, labels).groupBy("part").agg(cells.alias("cells")).mapInPandas(run, REPORT)


def audited_filters(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the stored documents by source."""
    return audit_filters(table(spark, root, "documents"), table(spark, root, "labels"))


ship(__name__)

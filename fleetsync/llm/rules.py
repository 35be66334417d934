"""Quality rules learned as a decision list and run as one Spark expression.

Sequential covering: a rule is a conjunction of thresholds, grown on one part of the labelled
rows while it gets purer and pruned on the other; rows it covers leave, and the next rule is
learned from the rest. The list is readable, and Spark evaluates it without Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.common import ship, stage, table, text_bytes

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_upper", "n_loud"]
MIN_WORDS, REPEAT_PERCENT = 50, 50
# Labelled rows that the rules are learned from, at most: they are collected to the driver.
SAMPLE_ROWS = 50_000
MAX_RULES, MAX_TERMS, N_CUTS, MIN_PRECISION = 12, 4, 40, 0.8


def counts(text: bytes) -> list[int]:
    """The values of ``COUNTS`` for one whole text."""
    words = text.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen: dict[tuple, int] = {}
        inside = np.zeros(len(words), dtype=bool)
        for i, window in enumerate(windows):
            first = seen.setdefault(window, i)
            if first != i:
                inside[i:i + 3] = True
                inside[first:first + 3] = True
        repeated = int(inside.sum())
    lines = [line for line in text.split(b"\n") if line.split()]
    joined = b"".join(words)
    return [len(words), len(joined.decode()), len(joined) - len(joined.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(set(words)),
            len(joined) - len(joined.translate(None, bytes(range(65, 91)))),
            joined.count(b"!") + joined.count(b"?")]


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every whole text; a null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([counts(t.as_py()) for t in batch.column("bytes")],
                             dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, found.T)], names=["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("bytes")).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def measures() -> dict[str, Column]:
    """What rules may ask about: shares that don't depend on a text's length, and its length."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "distinct_share": F.col("n_distinct_words") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
        "upper_share": F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)),
        "loud_per_word": F.col("n_loud") / words,
    }


@dataclass(frozen=True)
class Term:
    """``measure > cut`` or ``measure <= cut``."""

    measure: str
    above: bool
    cut: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.measure].to_numpy()
        return values > self.cut if self.above else values <= self.cut

    def column(self) -> Column:
        value = measures()[self.measure]
        return value > self.cut if self.above else value <= self.cut


Rule = tuple[Term, ...]


def covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([term.holds(rows) for term in rule])


def grow(rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add the term with the highest information gain until the rule covers bad rows alone."""
    rule: Rule = ()
    inside = np.ones(len(rows), dtype=bool)
    while len(rule) < MAX_TERMS and bad[inside].any() and not bad[inside].all():
        before = np.log2(bad[inside].mean())
        best, gain = None, 1e-9
        for name in rows.columns:
            values = rows[name].to_numpy()
            for cut in np.unique(np.quantile(values[inside], np.linspace(0.01, 0.99, N_CUTS))):
                for above in (True, False):
                    own = inside & (values > cut if above else values <= cut)
                    hits = int(bad[own].sum())
                    if hits and hits * (np.log2(hits / own.sum()) - before) > gain:
                        gain = hits * (np.log2(hits / own.sum()) - before)
                        best = Term(name, above, float(cut))
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def prune(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Drop last terms while that helps on rows the rule was not grown on."""
    def worth(candidate: Rule) -> float:
        own = bad[covers(candidate, rows)]
        return (2 * own.sum() - len(own)) / max(len(own), 1)

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth)


def learn_rules(rows: pd.DataFrame, bad: np.ndarray) -> list[Rule]:
    """Ordered rules for bad rows. Rules that hit too many good rows end the list."""
    part = np.arange(len(rows)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and bad[~part].any():
        rule = grow(rows[~part], bad[~part])
        rule = prune(rule, rows[part], bad[part]) if rule else rule
        inside = covers(rule, rows) if rule else np.zeros(len(rows), dtype=bool)
        if not inside.any() or bad[inside].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        rows, bad, part = rows[~inside], bad[~inside], part[~inside]
    return rules


def fit_rules(stats: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from ``labels(doc_id, label)``, 1 for good; of more than ``sample_rows``, those whose
    ids have the smallest hashes. Without labels there are no rules."""
    own = (labels.where("doc_id is not null and label is not null")
           .groupBy("doc_id").agg(F.avg("label").alias("label")))
    rows = (stats.join(own, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS).limit(sample_rows)
            .select("label", *[c.alias(n) for n, c in measures().items()]).toPandas())
    return learn_rules(rows.drop(columns="label"), rows["label"].to_numpy(float) < 0.5)


def verdict(rules: list[Rule]) -> Column:
    """True to keep: the first rule that holds rejects, and no rule keeps."""
    found = F.lit(True)
    for rule in reversed(rules):
        holds = F.lit(True)
        for term in rule:
            holds = holds & term.column()
        found = F.when(holds, F.lit(False)).otherwise(found)
    return found


def base_failed() -> Column:
    """Too short, or mostly made of repeated word windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words")))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word and line counts of every document, and whether base and learned rules keep it."""
    stats = stage(text_counts(table(spark, root, "documents")), "counts")
    labels = table(spark, root, "labels").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label"))
    return stats.select("doc_id", *COUNTS[:5], base_failed().alias("base_failed"),
                        (~base_failed() & verdict(fit_rules(stats, labels))).alias("kept"))


ship(__name__)

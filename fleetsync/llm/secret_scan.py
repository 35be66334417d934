"""Find secrets by fixed patterns and by Markov models of random and ordinary strings.

Patterns find assigned passwords and tokens, access keys and long hexadecimal strings. Their values
are labelled samples of random strings, and all other text of ordinary ones. From both, character
pair counts give two Markov models; a string of letters, or letters and digits, that the random
model explains far better is a secret too, whatever stands around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.common import ship, table, text_bytes

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A run of 32 or more is what [0-9a-f]+ finds once shorter matches are dropped.
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "random"]
MIN_VALUE, MIN_ACCESS, MIN_HEX, MIN_RANDOM = 8, 16, 32, 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
CODE = np.zeros(256, dtype=np.int64)  # 0: any other character
CODE[np.frombuffer(LETTERS, np.uint8)] = np.arange(1, len(LETTERS) + 1)
SIZE = len(LETTERS) + 1
NOT_HEX = ~np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))
# A random string is taken to be this rare among strings of letters and digits.
ODDS = 1e-4

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def base_spans(text: str, data: np.ndarray) -> tuple[list[Span], list[str]]:
    """Spans of the fixed patterns by start and kind, and the values they hold."""
    found: list[tuple[Span, str]] = []
    if "=" in text or ":" in text:
        found += [((m.start(), 0, m.end()), m[2]) for m in ASSIGN.finditer(text)
                  if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [((m.start(), 1, m.end()), m[0]) for m in ACCESS.finditer(text)
                  if len(m[0]) >= MIN_ACCESS]
    breaks = np.flatnonzero(NOT_HEX[data])
    if np.diff(np.r_[-1, breaks, len(data)]).max() > MIN_HEX:
        found += [((m.start(), 2, m.end()), m[0]) for m in HEX.finditer(text)]
    found.sort()
    return [span for span, _ in found], [value for _, value in found]


def candidates(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Strings with letters outside ``spans`` that may be random."""
    return [(m.start(), m.end()) for m in CANDIDATE.finditer(text)
            if re.search("[A-Za-z]", m[0])
            and not any(s < m.end() and m.start() < e for s, _, e in spans)]


def is_random(value: str, ratio: np.ndarray) -> bool:
    """Whether the random model explains a candidate far better.

    Without digits, only neighbouring letters count, whatever their case: else capitals and signs
    would make names and paths of ordinary words look random.
    """
    plain = not re.search("[0-9]", value)
    codes = CODE[np.frombuffer((value.lower() if plain else value).encode(), np.uint8)] - 1
    scores = ratio[codes[:-1], codes[1:]]
    if plain:
        scores = scores[(codes[:-1] < 26) & (codes[1:] < 26)]
    return scores.sum() + np.log(ODDS) > 0


def pair_counts(data: np.ndarray) -> np.ndarray:
    codes = CODE[data]
    return np.bincount(codes[:-1] * SIZE + codes[1:], minlength=SIZE * SIZE)


def sample_counts(docs: DataFrame) -> DataFrame:
    """``pair, ordinary, random``: how often each pair of characters occurs in either class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, random = np.zeros((2, SIZE * SIZE), dtype=np.int64)
        for batch in batches:
            for value in batch.column("bytes"):
                text = value.as_py()
                data = np.frombuffer(text, np.uint8)
                every += pair_counts(data)
                values = base_spans(text.decode(), data)[1]
                if values:
                    random += pair_counts(np.frombuffer(" ".join(values).encode(), np.uint8))
        pairs = np.flatnonzero(every + random)
        yield pa.RecordBatch.from_arrays(
            [pa.array(pairs), pa.array(np.maximum(every - random, 0)[pairs]),
             pa.array(random[pairs])], names=["pair", "ordinary", "random"])

    return (docs.select(text_bytes().alias("bytes"))
            .mapInArrow(run, "pair long, ordinary long, random long")
            .groupBy("pair").agg(F.sum("ordinary").alias("ordinary"), F.sum("random").alias("random")))


def train(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random against ordinary, of each character after another."""
    rows = sample_counts(docs).toPandas()  # at most SIZE * SIZE rows
    logs = []
    for name in ("random", "ordinary"):
        counts = np.ones(SIZE * SIZE)  # unseen pairs count once: without samples, all alike
        counts[rows["pair"].to_numpy(int)] += rows[name].to_numpy(float)
        counts = counts.reshape(SIZE, SIZE)[1:, 1:]
        logs.append(np.log(counts / counts.sum(axis=1, keepdims=True)))
    return logs[0] - logs[1]


def find_spans(text: str, ratio: np.ndarray) -> list[Span]:
    """All spans of a text, by start and kind; random strings never overlap base spans."""
    data = np.frombuffer(text.encode(), np.uint8)
    spans = base_spans(text, data)[0] if text else []
    extra = [(start, KINDS.index("random"), end) for start, end in candidates(text, spans)
             if is_random(text[start:end], ratio)]
    return sorted(spans + extra)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Per document its spans: counts by kind, base spans and all spans as ``kind:start:end``.

    Places count code points and ends are exclusive. Null and empty texts have no spans.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_spans(text, ratio) for text in batch.column("text").to_pylist()]
            found = {f"n_{name}": pa.array([sum(s[1] == kind for s in own) for own in spans], pa.int64())
                     for kind, name in enumerate(KINDS)}
            found["base"] = pa.array([joined([s for s in own if s[1] < 3]) for own in spans], pa.string())
            found["spans"] = pa.array(map(joined, spans), pa.string())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **found})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
                       ).mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, "
                                         "n_random long, base string, spans string")


def scanned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    docs = table(spark, root, "documents")
    return scan(docs, train(docs)).select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans", "n_random")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; null texts stay null.

    ``n_chars``, where there is such a column, follows the text. No row is dropped.
    """
    ratio = train(docs)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            pieces, at = [], 0
            for start, _, end in find_spans(text, ratio) if text else []:
                if start >= at:
                    pieces += [text[at:start], mark]
                at = max(at, end)
            out.append(text if not pieces else "".join(pieces) + text[at:])
        return pd.Series(out, dtype=object)

    changed = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed


ship(__name__)

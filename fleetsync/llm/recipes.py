"""Exact duplicates of texts, found by comparing short recipes instead of the texts.

A text is cut into chunks where its own content says so. Its recipe is the ordered list of its
chunks' hashes. Each distinct chunk is sent once by every task, to prove that its hash stands for
one content; after that, equal recipes mean equal texts, and long documents need not move again.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsync.llm.common import join_groups, ship, stage, table, text_bytes, with_row_key

# A chunk ends where the hash of the 32 bytes before is below 2^32 / MEAN, if its size allows.
SMALLEST, MEAN, LARGEST = 512, 2048, 16384
WINDOW = 32
# Bits of a chunk's hash. Fewer make more chunks share one, which costs time but no correctness.
HASH_BITS = 64
# Bytes of a text looked at together, and texts of a batch: memory bounds.
BLOCK_BYTES, BLOCK_TEXTS = 1 << 22, 500
BYTE_VALUES = np.random.default_rng(42).integers(0, 1 << 32, 256, dtype=np.uint32)


def possible_cuts(text: bytes) -> list[int]:
    """Ends of all windows whose hash allows a cut."""
    found = []
    for start in range(0, len(text), BLOCK_BYTES):
        before = min(start, WINDOW - 1)
        part = np.frombuffer(text, np.uint8, min(BLOCK_BYTES + before, len(text) - start + before), start - before)
        rolling = BYTE_VALUES[part]
        width = 1
        while width < WINDOW:  # each step doubles the bytes that a hash covers
            rolling[width:] += rolling[:-width] << np.uint32(width)
            width *= 2
        cuts = np.flatnonzero(rolling < (1 << 32) // MEAN) + 1 + start - before
        found.extend(cuts[cuts > start].tolist())
    return found


def chunks(text: bytes) -> list[bytes]:
    """A text in pieces of SMALLEST to LARGEST bytes (the last may be shorter), cut by content."""
    if len(text) <= SMALLEST:
        return [text]
    cuts, out, start = possible_cuts(text), [], 0
    while start < len(text):
        nth = bisect_left(cuts, start + SMALLEST)
        end = min(cuts[nth] if nth < len(cuts) else len(text), start + LARGEST)
        out.append(text[start:end])
        start = end
    return out


def chunk_hash(chunk: bytes) -> int:
    import xxhash

    value = xxhash.xxh3_64_intdigest(chunk) >> (64 - HASH_BITS)
    return value - (1 << 64) if value >> 63 else value


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_TEXTS):
            yield batch.slice(start, BLOCK_TEXTS)


def write_recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        texts = [text.lower() for text in block.column("bytes").to_pylist()]  # bytes: only A-Z
        yield block.drop_columns(["bytes"]).append_column(
            "text_sha256", pa.array([hashlib.sha256(text).hexdigest() for text in texts])).append_column(
            "recipe", pa.array([list(map(chunk_hash, chunks(text))) for text in texts], pa.list_(pa.int64())))


def distinct_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        found = list({chunk for text in block.column("bytes").to_pylist() for chunk in chunks(text.lower())})
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(chunk_hash, found), pa.int64()), pa.array(found, pa.binary())], names=["chunk", "content"])


def placed_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        rows = [(row_key, nth, chunk_hash(chunk), chunk)
                for row_key, text in zip(block.column("row_key").to_pylist(), block.column("bytes").to_pylist())
                for nth, chunk in enumerate(chunks(text.lower()))]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column, pa.int64()) for column in list(zip(*rows))[:3]),
                 pa.array([row[3] for row in rows], pa.binary())], names=["row_key", "nth", "chunk", "content"])


def verified_recipes(keyed: DataFrame) -> DataFrame:
    """``row_key, doc_id, text_sha256, recipe``; recipes are equal where lower-cased texts are.

    Contents that share a hash are numbered, and the numbers join the recipes that need them. With
    64 bits that hardly ever happens, so texts are read again for it only when it does.
    """
    texts = keyed.select("row_key", F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("bytes"))
    recipes = stage(texts.mapInArrow(
        write_recipes, "row_key long, doc_id long, text_sha256 string, recipe array<long>"), "recipes")
    contents = texts.select("bytes").mapInArrow(distinct_chunks, "chunk long, content binary").distinct()
    shared = stage(contents.groupBy("chunk").count().where("count > 1").select("chunk"), "shared_hashes")
    if shared.isEmpty():
        return recipes
    number = F.row_number().over(Window.partitionBy("chunk").orderBy("content")).cast("long")
    numbered = contents.join(shared, "chunk").withColumn("number", number)
    told = (texts.select("row_key", "bytes")
            .mapInArrow(placed_chunks, "row_key long, nth long, chunk long, content binary")
            .join(shared, "chunk").join(numbered, ["chunk", "content"]).groupBy("row_key")
            .agg(F.array_sort(F.collect_list(F.array("nth", "number"))).alias("told")))
    size = F.array(F.size("recipe").cast("long"))
    return stage(recipes.join(told, "row_key", "left").select(
        "row_key", "doc_id", "text_sha256",
        F.concat(size, "recipe", F.coalesce(F.flatten("told"), F.array())).alias("recipe")), "told_recipes")


def exact_copies(keyed: DataFrame) -> DataFrame:
    """One row per document: ``row_key, doc_id, keep_id, group_size, kept, text_sha256``.

    ``keyed`` has ``row_key``, ``doc_id`` and ``text``. Texts are equal if they are identical once A-Z
    are lower-cased; a null text counts as empty. Of equal texts the one with the largest ``doc_id``
    is kept, of repeated ids the row stored first. Rows without an id are kept only where no equal
    text has one; their ``keep_id`` is null.
    """
    recipes = verified_recipes(keyed)
    groups = stage(recipes.groupBy("recipe").agg(
        F.max(F.struct("doc_id", (-F.col("row_key")).alias("place"))).alias("last"),
        F.count("*").alias("group_size")), "equal_texts")
    return join_groups(recipes, groups, "recipe").select(
        "row_key", "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
        (F.col("row_key") == -F.col("last.place")).alias("kept"), "text_sha256")


def copies_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stands for its text."""
    keyed = table(spark, root, "documents").select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row_key"))
    return exact_copies(keyed).drop("row_key")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each text; all columns stay as they are."""
    keyed = with_row_key(docs)
    dropped = exact_copies(keyed.select("row_key", "row.doc_id", "row.text")).where("not kept")
    return keyed.join(dropped.select("row_key"), "row_key", "left_anti").select("row.*")


ship(__name__)

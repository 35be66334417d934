"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's word
shingles. Two documents are linked when at most ``max_bits`` bits differ.

Distances to fixed reference fingerprints (pivots) discard pairs: by the triangle inequality
two fingerprints within ``max_bits`` of each other differ by no more in their distance to any
pivot. Distances of unrelated fingerprints spread only a few bits around 32, so pivots alone
would still leave a share of all pairs. Pairs are therefore taken from buckets that hold every
possible link: of ``max_bits + 2`` blocks of bits, two linked fingerprints agree in at least two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.common import (
    ship, split_hot, stage, table, text_bytes, whole_runs, with_row_key)
from fleetsync.llm.components import connected_components, local_labels

SEED = 42
N_PIVOTS = 24
# Hashes turned into bits at once, and pairs compared at once: both bound a task's memory, as does splitting
# buckets of more rows.
HASH_BLOCK = 1 << 16
BUCKET_ROWS = 100_000
PAIR_BLOCK = 1 << 21


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text. No words: 0. Fewer words than a shingle: one shingle of them all."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(g, SEED) for g in grams], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), HASH_BLOCK):
        block = hashes[start:start + HASH_BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(keyed: DataFrame, shingle: int) -> DataFrame:
    """``keyed(row_key, doc_id, bytes)`` with its ``fingerprint`` as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("bytes")],
                              dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"), pa.array(prints)],
                names=["row_key", "doc_id", "fingerprint"])

    return keyed.mapInArrow(run, "row_key long, doc_id long, fingerprint long")


def pivots() -> np.ndarray:
    return np.random.default_rng(SEED).integers(0, 2**64, N_PIVOTS, dtype=np.uint64)


def bucket_links(prints: np.ndarray, buckets: np.ndarray, max_bits: int
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within buckets, as a spanning forest: (fingerprint, smallest linked) per block.

    Rows of a bucket are sorted by their distance to the first pivot, so a row meets only the
    rows after it whose distance is at most ``max_bits`` larger.
    """
    table_ = np.bitwise_count(prints[:, None] ^ pivots()[None, :]).astype(np.int16)
    order = np.lexsort((table_[:, 0], buckets))
    prints, buckets, table_ = prints[order], buckets[order], table_[order]
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    rank = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(buckets)]))
    place = rank * 256 + table_[:, 0]
    reach = np.searchsorted(place, place + max_bits, side="right") - np.arange(len(place)) - 1
    total = np.r_[0, np.cumsum(reach)]
    first = 0
    while first < len(prints):
        last = max(first + 1, int(np.searchsorted(total, total[first] + PAIR_BLOCK, "right")) - 1)
        count = reach[first:last]
        left = np.repeat(np.arange(first, last), count)
        right = left + 1 + np.arange(len(left)) - np.repeat(total[first:last] - total[first], count)
        for column in range(1, N_PIVOTS):
            near = np.abs(table_[left, column] - table_[right, column]) <= max_bits
            left, right = left[near], right[near]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        left, right = left[near], right[near]
        if len(left):
            nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
            label = local_labels(len(nodes), ends[:len(left)], ends[len(left):])
            member = label != np.arange(len(nodes))
            yield prints[nodes[member]], prints[nodes[label[member]]]
        first = last


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` links that join all fingerprints of ``distinct`` within ``max_bits`` bits."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    masks = [((1 << int(e)) - (1 << int(s))) for s, e in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(x | y))))
            for i, (x, y) in enumerate(combinations(masks, 2))]
    rows = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    dealt = (split_hot(rows, "fingerprint", BUCKET_ROWS).select("bucket", "fingerprint")
             .repartition("bucket").sortWithinPartitions("bucket"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches):
            buckets, prints = (column.to_numpy() for column in batch.columns)
            for a, b in bucket_links(prints.view(np.uint64), buckets, max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``row_key, doc_id, fingerprint, component, component_id``.

    ``docs`` has ``row_key``, ``doc_id`` and ``text``. ``component`` is a fingerprint of the
    group and ``component_id`` the smallest ``doc_id`` in it, null if no member has one. Null and empty texts have
    fingerprint 0 and are linked like any other; repeated rows stay, each with the same result.
    """
    prints = stage(fingerprints(docs.select("row_key", F.col("doc_id").cast("long"),
                                            text_bytes().alias("bytes")), shingle), "fingerprints")
    classes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "classes")
    found = connected_components(links(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    member = classes.join(found, "fingerprint", "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    member = stage(member, "members")
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = member.join(smallest, "component").select(
        "fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    keyed = table(spark, root, "documents").select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row_key"))
    return simhash_groups(keyed).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the smallest id.

    Ties (repeated ids) go to the row stored first. All columns stay as they are.
    """
    keyed = with_row_key(docs)
    groups = stage(simhash_groups(keyed.select("row_key", "row.doc_id", "row.text"),
                                  shingle, max_bits), "groups")
    first = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    dropped = (groups.join(first, "component").where("row_key <> first.row_key")
               .select("row_key"))
    return keyed.join(dropped, "row_key", "left_anti").select("row.*")


ship(__name__)

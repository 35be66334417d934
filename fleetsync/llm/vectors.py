"""Near-duplicate embeddings by collision-counting projections.

Every vector is projected onto many random lines. Around each vector lies a window on every line;
a near neighbour falls into most of these windows, an unrelated vector into a third. Pairs with
enough collisions are verified by their cosine.

One line tells little, so counting all pairs would cost the square of the table. Vectors are
therefore first dealt into buckets by the side of zero they fall on along a few lines, several times
over with other lines. Lines, repeats and the collision count follow from the recall wanted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.common import run_bounds, ship, split_hot, stage, table, whole_runs
from fleetsync.llm.components import connected_components, local_labels

SEED = 42
SIMILARITY = 0.95
# The share of pairs exactly at the similarity that either step may miss; closer pairs miss less.
MISSED = 1e-4
N_LINES = 32
BUCKET_TARGET, BUCKET_ROWS = 100, 4000
PAIR_BLOCK = 1 << 20


def plan(n_vectors: int, similarity: float) -> tuple[int, int]:
    """Lines per bucket key, so that unrelated vectors share few buckets, and number of keys."""
    bits = min(max(ceil(log2(max(n_vectors, 1) / BUCKET_TARGET)), 4), 30) if n_vectors else 4
    same = (1 - acos(similarity) / pi) ** bits
    return bits, ceil(log(MISSED) / log(1 - same))


def window(similarity: float) -> tuple[float, int]:
    """Half the window's width, and the collisions that near pairs reach but for MISSED of them."""
    distance = sqrt(2 - 2 * similarity)  # also the spread of a pair's difference along a line
    chance = erf(2 / sqrt(2))  # within twice the spread
    missed, count = 0.0, 0
    while missed + (more := comb(N_LINES, count) * chance**count
                    * (1 - chance)**(N_LINES - count)) < MISSED:
        missed += more
        count += 1
    return 2 * distance, count


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def bucket_codes(vectors: np.ndarray, bits: int, keys: int) -> np.ndarray:
    """Per vector and key, the sides of its lines as one number."""
    lines = np.random.default_rng(SEED).normal(size=(vectors.shape[1], keys * bits))
    sides = (unit_rows(vectors) @ lines > 0).reshape(-1, keys, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def near_pairs(vectors: np.ndarray, side: np.ndarray, similarity: float
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), i before j, of a bucket by collision count, then by cosine."""
    unit = unit_rows(vectors)
    lines = np.random.default_rng(SEED + 1).normal(size=(vectors.shape[1], N_LINES))
    places = (unit @ lines).astype(np.float32)
    half, need = window(similarity)
    step = max(1, PAIR_BLOCK // len(unit))
    for start in range(0, len(unit), step):
        own = places[start:start + step]
        count = np.zeros((len(own), len(unit) - start), dtype=np.int8)
        for line in range(N_LINES):
            count += np.abs(own[:, line, None] - places[None, start:, line]) <= half
        left, right = np.nonzero(count >= need)
        left, right = left + start, right + start
        new = (left < right) & ((side[left] != side[right]) | (side[left] == 0))
        left, right = left[new], right[new]
        for at in range(0, len(left), PAIR_BLOCK // 16):
            i, j = left[at:at + PAIR_BLOCK // 16], right[at:at + PAIR_BLOCK // 16]
            near = np.einsum("ij,ij->i", unit[i], unit[j]) >= similarity
            yield i[near], j[near]


def linked(classes: DataFrame, n_vectors: int, similarity: float) -> DataFrame:
    """``(a, b, links)``: a vector, one it is joined to (or itself), and rows newly linked to it.

    A pair that shares several buckets counts in the first only, so ``links`` can be summed.
    """
    bits, keys = plan(n_vectors, similarity)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("embedding").value_lengths().to_numpy()
            for width in np.unique(size):  # vectors of different lengths are never compared
                part = batch.filter(pa.array(size == width))
                vectors = part.column("embedding").flatten().to_numpy().reshape(-1, width)
                codes = bucket_codes(vectors, bits, keys)
                yield pa.RecordBatch.from_arrays(
                    [part.column("class"), part.column("copies"),
                     pa.array([v.tobytes() for v in vectors], pa.binary()),
                     pa.array(list(codes), pa.list_(pa.int64()))],
                    names=["class", "copies", "vector", "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches):
            bounds = run_bounds(batch.column("bucket").to_numpy())
            for first, last in zip(bounds, bounds[1:]):
                if last - first < 2:
                    continue
                own = batch.slice(first, last - first)
                ids, copies, key, side = (own.column(c).to_numpy()
                                          for c in ("class", "copies", "key", "side"))
                codes = own.column("codes").flatten().to_numpy().reshape(len(ids), keys)
                vectors = np.stack([np.frombuffer(v.as_py(), np.float64)
                                    for v in own.column("vector")])
                links = np.zeros(len(ids), dtype=np.int64)
                label = np.arange(len(ids))
                for i, j in near_pairs(vectors, side, similarity):
                    new = np.argmax(codes[i] == codes[j], axis=1) == key[0]
                    np.add.at(links, i[new], copies[j[new]])
                    np.add.at(links, j[new], copies[i[new]])
                    moved = np.flatnonzero(label != np.arange(len(ids)))
                    label = local_labels(len(ids), np.r_[i, moved], np.r_[j, label[moved]])
                some = (links > 0) | (label != np.arange(len(ids)))
                if some.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[some]), pa.array(ids[label[some]]), pa.array(links[some])],
                        names=["a", "b", "links"])

    rows = stage(classes.select("class", "copies", "embedding").mapInArrow(
        encode, "class long, copies long, vector binary, codes array<long>"), "vector_codes")
    dealt = rows.select("*", F.posexplode("codes").alias("key", "code")).select(
        F.xxhash64("key", "code", F.length("vector")).alias("bucket"), "class", "copies", "vector",
        "codes", "key")
    return (split_hot(dealt, "class", BUCKET_ROWS)
            .select("bucket", "class", "copies", "vector", "codes", "key", "side")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, "a long, b long, links long"))


def similar_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``vectors(vec_id, embedding)``: links, group, and whether it stays.

    ``n_links`` counts other rows with this cosine or more, ``component_id`` is the smallest
    ``vec_id`` reachable and ``kept`` whether that is the row's own. Equal vectors are compared
    once. Vectors that are null, empty, zero or hold null or non-finite parts link with nothing.
    """
    part = F.col("embedding")
    length = F.aggregate(part, F.lit(0.0), lambda total, x: total + x * x)
    valid = F.coalesce((length > 0) & (length < float("inf")), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          part.cast("array<double>").alias("embedding"))
    usable = rows.where(valid)
    classes = stage(usable.groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("class", F.monotonically_increasing_id()), "vector_classes")
    found = stage(linked(classes, classes.count(), similarity), "vector_links")
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "class")
    named = stage(
        classes.join(groups, "class", "left")
        .join(found.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links")),
              "class", "left")
        .withColumn("component", F.coalesce("component", "class")), "vector_groups")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = named.join(smallest, "component").select(
        "embedding", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = rows.where(~valid).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                      F.col("vec_id").alias("component_id"))
    return (usable.join(result, "embedding").select("vec_id", "n_links", "component_id")
            .union(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return similar_vectors(table(spark, root, "embeddings"))


ship(__name__)

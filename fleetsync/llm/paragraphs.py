"""Passages that repeat across documents: paragraph MinHash banding, exact check, components.

A paragraph ends at a line feed or at the end of a sentence of some length. That depends on nothing
but the words around it, so a passage pasted into the middle of a text is cut like its source.
Neighbouring lines too short for that, as in verse and lists, form one paragraph. Long paragraphs
are also compared in parts, cut after words whose hash is the largest nearby, so that a passage is
found wherever sentences end around it.
Each paragraph's word shingles give MinHash values, grouped into bands; paragraphs that agree in a
band are compared by exact Jaccard similarity, and similar ones form components of which the
paragraph stored first stays. A repeated sentence that stands alone is no passage and is left.

Only paragraphs that meet another one in some band can repeat. A bitmap sized by their number remembers
them, so a second reading of the texts keeps just those and everything after it is small.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsync.llm.common import (
    bitmap_of, in_bitmap, join_groups, run_bounds, ship, split_hot, stage, table, text_bytes, whole_runs,
    with_row_key)
from fleetsync.llm.components import connected_components, local_labels

SHINGLE, SIMILARITY = 5, 0.8
# A sentence of so many words ends a paragraph; shorter paragraphs are too common to compare.
MIN_WORDS = 8
# By default, neighbouring repeated paragraphs with fewer words in all are left alone.
MIN_PASSAGE = 15
# Paragraphs of more words are compared in parts too, which are longer than the reach.
LONG, CUT_REACH = 30, 7
BAND_ROWS, RECALL = 2, 0.995
BUCKET_ROWS = 500
TEXT_BLOCK = 200
# Paragraphs that a task remembers having sent.
REMEMBERED = 1 << 19

# Marks before a space, or a line feed; one leading character class lets the search skip ahead.
SENTENCE_END = re.compile(rb"[.!?\n](?:(?<=\n)|[.!?]*(?=\s))")
IS_SPACE = bytes(bytes([code]).isspace() for code in range(256))
ODD = np.uint64(0x9E3779B97F4A7C15)


def band_count(similarity: float, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """Bands of ``rows`` values so that this share of pairs just similar enough agree in one."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))


def text_cuts(low: bytes, words: list[bytes]) -> tuple[list[int], list[int]]:
    """Numbers of the words that parts begin with, and where the word before each of them ends.

    A part ends after a word whose hash is the largest nearby; never within a run of one word.
    """
    around = np.full(len(words) + 2 * CUT_REACH, -1)
    key = around[CUT_REACH:-CUT_REACH]
    key[:] = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    width = 1
    while width < CUT_REACH:  # the largest of ever more neighbours
        step = min(width, CUT_REACH - width)
        around = np.maximum(around[:-step], around[step:])
        width += step
    before, after = around[:len(key)], around[CUT_REACH + 1:]
    cuts = np.flatnonzero((key > before) & (key >= after))
    space = np.frombuffer((low + b" ").translate(IS_SPACE), bool)
    word_ends = np.flatnonzero(space[1:] > space[:-1])
    return (cuts + 1).tolist(), (word_ends[cuts] + 1).tolist()


def paragraphs(text: bytes) -> list[tuple[int, int, list[bytes], bool]]:
    """``start, end, words, is_part`` of each paragraph long enough to compare; places count bytes.

    The parts of a long paragraph follow it. Short lines are joined with each other only: a heading
    must not tell apart the same paragraph below it.
    """
    low = text.lower()
    begin = at = lines_begin = 0
    every: list[bytes] = []
    first = lines_first = 0  # numbers of the words at ``begin`` and ``lines_begin``
    found = []  # start, end, first and last word of each paragraph
    for end, forced in [*((m.end(), m[0] == b"\n") for m in SENTENCE_END.finditer(low)),
                        (len(low), True)]:
        own = low[at:end].split()
        every += own
        at = end
        if forced or len(own) >= MIN_WORDS:
            if len(every) - first >= MIN_WORDS:
                found += [(lines_begin, begin, lines_first, first), (begin, end, first, len(every))]
                lines_begin, lines_first = end, len(every)
            begin, first = end, len(every)
    found.append((lines_begin, len(low), lines_first, len(every)))
    found = [unit for unit in found if unit[3] - unit[2] >= MIN_WORDS]
    units = []
    cuts = None
    for begin, end, first, last in found:
        units.append((begin, end, every[first:last], False))
        if last - first > LONG:
            if cuts is None:
                cuts, cut_places = text_cuts(low, every)
            own = slice(bisect_right(cuts, first), bisect_left(cuts, last))
            inside = cuts[own]
            if inside:
                for cut, place in zip([*inside, last], [*cut_places[own], end]):
                    if cut - first >= MIN_WORDS:
                        units.append((begin, place, every[first:cut], True))
                    first, begin = cut, place
    return units


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values; one-to-one."""
    values = (values ^ (values >> np.uint64(31))) * ODD
    return values ^ (values >> np.uint64(29))


def shingles(units: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of the units, and where each unit's begin."""
    sizes = np.array([len(words) for words in units])
    word = np.fromiter((zlib.crc32(w) for words in units for w in words), np.uint64, sizes.sum())
    total = np.zeros(len(word) - SHINGLE + 1, dtype=np.uint64)
    for i in range(SHINGLE):
        total = mixed(total + word[i:len(word) - SHINGLE + 1 + i])
    inside = np.ones(len(total), dtype=bool)
    ends = np.cumsum(sizes)[:-1]
    for i in range(1, SHINGLE):  # shingles that reach into the next unit
        inside[ends - i] = False
    return total[inside], np.r_[0, np.cumsum(sizes - SHINGLE + 1)[:-1]]


def shingle_sets(units: list[list[bytes]], rows: list[int], n_rows: int) -> pa.ListArray:
    """``n_rows`` lists: the distinct shingles of each unit at its row, the others empty."""
    sizes = np.zeros(n_rows, dtype=np.int64)
    values = np.empty(0, dtype=np.uint64)
    if units:
        values, starts = shingles(units)
        owner = np.repeat(rows, np.diff(np.r_[starts, len(values)]))
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        first = np.r_[True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])]
        values, sizes = values[first], np.bincount(owner[first], minlength=n_rows)
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values.view(np.int64)))


def bands(values: np.ndarray, starts: np.ndarray, n_bands: int) -> np.ndarray:
    """The bucket of every unit in each band."""
    out = np.empty((n_bands, len(starts)), dtype=np.uint64)
    for band in range(n_bands):
        bucket = np.full(len(starts), band, dtype=np.uint64)
        for row in range(BAND_ROWS):
            seed = np.uint64((band * BAND_ROWS + row + 1) * 0x2545F4914F6CDD1D % 2**64)
            bucket = mixed(bucket + np.minimum.reduceat((values ^ seed) * ODD, starts))
        out[band] = bucket
    return out


def unit_hash(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words))


def compared_as(n_words: int, is_part: bool, similarity: float) -> tuple[int, ...]:
    """The kinds that a paragraph is compared with: 0 for parts and short ones, 1 for long ones.

    Kept apart, a long paragraph doesn't meet its own parts. Both kinds hold the lengths at which a
    short and a long paragraph can still be similar enough.
    """
    if is_part or n_words - SHINGLE + 1 < similarity * (LONG - SHINGLE + 2):
        return (0,)
    return (0, 1) if n_words <= LONG else (1,)


def meeting(docs: DataFrame, similarity: float) -> DataFrame:
    """``bucket, unit, near`` of paragraphs that share a bucket; ``near``: with different ones.

    ``unit`` is the hash of a paragraph's words. A task sends a paragraph twice, which tells that it
    repeats, and further copies only once it has forgotten the paragraph. So one that stands in very
    many documents does not fill a bucket.
    """
    n_bands = band_count(similarity)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros((2, REMEMBERED), dtype=np.uint64)  # once or more, and twice
        for batch in batches:
            for start in range(0, batch.num_rows, TEXT_BLOCK):
                units = [(words, kind) for text in batch.column("bytes").slice(start, TEXT_BLOCK)
                         for _, _, words, is_part in paragraphs(text.as_py())
                         for kind in compared_as(len(words), is_part, similarity)]
                if not units:
                    continue
                kinds = np.fromiter((kind for _, kind in units), np.uint64, len(units)) * ODD
                hashes = np.fromiter((unit_hash(words) for words, _ in units), np.uint64, len(units))
                key, first, count = np.unique(hashes ^ kinds, return_index=True, return_counts=True)
                slot = key % np.uint64(REMEMBERED)
                before = (sent[:, slot] == key).sum(axis=0)
                new = np.minimum(count, 2 - before)
                sent[0, slot] = key
                twice = before + new == 2
                sent[1, slot[twice]] = key[twice]
                first, new = first[new > 0], new[new > 0]
                if len(first):
                    buckets = bands(*shingles([units[i][0] for i in first]), n_bands) ^ kinds[first]
                    unit, again = hashes[first], np.repeat(np.arange(len(first)), new)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(buckets[:, again].ravel().view(np.int64)),
                         pa.array(np.tile(unit[again], n_bands).view(np.int64))],
                        names=["bucket", "unit"])

    return (docs.select(text_bytes().alias("bytes")).mapInArrow(sketch, "bucket long, unit long")
            .repartition("bucket").sortWithinPartitions("bucket", "unit")
            .mapInArrow(collide, "bucket long, unit long, near boolean"))


def collide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct rows ``bucket, unit`` that are not alone in their bucket, from sorted ones.

    Only neighbours matter, so a bucket of any size passes through without being held.
    """
    rows = np.empty((2, 0), dtype=np.int64)
    told = 0  # whether the first pair of ``rows`` has been judged already
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = np.hstack([rows, [column.to_numpy() for column in batch.columns]])
        if not rows.shape[1]:
            continue
        starts = np.flatnonzero(np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)])
        counts = np.diff(np.r_[starts, rows.shape[1]])
        pairs = rows[:, starts]
        same = pairs[0, 1:] == pairs[0, :-1]
        near = np.r_[False, same] | np.r_[same, False]
        shared = near | (counts > 1)
        shared[:told] = False
        if batch is not None:
            shared[-1] = False  # what follows it is not known yet
        if shared.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[0, shared]), pa.array(pairs[1, shared]), pa.array(near[shared])],
                names=["bucket", "unit", "near"])
        told = min(len(starts) - 1, 1)
        rows = np.repeat(pairs[:, -2:], np.minimum(counts[-2:], 2), axis=1)


def marked_paragraphs(keyed: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """Paragraphs whose hash is in the bitmap, with their place, stored order and shingles.

    A paragraph seen before in the same batch of texts has no shingles: its first copy has them.
    """
    shared = keyed.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            seen = set()
            for start in range(0, batch.num_rows, TEXT_BLOCK):
                block = batch.slice(start, TEXT_BLOCK)
                units = [(row_key, doc_id, begin, end, nth, words)
                         for row_key, doc_id, text in zip(*(c.to_pylist() for c in block.columns))
                         for nth, (begin, end, words, _) in enumerate(paragraphs(text))]
                hashes = np.fromiter((unit_hash(u[-1]) for u in units), np.uint64, len(units))
                rows, new, new_words = [], [], []
                for i in np.flatnonzero(in_bitmap(shared.value, hashes)).tolist():
                    *where, words = units[i]
                    unit = int(hashes[i].view(np.int64))
                    if unit not in seen:
                        seen.add(unit)
                        new.append(len(rows))
                        new_words.append(words)
                    place += 1
                    rows.append((*where, len(words), place, unit))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(c, pa.int64()) for c in zip(*rows)),
                         shingle_sets(new_words, new, len(rows))],
                        names=["row_key", "doc_id", "start", "end", "nth", "n_words", "place",
                               "unit", "shingles"])

    return keyed.select("row_key", F.col("doc_id").cast("long"), text_bytes().alias("bytes")
                        ).mapInArrow(run, "row_key long, doc_id long, start long, end long, "
                                          "nth long, n_words long, place long, unit long, shingles array<long>")


def similar(members: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` joining units of a bucket whose shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches):
            unit = batch.column("unit").to_numpy()
            bounds = run_bounds(batch.column("bucket").to_numpy())
            sets = batch.column("shingles")
            for first, last in zip(bounds, bounds[1:]):
                if last - first > 1:
                    a, b = set_links(sets.slice(first, last - first), similarity)
                    if len(a):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(unit[first + a]), pa.array(unit[first + b])], names=["a", "b"])

    return (split_hot(members, "unit", BUCKET_ROWS).select("bucket", "unit", "shingles")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long"))


def set_links(sets: pa.ListArray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest, (member, smallest), of the sets with this Jaccard similarity or more."""
    size = sets.value_lengths().to_numpy()
    ids = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    starts = np.r_[0, np.cumsum(size)]
    mark = np.zeros(ids.max() + 1, dtype=bool)
    left, right = [], []
    for i in range(len(size) - 1):
        own = ids[starts[i]:starts[i + 1]]
        mark[own] = True
        both = np.add.reduceat(mark[ids[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1], dtype=int)
        mark[own] = False
        near = i + 1 + np.flatnonzero(both >= similarity * (size[i] + size[i + 1:] - both))
        left.append(np.full(len(near), i))
        right.append(near)
    label = local_labels(len(size), np.concatenate(left), np.concatenate(right))
    member = np.flatnonzero(label != np.arange(len(size)))
    return member, label[member]


def repeated_paragraphs(keyed: DataFrame, similarity: float = SIMILARITY,
                        min_passage: int = MIN_PASSAGE) -> DataFrame:
    """Every passage that occurs more than once, alike or nearly so, by its paragraphs.

    ``keyed`` has ``row_key``, ``doc_id`` and ``text``. Returns ``row_key, doc_id, start, end,
    first_doc_id, n_copies, removed``: places in UTF-8 bytes, the document that keeps the passage,
    and whether this copy goes. A long paragraph may be listed along with parts of it. Neighbouring
    repeated paragraphs of fewer than ``min_passage`` words in all are left out; 0 lists every one.
    Null and empty texts have no paragraphs.
    """
    met = stage(meeting(keyed, similarity), "meeting")
    found = stage(marked_paragraphs(keyed, bitmap_of(met.select("unit").distinct())), "paragraphs")
    sets = (found.where(F.size("shingles") > 0).select("unit", "shingles")
            .dropDuplicates(["unit"]))
    members = met.where("near").select("bucket", "unit").join(sets, "unit")
    groups = connected_components(similar(members, similarity)).withColumnRenamed("node", "unit")
    placed = stage(found.drop("shingles").join(groups, "unit", "left").withColumn(
        "component", F.coalesce("component", "unit")), "placed")
    kept = stage(placed.groupBy("component").agg(
        F.min("place").alias("first"), F.min_by("doc_id", "place").alias("first_doc_id"),
        F.count("*").alias("n_copies")).where("n_copies > 1"), "repeated")
    # Neighbouring paragraphs of a text differ in ``nth`` as they do in their rank.
    run = F.col("nth") - F.row_number().over(Window.partitionBy("row_key").orderBy("nth"))
    passage = F.sum("n_words").over(Window.partitionBy("row_key", "run"))
    return join_groups(placed, kept, "component", "n_copies").withColumn("run", run).withColumn(
        "passage", passage).where(F.col("passage") >= min_passage).select(
        "row_key", "doc_id", "start", "end", "first_doc_id", "n_copies",
        (F.col("place") != F.col("first")).alias("removed"))


def repeats_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where passages of documents repeat, and which copy stays."""
    keyed = table(spark, root, "documents").select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row_key"))
    return repeated_paragraphs(keyed).drop("row_key")


def without_repeats(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated paragraphs cut from ``text``, but for the copy stored first.

    Every document stays, even if little of its text is left. ``n_chars``, where there is such a
    column, follows the text.
    """
    keyed = with_row_key(docs)
    # Of a removed paragraph, removed parts say nothing new.
    before = (Window.partitionBy("row_key").orderBy("start", F.desc("end"))
              .rowsBetween(Window.unboundedPreceding, -1))
    gone = (repeated_paragraphs(keyed.select("row_key", "row.doc_id", "row.text"), similarity)
            .where("removed").withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
            .where("end > covered").groupBy("row_key")
            .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("gone")))
    data, spans = F.col("row.text").cast("binary"), F.col("gone")
    # The text between two cuts: from the end of one to the start of the next.
    ends = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    starts = F.concat(spans["start"], F.array(F.octet_length("row.text").cast("long")))
    left = F.array_join(F.zip_with(ends, starts, lambda a, b: F.substring(
        data, (a + 1).cast("int"), (b - a).cast("int")).cast("string")), "")
    text = F.when(spans.isNull(), F.col("row.text")).otherwise(left)
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return keyed.join(gone, "row_key", "left").select(
        *[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


ship(__name__)

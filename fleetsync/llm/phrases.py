"""Collocations: phrases whose words occur together far more often than apart, per language.

Phrases are counted exactly, shortest first: a longer one is looked at only where all its parts are
frequent. Words have 64-bit ids. A phrase's ids are permuted so that any two phrases differ and the
leading bits, the quotient, spread evenly. Every task keeps a counting quotient filter: under each
quotient the sorted remainders, in full, with their counts. Filters of all tasks are merged quotient
by quotient, and the permutation is undone to get the ids back, so nothing is lost or estimated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsync.llm.common import bitmap_of, in_bitmap, run_bounds, ship, stage, table, text_bytes, whole_runs

LEAST = 30  # occurrences that make a phrase frequent
LONGEST = 4
TOP = 2000  # phrases reported per language
WITHIN = 80  # percent of a phrase's occurrences that one longer phrase may hold
SCALE = 2_000_000
# Every character that ends a piece of text becomes a full stop, and A-Z become a-z.
BREAKS = b",;:!?\n\x0b\x0c\r"
LETTERS = bytes.maketrans(bytes(range(65, 91)) + BREAKS, bytes(range(97, 123)) + b"." * len(BREAKS))
# Words counted at once, and bytes of text split at once: memory bounds.
BLOCK_WORDS, PART_BYTES = 1 << 19, 1 << 22
# Distinct phrases that may share a quotient, in expectation: bounds what a merge holds.
PER_QUOTIENT = 1 << 20
ID_BITS = 64
# Partial tops per language: no task ranks a whole language.
RANK_PARTS = 64


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """Lower-cased words with a full stop after each piece; a long text comes in several lists."""
    text, start = text.translate(LETTERS), 0
    while start < len(text):
        end = text.find(b".", start + PART_BYTES) + 1 or len(text)
        yield [*text[start:end].replace(b".", b" . ").split(), b"."]
        start = end


def word_blocks(batches: Iterator[pa.RecordBatch], seed: int
                ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[str], pa.Array]]:
    """Blocks of (ids, languages, words as numbers, names of languages, names of words).

    ``batches`` hold language and text. A full stop has id 0, and every list of words ends in one.
    """
    import xxhash

    def block():
        coded = pa.array(words, pa.binary()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        hashes = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in distinct], np.uint64)
        names = list(dict.fromkeys(langs))
        # No word holds a full stop, so a language named like a word still has a hash of its own.
        own = np.array([xxhash.xxh3_64_intdigest(f"{name}.", seed) for name in names], np.uint64)
        lang = np.repeat([names.index(name) for name in langs], sizes)
        word = coded.indices.to_numpy()
        ids = spread(hashes[word] + own[lang]) >> np.uint64(64 - ID_BITS)
        ids[word == distinct.index(b".")] = 0
        return ids, lang, word, names, coded.dictionary

    words, langs, sizes = [], [], []
    for batch in batches:
        for name, text in zip(batch.column("lang").to_pylist(), batch.column("bytes").to_pylist()):
            for own in split_words(text):
                words += own
                langs.append(name)
                sizes.append(len(own))
                if len(words) >= BLOCK_WORDS:
                    yield block()
                    words, langs, sizes = [], [], []
    if words:
        yield block()


def spread(values: np.ndarray) -> np.ndarray:
    """64-bit numbers mixed one to one, so that every bit depends on all."""
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values = (values ^ values >> np.uint64(31)) * np.uint64(factor)
    return values ^ values >> np.uint64(30)


def permute(ids: list[np.ndarray]) -> np.ndarray:
    """The first word's id masked by the others; doing it twice gives the id back."""
    mask = np.zeros_like(ids[0])
    for other in ids[:0:-1]:
        mask = spread(mask + other + np.uint64(0x9E3779B97F4A7C15))
    return ids[0] ^ mask


def summed(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of ``columns`` in ascending order, with the sum of their counts."""
    def new_rows(order):
        differ = [c[order][1:] != c[order][:-1] for c in columns]
        return differ[0], np.logical_or.reduce(differ)

    order = np.argsort(columns[0])
    first, new = new_rows(order)
    if len(columns) > 1 and (first != new).any():  # equal leading numbers of different phrases
        order = np.lexsort(columns[::-1])
        new = new_rows(order)[1]
    starts = np.flatnonzero(np.r_[True, new][:len(order)])
    return ([c[order[starts]] for c in columns],
            np.add.reduceat(counts[order], starts) if len(starts) else counts[:0])


def filter_rows(ids: list[np.ndarray], quotient_bytes: int) -> pa.RecordBatch:
    """A counting quotient filter of these phrases: a row per quotient with remainders and counts."""
    rows, counts = summed([permute(ids), *ids[1:]], np.ones(len(ids[0]), np.int64))
    quotient = rows[0] >> np.uint64(64 - 8 * quotient_bytes)
    low = rows[0].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :8 - quotient_bytes]
    rest = [r.astype("<u8").view(np.uint8).reshape(-1, 8) for r in rows[1:]]
    remainders = np.hstack([low, *rest])
    bounds = run_bounds(quotient) if len(quotient) else np.zeros(1, np.int64)

    def cut(values: np.ndarray, width: int) -> pa.Array:
        offsets = pa.py_buffer((bounds * width).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())])

    place = quotient[bounds[:-1]].astype(np.int64) + (len(ids) << 56)
    return pa.RecordBatch.from_arrays(
        [pa.array(place), cut(remainders, remainders.shape[1]), cut(counts.astype("<u4"), 4)],
        names=["place", "remainders", "counts"])


def merged(part: pa.RecordBatch, n_words: int, quotient_bytes: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Permuted phrases of ``n_words`` in filter rows of all tasks, with their summed counts."""
    counts = np.frombuffer(b"".join(part.column("counts").to_pylist()), "<u4").astype(np.int64)
    data = np.frombuffer(b"".join(part.column("remainders").to_pylist()), np.uint8).reshape(len(counts), -1)
    own = pc.binary_length(part.column("counts")).to_numpy() // 4
    quotient = np.repeat(part.column("place").to_numpy() & ((1 << 56) - 1), own).astype(np.uint64)
    low = np.zeros((len(counts), 8), np.uint8)
    low[:, :8 - quotient_bytes] = data[:, :8 - quotient_bytes]
    first = low.view("<u8")[:, 0] | quotient << np.uint64(64 - 8 * quotient_bytes)
    rest = np.ascontiguousarray(data[:, 8 - quotient_bytes:]).view("<u8")
    return summed([first, *(rest[:, i] for i in range(n_words - 1))], counts)


def frequent_phrases(texts: DataFrame, sizes: range, frequent: DataFrame, seed: int, least: int,
                     quotient_bytes: int) -> DataFrame:
    """``ids, permuted, f`` of phrases of these lengths that occur ``least`` times or more.

    ``frequent`` has the permuted ids of the frequent phrases one word shorter than the shortest.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap_of(frequent))
    width = sizes[0] - 1

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for ids, *_ in word_blocks(batches, seed):
            shorter = [ids[i:len(ids) - width + 1 + i] for i in range(width)]
            known = in_bitmap(bitmap, permute(shorter)) & np.logical_and.reduce([s != 0 for s in shorter])
            for n in sizes:
                reach = max(len(ids) - n + 1, 0)
                starts = np.flatnonzero(np.logical_and.reduce([known[i:i + reach] for i in range(n - width + 1)]))
                if len(starts):
                    yield filter_rows([ids[starts + i] for i in range(n)], quotient_bytes)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches):
            length = batch.column("place").to_numpy() >> 56
            bounds = run_bounds(length)
            for first, last in zip(bounds, bounds[1:]):
                n = int(length[first])
                rows, found = merged(batch.slice(first, last - first), n, quotient_bytes)
                often = found >= least
                rows, found = [r[often] for r in rows], found[often]
                ids = np.column_stack([permute(rows), *rows[1:]]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * n, ids.ravel()),
                     pa.array(rows[0].view(np.int64)), pa.array(found)], names=["ids", "permuted", "f"])

    return (texts.mapInArrow(count_all, "place long, remainders binary, counts binary")
            .repartition("place").sortWithinPartitions("place")
            .mapInArrow(merge, "ids array<long>, permuted long, f long"))


def count_words(texts: DataFrame, seed: int) -> DataFrame:
    """``lang, word, id, f`` of every distinct word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lang, word, names, words in word_blocks(batches, seed):
            pair, first, found = np.unique(lang * len(words) + word, return_index=True, return_counts=True)
            real = pair % len(words) != pc.index(words, b".").as_py()
            pair, first, found = pair[real], first[real], found[real]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()).take(pa.array(pair // len(words))),
                 words.take(pa.array(pair % len(words))).cast(pa.string()),
                 pa.array(ids[first].view(np.int64)), pa.array(found)], names=["lang", "word", "id", "f"])

    return (texts.mapInArrow(run, "lang string, word string, id long, f long")
            .groupBy("lang", "word", "id").agg(F.sum("f").alias("f")))


def told_apart(texts: DataFrame, least: int) -> tuple[DataFrame, int]:
    """The counted words and a seed under which no frequent word shares its id, and none has 0."""
    for seed in count():
        words = stage(count_words(texts, seed), "words")
        shared = words.groupBy("id").agg(F.count("*").alias("n"), F.max("f").alias("f"))
        if shared.where((F.col("n") > 1) & (F.col("f") >= least) | (F.col("id") == 0)).isEmpty():
            return words, seed


def best_cuts(counted: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its lowest-scoring cut: ``ids, a, l, r, score``.

    Scores are computed as decimals: their products may pass 64 bits.
    """
    n_words = F.size("ids")
    cuts = counted.where(n_words > 1).select(
        "ids", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), n_words - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("ids", F.lit(1), F.col("k")),
                             "right": F.slice("ids", F.col("k") + 1, n_words - F.col("k"))})
    side = lambda key, name: counted.select(F.col("ids").alias(key), F.col("f").alias(name))
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div cast(l + r as decimal(20, 0))")
    return (cuts.join(side("left", "l"), "left").join(side("right", "r"), "right")
            .groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("ids", "a", "cut.l", "cut.r", "cut.score"))


def most_within(counted: DataFrame) -> DataFrame:
    """For phrases inside longer ones, the occurrences of the most frequent longer one."""
    n_words = F.size("ids")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), n_words - 1), lambda size: F.transform(
        F.sequence(F.lit(1), n_words - size + 1), lambda first: F.slice("ids", first, size))))
    return (counted.where(n_words > 2).select("f", F.explode(inner).alias("ids"))
            .groupBy("ids").agg(F.max("f").alias("longer")))


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). Phrases of 2 to 4 words lie within
    a piece of text and occur ``a`` times, at least ``least``. A phrase is cut where its parts, with
    ``l`` and ``r`` occurrences, score lowest; ``n`` counts the language's words. A phrase most of whose
    occurrences lie in one longer phrase is left out. Repeated rows count as often as they occur; a
    language without such phrases, or an empty table, gives no row.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_bytes().alias("bytes"))
    words, seed = told_apart(texts, least)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    per_quotient = (words.agg(F.sum("f")).first()[0] or 0) // PER_QUOTIENT
    quotient_bytes = max(2, (per_quotient.bit_length() + 7) // 8)
    frequent = words.where(F.col("f") >= least)
    pairs = stage(frequent_phrases(texts, range(2, 3), frequent.select("id"), seed, least, quotient_bytes), "pairs")
    longer = frequent_phrases(texts, range(3, LONGEST + 1), pairs.select("permuted"), seed, least, quotient_bytes)
    counted = stage(frequent.select(F.array("id").alias("ids"), "f")
                    .unionByName(pairs.select("ids", "f")).unionByName(longer.select("ids", "f")), "phrases")
    kept = (best_cuts(counted).join(most_within(counted), "ids", "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < WITHIN * F.col("a"))))
    spelled = (kept.select("ids", F.posexplode("ids").alias("nth", "id")).join(frequent, "id")
               .groupBy("ids").agg(F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(
                   F.collect_list(F.struct("nth", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    best = (kept.join(spelled, "ids").withColumn("part", part)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrases_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of the stored documents."""
    return collocations(table(spark, root, "documents"))


ship(__name__)

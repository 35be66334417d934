"""Score texts by the likelihood of all their segmentations into subword pieces.

The pieces come from an existing vocabulary. Its scores rank them; expected counts over all distinct
training words turn the ranks into probabilities. A word of the training texts is a piece as well, so
what the model knows grows with the corpus. The probability of a word is the sum over every way to
split it into pieces, found by one forward pass in log space, and that of a text is the product over
its words and its end. Segmentations never cross words, so each distinct word is computed once.
Training texts are counted by language, and a text's probability is summed over all languages.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from math import exp, log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetsync.llm.common import held_out, kept_by_worker, ship, stage, table, text_bytes

WORD_START = "▁"
LONGEST_PIECE = 16
SMOOTHING = 0.1
# The most frequent words, sent to every task: bounds what a task and the driver hold. All other
# words are looked up by a join.
FREQUENT_WORDS = 120_000
# Languages with word counts of their own; all others share one more set.
OWN_LANGUAGES = 7

Pieces = dict[str, tuple[int, float]]  # text of a piece: its id and log probability
Reach = dict[str, int]  # last two characters: length of the longest piece that ends with them


def vocabulary(path: str) -> tuple[list[str], np.ndarray]:
    """Pieces of a vocabulary file and probabilities from their scores, which are minus ranks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    rank = np.array([-min(model.get_score(i), 0.0) for i in range(size)])
    share = 1 / (rank + 10)
    return [model.id_to_piece(i) for i in range(size)], share / share.sum()


def as_pieces(names: list[str], share: np.ndarray) -> Pieces:
    return {name: (i, log(p)) for i, (name, p) in enumerate(zip(names, share.tolist()))
            if len(name) <= LONGEST_PIECE or name.startswith("<0x")}


def reach_of(pieces: Pieces) -> Reach:
    reach: Reach = {}
    for name in pieces:
        reach[name[-2:]] = max(len(name), reach.get(name[-2:], 1))
    return reach


def log_sum(values: list[float]) -> float:
    if len(values) == 1:
        return values[0]
    top = max(values)
    return top + log(sum([exp(v - top) for v in values]))


def spelled(character: str, pieces: Pieces) -> list[tuple[int, float]]:
    """The byte pieces of a character that has no piece of its own."""
    return [pieces[f"<0x{b:02X}>"] for b in character.encode()]


def log_likelihood(word: str, pieces: Pieces, reach: Reach) -> float:
    """Log of the summed probability of all ways to split a word: one forward pass."""
    alpha = [0.0]
    for end in range(1, len(word) + 1):
        terms = []
        for start in range(max(0, end - reach.get(word[max(end - 2, 0):end], 1)), end):
            found = pieces.get(word[start:end])
            if found is not None:
                terms.append(alpha[start] + found[1])
        if word[end - 1] not in pieces:
            terms.append(alpha[-1] + sum([p for _, p in spelled(word[end - 1], pieces)]))
        alpha.append(log_sum(terms))
    return alpha[-1]


def add_expected(word: str, pieces: Pieces, reach: Reach, totals: np.ndarray) -> None:
    """Add to ``totals`` how often each piece is expected in a word."""
    alpha, lattice = [0.0], []
    for end in range(1, len(word) + 1):
        edges = []
        for start in range(max(0, end - reach.get(word[max(end - 2, 0):end], 1)), end):
            found = pieces.get(word[start:end])
            if found is not None:
                edges.append((start, found[0], found[1]))
        if word[end - 1] not in pieces:
            bytes_ = spelled(word[end - 1], pieces)
            edges.append((end - 1, [i for i, _ in bytes_], sum([p for _, p in bytes_])))
        alpha.append(log_sum([alpha[start] + share for start, _, share in edges]))
        lattice.append(edges)
    # What reaches the end of the word, passed back along the edges as shares of one.
    weight = [0.0] * len(word) + [1.0]
    for end in range(len(word), 0, -1):
        if weight[end]:
            for start, ids, share in lattice[end - 1]:
                part = weight[end] * exp(alpha[start] + share - alpha[end])
                totals[ids] += part
                weight[start] += part


def count_words(docs: DataFrame, n_groups: int) -> DataFrame:
    """``word, n_all, n_train, n_0, ...``: occurrences in all rows, in training rows, and in those of
    each group. ``place`` numbers a row's group; rows without one are not trained on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[int | None, Counter] = {}
            for text, place in zip(batch.column("bytes"), batch.column("place").to_pylist()):
                counts.setdefault(place, Counter()).update(text.as_py().lower().split())
            for place, own in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(own), pa.binary()), pa.array([place] * len(own), pa.int32()),
                     pa.array(list(own.values()), pa.int64())], names=["word", "place", "n"])

    def occurring(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (docs.select("place", text_bytes().alias("bytes"))
            .mapInArrow(run, "word binary, place int, n long").groupBy("word")
            .agg(F.sum("n").alias("n_all"), occurring(F.col("place").isNotNull()).alias("n_train"),
                 *[occurring(F.col("place") == k).alias(f"n_{k}") for k in range(n_groups)]))


def fit_pieces(words: DataFrame, names: list[str], share: np.ndarray) -> np.ndarray:
    """Probabilities of all pieces and, last, of a text's end, from the training words.

    Each distinct word counts once: pieces have to spell words that training lacks, and frequent
    words say little about those.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, totals = as_pieces(names, share), np.zeros(len(names))
        reach = reach_of(pieces)
        for batch in batches:
            for word in batch.column("word"):
                add_expected(WORD_START + word.as_py().decode(), pieces, reach, totals)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])],
                                         names=["piece", "total"])

    rows = (words.where("n_train > 0").select("word")
            .mapInArrow(run, "piece long, total double")
            .groupBy("piece").agg(F.sum("total").alias("total")).toPandas())  # one row per piece
    totals = np.full(len(names) + 1, SMOOTHING)
    totals[rows["piece"].to_numpy(int)] += rows["total"].to_numpy(float)
    totals[-1] += 1
    return totals / totals.sum()


def word_scores(words: DataFrame, names: list[str], share: np.ndarray) -> DataFrame:
    """``words`` with ``log10_p``, the log10 probability of each word over all segmentations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = as_pieces(names, share)
        reach = reach_of(pieces)
        for batch in batches:
            scores = [log_likelihood(WORD_START + w.as_py().decode(), pieces, reach) / log(10)
                      for w in batch.column("word")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "log10_p"])

    return words.mapInArrow(run, StructType([*words.schema, StructField("log10_p", DoubleType())]))


def grouped(docs: DataFrame) -> tuple[DataFrame, list[int]]:
    """``docs`` with ``place``, the number of a training row's language, and the rows of each.

    The most frequent languages have a group each and all others share one.
    """
    learned = docs.where("learn")
    top = (learned.groupBy("lang").count().orderBy(F.desc("count"), "lang")
           .limit(OWN_LANGUAGES).collect())
    sizes = [row["count"] for row in top]
    place = F.lit(len(top))
    for k, row in enumerate(top):
        place = F.when(F.col("lang").eqNullSafe(F.lit(row["lang"])), k).otherwise(place)
    rest = learned.count() - sum(sizes)
    return (docs.withColumn("place", F.when(F.col("learn"), place).cast("int")),
            sizes + [rest] if rest or not sizes else sizes)


def score_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per document of ``docs(doc_id, text, lang, learn)``, with counts and both scores.

    Learned from the rows where ``learn`` holds. Words are separated by ASCII white space, with A-Z
    in lower case, and every text ends with one more token; null and empty texts have that alone.
    ``base_score`` is that of smoothed word counts. ``score`` is that of the lattice, summed over the
    languages a text may be in; only training rows tell theirs.
    """
    names, share = vocabulary(vocabulary_path)
    keyed, sizes = grouped(docs.select(
        "doc_id", "text", "lang", "learn", F.monotonically_increasing_id().alias("row_key")))
    groups = range(len(sizes))
    counted = stage(count_words(keyed, len(sizes)), "words")
    ends = sum(sizes)
    columns = ["n_train", *[f"n_{k}" for k in groups]]
    found = counted.agg(*[F.sum(c) for c in columns], *[F.count_if(F.col(c) > 0) for c in columns]).first()
    # Tokens and kinds of tokens, text ends included: first of all training rows, then by group.
    tokens = [(n or 0) + own for n, own in zip(found, [ends, *sizes])]
    kinds = [n + (own > 0) for n, own in zip(found[len(columns):], [ends, *sizes])]
    total = tokens[0]
    share = fit_pieces(counted, names, share)
    scored = stage(word_scores(counted, names, share[:-1]), "word_scores")

    def base(count: Column) -> Column:
        return F.log10((count + SMOOTHING) / F.lit(SMOOTHING * (kinds[0] + 1) + total))

    def mixed(count: Column, rest: Column, level: int) -> Column:
        """Log10 of a word's own share and of ``rest``, weighted by how often new words came."""
        both = max(tokens[level] + kinds[level], 1)
        rest = rest + log10(max(kinds[level], 1) / both)
        return F.when(count > 0, F.log10(count / F.lit(both) + F.pow(F.lit(10.0), rest))).otherwise(rest)

    def values(n_train: Column, own: list[Column], log10_p: Column) -> list[Column]:
        """Of a word: whether it is known, its base score, and its score in each group."""
        overall = mixed(n_train, log10_p, 0)
        return [(n_train > 0).cast("double").alias("known"), base(n_train).alias("base"),
                *[mixed(own[k], overall, k + 1).alias(f"model_{k}") for k in groups]]

    def of_word() -> list[Column]:
        return values(F.col("n_train"), [F.col(f"n_{k}") for k in groups], F.col("log10_p"))

    sums_of = ["known", "base", *[f"model_{k}" for k in groups]]
    frequent = scored.orderBy(F.desc("n_all"), "word").limit(FREQUENT_WORDS).select(
        "word", *of_word()).toPandas()
    spark = docs.sparkSession
    end = np.array(spark.range(1).select(*values(
        F.lit(ends), [F.lit(n) for n in sizes], F.lit(log10(share[-1])))).first(), dtype=float)
    shared = spark.sparkContext.broadcast(
        (frequent["word"].map(bytes).tolist(), frequent.iloc[:, 1:].to_numpy(float)))
    key = ("frequent words", os.urandom(8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table_ = kept_by_worker(key, lambda: (
            {w: i for i, w in enumerate(shared.value[0])}, shared.value[1]))
        for batch in batches:
            sums, lengths, rare = [], [], []
            for text in batch.column("bytes"):
                words = text.as_py().lower().split()
                places = list(map(known.get, words))
                other = Counter([w for w, i in zip(words, places) if i is None])
                inside = np.array([i for i in places if i is not None], dtype=np.int64)
                sums.append(table_[inside].sum(axis=0) + end)
                lengths.append(len(words) + 1)
                rare.append([{"word": w, "n": n} for w, n in other.items()])
            sums = np.array(sums).reshape(-1, len(end))
            kind = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"), batch.column("learn"),
                 pa.array(lengths, pa.int64()), pa.array(rare, kind), *map(pa.array, sums.T)],
                names=["row_key", "doc_id", "learn", "n_tokens", "rare", *sums_of])

    partial = stage(keyed.select(
        "row_key", F.col("doc_id").cast("long"), "learn", text_bytes().alias("bytes")).mapInArrow(
        run, "row_key long, doc_id long, learn boolean, n_tokens long, "
             "rare array<struct<word:binary,n:long>>, " + ", ".join(f"{c} double" for c in sums_of)),
        "text_scores")
    rest = (partial.select("row_key", F.inline("rare"))
            .join(scored.select("word", *of_word()), "word").groupBy("row_key")
            .agg(*[F.sum(F.col("n") * F.col(c)).alias(f"rare_{c}") for c in sums_of]))
    both = {c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0)) for c in sums_of}
    by_group = F.array(*[both[f"model_{k}"] + F.lit(log10(max(sizes[k], 1) / max(ends, 1)))
                         for k in groups])
    return (partial.join(rest, "row_key", "left")
            .withColumns({"by_group": by_group, "top": F.array_max(by_group)}).select(
                "doc_id", "learn", "n_tokens", both["known"].cast("long").alias("n_known"),
                F.lit(total).cast("long").alias("train_tokens"), both["base"].alias("base_score"),
                (F.col("top") + F.log10(F.aggregate("by_group", F.lit(0.0), lambda found, x:
                 found + F.pow(F.lit(10.0), x - F.col("top"))))).alias("score")))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learned outside the held-out tenth."""
    docs = table(spark, root, "documents").select(
        "doc_id", "text", "lang", (~held_out(10)).alias("learn"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_texts(docs, path).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


ship(__name__)

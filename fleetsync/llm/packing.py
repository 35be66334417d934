"""Pack tokenised documents into fixed-length training sequences with dynamic programming.

Documents keep their stored order. A sequence is a window of the token stream; windows are cut
at the end of a document or of a sentence, where padding plus a penalty for cutting a document
is least. A padded window costs a full sequence, so the last tokens of a stream, too few for
one, go into windows whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.common import kept_by_worker, ship, table

SEQUENCE = 2048
END_ID = 1
# Padding tokens that avoiding a cut is worth: within a document, and within a sentence.
CUT_DOCUMENT, CUT_SENTENCE = 8, 32
# Sentences of more tokens than this may also be cut after every so many.
LONG_SENTENCE = 64
# Tokens planned at once: bounds a worker's memory.
PLAN_TOKENS = 1 << 20

# How byte-level BPE of this vocabulary splits a text before it merges bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids array<int>")


class Encoder:
    """Token ids of whole texts under a byte-level BPE vocabulary; equal to those of ``tokenizers``.

    ``tiktoken`` needs less than half the time and keeps nothing between texts. It gives up on a
    million white-space characters in a row; such a text goes to ``tokenizers``.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        self.vocabulary = vocabulary
        with open(f"{vocabulary}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.specials = {END_OF_TEXT: len(ranks)}
        self.bpe = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks,
                                     special_tokens=self.specials)
        self.ends_sentence = np.zeros(len(ranks) + 1, dtype=bool)
        self.ends_sentence[[rank for token, rank in ranks.items()
                            if token.endswith((b".", b"!", b"?", b"\n"))]] = True

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.bpe.encode_to_numpy(text, allowed_special=set(self.specials))
        except ValueError:
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, dtype="<u4")

    @cached_property
    def patient(self):
        """The tokenizer that takes any text."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.vocabulary}.json")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def plan_windows(ends: np.ndarray, cost: np.ndarray, length: int) -> list[int]:
    """Ends of the windows that cut a stream with least padding plus cost of cuts.

    ``ends`` are the ascending places where a window may end, the last being the stream's end, no
    two more than ``length`` apart; ``cost[i]`` is what a cut at ``ends[i]`` costs. A window from
    i to j costs ``length - (ends[j] - ends[i]) + cost[j]``, so the best i is the least
    ``best[i] + ends[i]`` in reach: a queue with ascending values holds it at its front.
    """
    places, costs = [0, *ends.tolist()], [0, *cost.tolist()]
    value, came = [0], [0]
    queue = deque([0])
    for j in range(1, len(places)):
        at = places[j]
        while places[queue[0]] < at - length:
            queue.popleft()
        i = queue[0]
        best = value[i] + length + costs[j]  # value holds best + place
        came.append(i)
        value.append(best)
        while queue and value[queue[-1]] >= best:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = came[j]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, length: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut and what each cut costs; overlong sentences get places of their own."""
    cost = np.full(len(ids) + 1, -1, dtype=np.int32)
    cost[np.flatnonzero(ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]) + 1] = CUT_DOCUMENT
    cost[doc_ends] = 0
    places = np.flatnonzero(cost >= 0)
    gaps = np.diff(np.r_[0, places])
    step = min(LONG_SENTENCE, length)
    for i in np.flatnonzero(gaps > step):
        cost[np.arange(places[i] - gaps[i] + step, places[i], step)] = CUT_SENTENCE
    places = np.flatnonzero(cost >= 0)
    places = places[places > 0]
    return places, cost[places]


def powers_of_two(size: int) -> list[int]:
    """Descending powers of two that sum to ``size``."""
    return [1 << bit for bit in reversed(range(size.bit_length())) if size >> bit & 1]


def pack_stream(batches: Iterator[tuple[list, list[np.ndarray]]], ends_sentence: np.ndarray,
                first_sequence: int, length: int = SEQUENCE) -> Iterator[list[tuple]]:
    """Rows of ``PIECES`` for a stream of (document ids, token ids); holds one plan's tokens."""
    docs: list[tuple] = []  # (doc_id, ids not packed yet, start of these, tokens in all)
    held, sequence = 0, first_sequence

    def emit(sizes: list[int]) -> list[tuple]:
        nonlocal docs, held, sequence
        rows, at, used = [], 0, 0
        for size in sizes:
            offset = 0
            while offset < size:
                doc_id, ids, start, total = docs[at]
                take = min(size - offset, len(ids) - used)
                rows.append((doc_id, start + used, take, total, sequence, offset,
                             ids[used:used + take]))
                offset += take
                used += take
                if used == len(ids):
                    at, used = at + 1, 0
            sequence += 1
            held -= size
        docs = docs[at:]
        if used:
            doc_id, ids, start, total = docs[0]
            docs[0] = (doc_id, ids[used:], start + used, total)
        return rows

    def plan() -> list[int]:
        ids = np.concatenate([d[1] for d in docs])
        doc_ends = np.cumsum([len(d[1]) for d in docs])
        cuts = plan_windows(*cut_places(ids, doc_ends, ends_sentence, length), length)
        return np.diff([0, *cuts]).tolist()

    for doc_ids, encoded in batches:
        for doc_id, ids in zip(doc_ids, encoded):
            docs.append((doc_id, ids, 0, len(ids)))
            held += len(ids)
        if held >= PLAN_TOKENS:
            yield emit(plan()[:-1])  # the last window is planned again with what follows
    if held:
        sizes = plan()
        yield emit(sizes[:-1] + powers_of_two(sizes[-1]))


def packer(vocabulary: str, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that turns a partition's (doc_id, text) into batches of ``PIECES``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_by_worker(("Encoder", vocabulary), lambda: Encoder(vocabulary))
        end = np.array([END_ID], dtype="<u4")

        def encoded():
            for batch in batches:
                for start in range(0, batch.num_rows, 500):
                    part = batch.slice(start, 500)
                    yield (part.column("doc_id").to_pylist(),
                           [np.concatenate([encode(text.as_py()), end]) for text in part.column("text")])

        first = TaskContext.get().partitionId() << 40
        for rows in pack_stream(encoded(), encode.ends_sentence, first, length):
            if rows:
                *columns, ids = zip(*rows)
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(column, pa.int64()) for column in columns),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(np.concatenate(ids).view("<i4")))],
                    names=[c.split()[0] for c in PIECES.split(", ")])

    return run


def whole_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document in a sequence; see ``PIECES`` for the columns.

    A sequence is the ``ids`` of its pieces, joined in the order of ``offset``.
    ``docs`` has ``doc_id`` and ``text``. ``vocabulary`` is the path of a byte-level BPE vocabulary
    without its ending, on every executor: ``.tiktoken`` holds its ranks, ``.json`` the tokenizer.
    Each document is its token ids and the end id; a null or empty text is the end id alone. Each
    stored partition is packed by itself, so nothing is shuffled; repeated rows are packed as often
    as they occur.
    """
    return whole_texts(docs).mapInArrow(packer(vocabulary, length), PIECES)


def checksums(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``PIECES`` with the CRC32 of the ids, as numbers of four bytes, in their place."""
    for batch in pieces:
        ids = batch.column("ids")
        values, ends = ids.values.to_numpy(), ids.offsets.to_pylist()
        crc = pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
        yield batch.drop_columns(["ids"]).append_column("ids_crc32", crc)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pack = packer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"), SEQUENCE)
    found = whole_texts(table(spark, root, "documents")).mapInArrow(
        lambda batches: checksums(pack(batches)), PIECES.replace("ids array<int>", "ids_crc32 long"))
    return found.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


ship(__name__)

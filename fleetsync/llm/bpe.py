"""Byte-pair encoding of whole corpora with a prefix-sharing trie.

The encoding of a word is fixed by the last token of each of its prefixes: the last token of a
prefix is the one suffix token that stays apart from the last token before it. Distinct words are
visited in sorted order, which is depth-first order in their trie, so the states of a shared
prefix are computed once and a word adds only its own letters.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.common import kept_by_worker, ship, table

# Distinct pieces of text and token pairs kept per worker; beyond them the tables start anew.
KNOWN_PIECES, KNOWN_PAIRS = 600_000, 1_000_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return {b: chr(b) if b in shown else chr(next(spare)) for b in range(256)}


class TrieEncoder:
    """Tokens of words under a BPE merge table whose word ends carry a suffix."""

    def __init__(self, merges: Iterable[tuple[str, str]], vocabulary: dict[str, int], suffix: str):
        self.suffix = suffix
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        self.made = {left + right: (i, left, right) for (left, right), i in self.rank.items()}
        if len(self.made) != len(self.rank):
            raise ValueError("each token must be made by one merge")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.tokens = {t for t in vocabulary if t not in self.made}
        for token, (i, left, right) in self.made.items():  # parts are made before the whole
            if left in self.tokens and right in self.tokens and self.apart(left, right, i):
                self.tokens.add(token)
        self.longest = max(map(len, self.tokens))

    def apart(self, left: str, right: str, before: int | None = None) -> bool:
        """Whether two neighbouring tokens stay apart under all merges ranked before ``before``.

        Merges are undone from the latest: at each point the tokens at the border would have
        merged if their own merge came before the one undone last.
        """
        limit = len(self.rank) if before is None else before
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            made_left = self.made.get(left, (-1, "", ""))
            made_right = self.made.get(right, (-1, "", ""))
            if made_left[0] < 0 and made_right[0] < 0:
                return True
            if made_left[0] > made_right[0]:
                limit, left = min(limit, made_left[0]), made_left[2]
            else:  # of equal merges the left one comes first, so the border's would come first
                limit, right = min(limit, made_right[0] + 1), made_right[1]

    def last_token(self, word: str, end: int, last: list[str], suffix: str = "") -> str:
        """The last token of ``word[:end]``, given those of all shorter prefixes."""
        for start in range(end - 1, max(-1, end - self.longest - 1), -1):
            token = word[start:end] + suffix
            if token in self.tokens:
                if start == 0:
                    return token
                pair = (last[start], token)
                fits = self.pairs.get(pair)
                if fits is None:
                    fits = self.pairs[pair] = self.apart(*pair)
                if fits:
                    return token
        raise ValueError(f"the vocabulary lacks a part of {word!r}")

    def encode(self, words: Iterable[str]) -> dict[str, list[str]]:
        """The tokens of each distinct, non-empty word."""
        out: dict[str, list[str]] = {}
        before, last = "", [""]  # last[n]: last token of the first n letters
        if len(self.pairs) > KNOWN_PAIRS:
            self.pairs.clear()
        for word in sorted(set(words)):
            shared = len(os.path.commonprefix([before, word]))
            del last[shared + 1:]
            for end in range(len(last), len(word)):
                last.append(self.last_token(word, end, last))
            token = self.last_token(word, len(word), last, self.suffix)
            tokens, place = [token], len(word) - len(token) + len(self.suffix)
            while place:
                tokens.append(last[place])
                place -= len(last[place])
            out[word] = tokens[::-1]
            before = word
        return out


class TextEncoder:
    """Ids of whole texts, as space-joined strings, for a tokenizer file.

    White space separates words in these files and is dropped, so every distinct piece between
    spaces is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if spec["decoder"] is not None or split["behavior"] != "Removed" or not split["invert"]:
            raise ValueError(f"{path} is not a tokenizer that drops white space")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.letters = byte_letters()
        self.ids = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.between = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.trie = TrieEncoder([tuple(m) for m in model["merges"]], self.ids,
                                model["end_of_word_suffix"])
        # Ids of words and of pieces, each after a space, so that joined strings need no separator.
        self.known_words: dict[str, str] = {}
        self.known_ids: dict[str, str] = {}

    def as_letters(self, word: str) -> str:
        if word.isascii() and word.isprintable():
            return word
        return "".join(map(self.letters.__getitem__, word.encode()))

    def parts(self, piece: str) -> list[str]:
        """Special tokens and words of a piece that may hold special tokens."""
        return [word for part in self.between.split(piece) for word in (
            [part] if part in self.special else self.words.findall(self.normalize(part)))]

    def learn(self, new: list[str]) -> None:
        """Encode pieces of text that are not known yet."""
        # One call normalises all pieces, unless some hold white space themselves.
        whole = self.normalize(" ".join(new)).split(" ")
        if len(whole) != len(new):
            whole = [self.normalize(piece) for piece in new]
        split = [self.parts(piece) if "<|" in piece else self.words.findall(own)
                 for piece, own in zip(new, whole)]
        unseen = {w: self.as_letters(w) for words in split for w in words
                  if w not in self.known_words}
        encoded = self.trie.encode(unseen.values())
        for word, letters in unseen.items():
            self.known_words[word] = "".join([f" {self.ids[t]}" for t in encoded[letters]])
        for piece, words in zip(new, split):
            self.known_ids[piece] = "".join([self.known_words[w] for w in words])

    def __call__(self, texts: list[str]) -> Iterator[str]:
        if len(self.known_ids) > KNOWN_PIECES:
            self.known_ids.clear()
        if len(self.known_words) > KNOWN_PIECES:
            self.known_words.clear()
        for token, i in self.special.items():
            self.known_words[token] = f" {i}"
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = {p for pieces in split for p in pieces if p not in self.known_ids}
        self.learn(list(new))
        for pieces in split:
            yield "".join(map(self.known_ids.__getitem__, pieces))[1:]


def token_names(path: str) -> dict[str, str]:
    """The token of each id, written as text, in a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    return {str(i): token for token, i in spec["model"]["vocab"].items()} | {
        str(t["id"]): t["content"] for t in spec["added_tokens"]}


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids``: token ids joined by a space.

    ``tokenizer`` is a file on a path that every executor has. Null and empty texts give an empty
    string. Rows stay as they are, repeated or not; nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_by_worker(("TextEncoder", tokenizer), lambda: TextEncoder(tokenizer))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = list(encode(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.string())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text")
                       ).mapInArrow(run, "doc_id long, ids string")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, decoded``: the text of token ids, which are joined by a space.

    ``tokenizer`` is the file that the ids come from. Tokens are joined by a space, as these files
    have no decoder of their own. Null and empty ids give an empty text; an unknown id is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = kept_by_worker(("token_names", tokenizer), lambda: token_names(tokenizer))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                decoded = [" ".join(map(names.__getitem__, ids.split(" "))) if ids else ""
                           for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(
        run, "doc_id long, ids string, decoded string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = decode_documents(encode_documents(table(spark, root, "documents"), path), path)
    return found.select(
        "doc_id", F.when(F.col("ids") == "", F.lit(0)).otherwise(F.size(F.split("ids", " ")))
        .cast("long").alias("n_tokens"),
        F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


ship(__name__)

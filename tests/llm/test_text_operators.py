"""Operators on texts, against brute force, exact round trips and held-out labels."""

import os
import random
import re
import zlib
from collections import Counter
from itertools import product
from math import log10
from string import ascii_letters, digits

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetsync.llm import bpe, likelihood, packing, quality, rules, secret_scan, simhash

WORDS = "stone river cloud maple winter harbor lantern copper meadow signal garden thunder".split()
# Rows that any table may hold: null and empty texts, repeated rows and ids, no id, odd spaces.
ODD = [(1, None), (2, ""), (2, ""), (None, "no id here"), (3, " \t\n "), (4, "a"), (4, "b  c\x1fd"),
       (5, "İΣ ß é ́x 日本語 😀<|endoftext|>!"), (6, "word " * 3000)]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", ".\n"]) for _ in range(n))


def rows_of(spark, rows, extra=True):
    """Documents with columns that are named like the operators' own."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({"score": F.lit("x"), "bucket": F.lit(1)}) if extra else frame


def tokenizer(name):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    noise = ["".join(rng.choice("aaabcdeth  \n'.éß1\t") for _ in range(40)) for _ in range(60)]
    return [*ODD, *((100 + i, t) for i, t in enumerate(noise + [prose(rng, 300) for _ in range(9)]))]


def test_bpe_equals_the_tokenizers_library(spark, texts):
    file = tokenizer("word_bpe_49k.json")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_documents(rows_of(spark, texts), path)
    got = Counter(map(tuple, bpe.decode_documents(encoded, path).collect()))
    ids = [file.encode(t or "", add_special_tokens=False).ids for _, t in texts]
    assert got == Counter(
        (d, " ".join(map(str, i)), file.decode(i, skip_special_tokens=False))
        for (d, _), i in zip(texts, ids))
    stored = spark.createDataFrame([(1, "0 700 41"), (2, ""), (3, None)], "doc_id long, ids string")
    assert [r["decoded"] for r in bpe.decode_documents(stored, path).orderBy("doc_id").collect()] == [
        file.decode([0, 700, 41], skip_special_tokens=False), "", ""]


def test_packing_is_gapless_and_holds_every_token_once(spark, texts):
    file = tokenizer("byte_bpe_50k.json")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    pieces = packing.pack_documents(rows_of(spark, texts, False).coalesce(1), path, 256)
    sums = pieces.mapInArrow(packing.checksums, packing.PIECES.replace("ids array<int>", "ids_crc32 long"))
    found = pieces.toPandas()
    found["ids_crc32"] = sums.toPandas()["ids_crc32"]
    docs = iter([file.encode(t or "", add_special_tokens=False).ids + [1] for _, t in texts])
    for _, piece in found.iterrows():  # pieces come in stored order
        if piece["start"] == 0:
            ids = next(docs)
        own = ids[piece["start"]:piece["start"] + piece["length"]]
        assert len(own) == piece["length"] > 0 and piece["doc_tokens"] == len(ids)
        assert piece["ids"].tolist() == own
        assert piece["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
    assert next(docs, None) is None
    ends = found["offset"] + found["length"]
    assert (found["offset"] == ends.groupby(found["sequence_id"]).shift(fill_value=0)).all()
    assert ends.max() <= 256


def test_full_tables_of_known_pieces_start_anew(texts, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_PIECES", 20)
    whole, file = [t or "" for _, t in texts], tokenizer("word_bpe_49k.json")
    encode = bpe.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for start in [*range(0, len(whole), 7), *range(0, len(whole), 5)]:
        part = whole[start:start + 10]
        for text, words in zip(part, encode(part)):
            assert words == " ".join(map(str, file.encode(text, add_special_tokens=False).ids))


def test_packed_ids_equal_the_tokenizers_library(texts):
    file = tokenizer("byte_bpe_50k.json")
    encode = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))
    rng = random.Random(8)
    odd = ["".join(rng.choice(" \n\t\r\u00a0\u2003'sdt.<|>aé9日\u0301\u200d😀") for _ in range(60)) for _ in range(300)]
    for text in [t or "" for _, t in texts] + odd + ["x" + " " * 1_200_000 + "y", " <|endoftext|> \n"]:
        assert encode(text).tolist() == file.encode(text, add_special_tokens=False).ids


def test_window_plan_is_optimal():
    rng = np.random.default_rng(5)
    for _ in range(30):
        ends = np.cumsum(rng.integers(1, 5, 9))
        cost = rng.integers(0, 4, 9)
        cost[-1] = 0

        def total(cuts):
            return sum(8 - (b - a) + cost[list(ends).index(b)] for a, b in zip([0, *cuts], cuts))

        every = [[e for e, use in zip(ends, [*pick, 1]) if use] for pick in product([0, 1], repeat=8)]
        fits = [c for c in every if max(np.diff([0, *c])) <= 8]
        assert total(packing.plan_windows(ends, cost, 8)) == min(map(total, fits))


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest id reachable, by brute force over all pairs."""
    label = {n: n for n in nodes}
    while True:
        new = {a: min(label[b] for b in nodes if a == b or linked(a, b)) for a in nodes}
        new = {a: min(v, label[v]) for a, v in new.items()}
        if new == label:
            return label
        label = new


def test_simhash_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    base = [prose(rng, 200) for _ in range(12)]
    rows = [(i, base[i % 12] + " tail" * (i // 12)) for i in range(60)] + [(90, None), (91, "")]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    wanted = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    keyed = rows_of(spark, rows).withColumn("row_key", F.monotonically_increasing_id())
    got = simhash.simhash_groups(keyed).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == wanted
    kept = simhash.keep_one_per_group(rows_of(spark, rows + rows[:5]))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(wanted.values()))
    assert kept.columns == ["doc_id", "text", "score", "bucket"]


def test_links_within_four_bits_are_complete(spark):
    rng = random.Random(2)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), k)) for s in seeds for k in (0, 2, 4, 5)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4)
    links = {(r["a"], r["b"]) for r in found.collect()}
    wanted = groups(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)
    assert wanted == groups(signed, lambda a, b: (a, b) in links or (b, a) in links)


def plain_spans(text):
    """Every match of the plain patterns, then dropped where too short."""
    assign = (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
              r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{secret_scan.KINDS[k]}:{s}:{e}" for s, k, e in sorted(found))


def test_secrets(spark):
    rng = random.Random(4)
    digits = lambda n, of="0123456789abcdef": "".join(rng.choice(of) for _ in range(n))
    # All credentials here are made up for the test.
    rows = [(i, f"é {prose(rng, 30)} Password = '{digits(18)}' {prose(rng, 20)}") for i in range(40)]
    rows += [(50, f"AKIA{digits(16, 'ABCDEF0123')} token=token:abcdefghij {digits(40)}"),
             (51, "api_key:short secret=" + digits(31)), (52, "ſecret=abcdefghijkl"),
             (53, f"see {digits(24)}x9 here"), *ODD]
    docs = rows_of(spark, rows)
    ratio = secret_scan.train(docs)
    got = secret_scan.scan(docs, ratio).toPandas()
    assert Counter(zip(got["doc_id"].fillna(-1), got["base"])) == Counter(
        (-1 if d is None else d, plain_spans(t or "")) for d, t in rows)
    assert got.loc[got["doc_id"] == 53, "spans"].item() == "random:4:30"
    assert got["n_random"].sum() == 1
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs).collect()}
    assert clean[53] == "see [secret] here" and clean[1] is None or clean[1]
    assert not any(plain_spans(t or "") for t in clean.values())


def test_random_strings_of_letters_alone(spark):
    rng = random.Random(7)
    key = lambda n, of=ascii_letters: "".join(rng.choices(of, k=n))
    # All credentials here are made up for the test.
    rows = [(i, f"{prose(rng, 60)} password={key(24, ascii_letters + digits)}") for i in range(200)]
    keys = [key(n) for n in (20, 24, 32, 40)]
    names = ["StoneRiverCloudMaple", "/winter/harbor/lantern/copper", "MEADOW_SIGNAL_GARDEN", "-" * 30 + "x"]
    rows += [(300 + i, f"see {text} here") for i, text in enumerate(keys + names)]
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(rows_of(spark, rows)).collect()}
    assert [clean[300 + i] for i in range(8)] == ["see [secret] here"] * 4 + [f"see {n} here" for n in names]


def labelled(spark, n=600):
    rng = random.Random(6)
    good = [(i, prose(rng, rng.randint(60, 200))) for i in range(n)]
    bad = [(n + i, re.sub(r"(\w+)", r"\1***", prose(rng, 90)) if i % 2 else
            " ".join([rng.choice(WORDS)] * 90)) for i in range(n // 4)]
    labels = spark.createDataFrame([(i, float(i < n)) for i, _ in good + bad],
                                   "doc_id long, label double")
    return rows_of(spark, good + bad), labels, n


def test_quality_scores_on_held_out_rows(spark):
    docs, labels, n = labelled(spark)
    stats = quality.text_statistics(docs)
    model = quality.fit(stats, labels.where("doc_id % 5 <> 0"))
    got = quality.scored(stats, model).where("doc_id % 5 = 0").toPandas()
    assert ((got["score"] >= 0.3) == (got["doc_id"] < n)).mean() > 0.97
    assert got["score"].between(0, 1).all()
    kept = quality.keep_good(docs.union(rows_of(spark, ODD)), labels)
    assert kept.columns == docs.columns and kept.where(f"doc_id between 10 and {n - 1}").count() > 0.98 * n - 10
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()


def test_isotonic_is_monotone_and_keeps_the_mean():
    rng = np.random.default_rng(1)
    counts, totals = rng.integers(1, 9, 50).astype(float), rng.random(50)
    values = quality.isotonic(counts, totals)
    assert (np.diff(values) >= 0).all() and np.isclose((values * counts).sum(), totals.sum())


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(w.count(c) for w in words for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_rules(spark, texts):
    rows = texts + [(200, "x y z\nx y z\n  \n  \nx y"), (201, "a b c a b c a b c")]
    got = rules.text_counts(rows_of(spark, rows)).toPandas()
    assert Counter(map(tuple, got[rules.COUNTS[:5]].itertuples(index=False))) == Counter(
        plain_counts(t) for _, t in rows)
    docs, labels, n = labelled(spark)
    stats = rules.text_counts(docs)
    learned = rules.fit_rules(stats, labels.where("doc_id % 5 <> 0"))
    judged = stats.withColumn("kept", rules.verdict(learned)).where("doc_id % 5 = 0").toPandas()
    assert (judged["kept"] == (judged["doc_id"] < n)).mean() > 0.97
    assert rules.fit_rules(stats, labels.limit(0)) == []


def all_splits(word, pieces):
    if not word:
        return 1.0
    return sum(np.exp(pieces[word[:n]][1]) * all_splits(word[n:], pieces)
               for n in range(1, len(word) + 1) if word[:n] in pieces)


def test_likelihood(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    names, share = likelihood.vocabulary(path)
    pieces = likelihood.as_pieces(names, share)
    reach = likelihood.reach_of(pieces)
    for word in ["▁the", "▁lantern", "▁", "▁été"]:
        assert np.isclose(np.exp(likelihood.log_likelihood(word, pieces, reach)), all_splits(word, pieces))
        totals = np.zeros(len(names))
        likelihood.add_expected(word, pieces, reach, totals)
        assert np.isclose(sum(t * len(names[i]) for i, t in enumerate(totals)), len(word))
    docs = rows_of(spark, texts).withColumns({
        "learn": F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True)), "lang": F.lit(None).cast("string")})
    got = likelihood.score_texts(docs, path).toPandas()
    words = [(d, d is None or d % 3 != 0, re.findall(r"[^\x20\x09-\x0D]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]) for d, t in texts]
    counts = Counter(w for _, learn, own in words if learn for w in own)
    total = sum(counts.values())
    wanted = sorted((-1 if d is None else d, len(own), sum(counts[w] > 0 for w in own), round(sum(
        log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own), 6))
        for d, _, own in words)
    assert wanted == sorted(zip(got["doc_id"].fillna(-1).astype(int), got["n_tokens"], got["n_known"],
                                got["base_score"].round(6)))
    assert (got["train_tokens"] == total).all() and (got["score"] < 0).all()


def test_likelihood_of_rare_words_is_that_of_frequent_ones(spark, texts, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = rows_of(spark, texts, False).withColumns(
        {"learn": F.lit(True), "lang": F.when(F.col("doc_id") % 2 == 0, "xx")})
    columns = ["doc_id", "n_known", "base_score", "score"]
    whole = likelihood.score_texts(docs, path).toPandas()[columns]
    monkeypatch.setattr(likelihood, "FREQUENT_WORDS", 5)
    split = likelihood.score_texts(docs, path).toPandas()[columns]
    order = ["doc_id", "base_score"]
    pd.testing.assert_frame_equal(*(f.round(6).sort_values(order).reset_index(drop=True)
                                    for f in (whole, split)))


def test_likelihood_beats_word_counts_where_texts_keep_to_a_language(spark, monkeypatch):
    """Six invented languages without a common word; the last two share their counts."""
    monkeypatch.setattr(likelihood, "OWN_LANGUAGES", 4)
    rng = random.Random(5)
    words = [[f"{a}{b}{k}" for a in "kalo miru teso".split() for b in "dor lin mas".split()] for k in "abcdef"]
    rows = [(i, " ".join(rng.choices(words[i % 6], k=40)), f"l{i % 6}", i % 5 != 0) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, learn boolean")
    got = likelihood.score_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert not got.where("not learn and score < base_score + 10").count()


def test_large_ids_next_to_none_stay_exact(spark):
    rows = rows_of(spark, [(2 ** 53 + 1, "plain"), (None, "words")]).coalesce(1)
    got = secret_scan.scan(rows, secret_scan.train(rows)).collect()
    assert {r["doc_id"] for r in got} == {2 ** 53 + 1, None}


def test_empty_tables(spark):
    docs = rows_of(spark, [])
    tokens = os.environ["TOKENIZER_DIR"]
    assert not packing.pack_documents(docs, f"{tokens}/byte_bpe_50k").count()
    assert not bpe.encode_documents(docs, f"{tokens}/word_bpe_49k.json").count()
    assert not secret_scan.redact(docs).count()
    assert not simhash.keep_one_per_group(docs).count()
    labels = spark.createDataFrame([], "doc_id long, label double")
    assert not quality.keep_good(docs, labels).count()
    assert not likelihood.score_texts(docs.withColumns({"learn": F.lit(True), "lang": F.lit("xx")}),
                                      f"{tokens}/piece_bpe_32k.model").count()

"""Exact copies, phrases and the audit of filters, against brute force over the same rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from fleetsync.llm import audit, common, phrases, recipes

# Rows that any table may hold: null and empty texts, repeated rows and ids, no id, odd characters.
ODD = [(1, None), (2, ""), (2, ""), (None, "no id here"), (None, "No ID here"), (3, " \t\n "), (4, "É a"),
       (5, "é a"), (5, "É A"), (6, "K"), (7, "k"), (8, "\x1f a\u00a0b"), (None, None)]


def as_docs(spark, rows, partitions=3):
    """Documents with columns that are named like the operators' own."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"group_size": F.lit("x"), "row_key": F.lit(1), "part": F.lit(0)}).repartition(partitions)


def lower(text):
    return (text or "").encode().lower()


def test_chunks_follow_content_and_hold_the_text():
    rng = random.Random(1)
    text = bytes(rng.choice(b"abcdefgh ") for _ in range(60_000))
    parts = recipes.chunks(text)
    assert b"".join(parts) == text and len(parts) > 10
    assert all(recipes.SMALLEST <= len(p) <= recipes.LARGEST for p in parts[:-1])
    moved = recipes.chunks(b"some words before " + text)
    assert len(set(parts) & set(moved)) >= len(parts) - 2
    same = recipes.chunks(b"a" * 50_000)
    assert b"".join(same) == b"a" * 50_000 and len(same) <= 100


def test_blocks_of_a_long_text_give_the_same_cuts(monkeypatch):
    rng = random.Random(2)
    text = bytes(rng.choice(b"abcdefgh ") for _ in range(40_000))
    whole = recipes.possible_cuts(text)
    monkeypatch.setattr(recipes, "BLOCK_BYTES", 1000)
    assert recipes.possible_cuts(text) == whole and whole


@pytest.mark.parametrize("bits, large", [(64, 10_000), (3, 10_000), (64, 2)])
def test_copies_equal_brute_force(spark, monkeypatch, bits, large):
    """With 3-bit hashes nearly all contents share one; few large groups make the rest join by key."""
    monkeypatch.setattr(recipes, "HASH_BITS", bits)
    monkeypatch.setattr(common, "LARGE_GROUPS", large)
    rng = random.Random(3)
    long = ["".join(rng.choice("abc ") for _ in range(9000)) for _ in range(3)]
    changed = long[0][:4000] + "X" + long[0][4001:]
    rows = ODD + [(10 + i, t) for i, t in enumerate(long * 4 + [changed, long[0].upper(), "many"] + ["Many"] * 40)]
    got = recipes.exact_copies(as_docs(spark, rows, 1).withColumn(
        "row_key", F.monotonically_increasing_id())).collect()
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[lower(text)].append(doc_id)
    top = {t: max((i for i in own if i is not None), default=None) for t, own in ids.items()}
    digest = lambda t: hashlib.sha256(t).hexdigest()
    want = Counter((d, top[lower(t)], len(ids[lower(t)]), digest(lower(t))) for d, t in rows)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    kept = [r for r in got if r["kept"]]
    assert sorted(r["text_sha256"] for r in kept) == sorted(map(digest, ids))
    assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_one_document_of_each_text_stays(spark):
    docs = as_docs(spark, ODD, 1)
    out = recipes.without_copies(docs)
    assert out.columns == docs.columns
    assert Counter(lower(r["text"]) for r in out.collect()) == Counter({lower(t) for _, t in ODD})
    assert not recipes.without_copies(docs.limit(0)).count()


def test_copies_in_stored_documents(spark, root_sf001):
    got = recipes.copies_in_documents(spark, root_sf001)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    rows = {r["doc_id"]: r for r in got.collect()}
    stored = spark.read.parquet(os.path.join(root_sf001, "documents.parquet")).select("doc_id", "text").collect()
    newest = {}
    for doc_id, text in stored:
        newest[lower(text)] = max(doc_id, newest.get(lower(text), doc_id))
    assert {i: r["keep_id"] for i, r in rows.items()} == {d: newest[lower(t)] for d, t in stored}
    assert all(r["kept"] == (i == r["keep_id"]) for i, r in rows.items())


def plain_failures(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None, "E": earlier}


def plain_audit(docs, labels):
    """Every order applied one filter after another to each part's documents."""
    parts = defaultdict(list)
    for doc_id, source, text in docs:
        earlier = doc_id is not None and any(
            i is not None and i < doc_id and (t or "") == (text or "") for i, _, t in docs)
        parts[source or ""].append((doc_id, plain_failures(text or "", earlier)))
    out, share = {}, Counter()
    for part, own in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d, fails in left if fails[name]]
                left = [(d, fails) for d, fails in left if not fails[name]]
                failing = [fails for _, fails in own if fails[name]]
                share[part, name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(f.values()) == 1 for f in failing),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone)]
    return {key: tuple(v) + (share[key[0], key[1][key[2] - 1]],) for key, v in out.items()}


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(6)
    plain = [" ".join(rng.choice(["Ab", "cd", "ef", f"w{rng.randrange(400)}", f"x{i}"]) for i in range(n))
             for n in [20, 49, 50, 51, 80, 120] * 4]
    texts = [None, "", "", *plain, *(t + " #1" for t in plain[:9]), *(t.upper() for t in plain[3:9]), *plain[:12]]
    ids = [None, *range(40, 40 + len(texts) - 2), 41]
    docs = [(i, rng.choice(["s1", "s2", "", None]), t) for i, t in zip(ids, texts)]
    docs += docs[5:8]  # rows that are stored twice
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(40, 80)}
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string").withColumns(
        {"failed": F.lit("x"), "quality": F.lit(7), "part": F.lit(1)})
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    got = audit.audit_filters(frame, marks)
    rows = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in got.collect()}
    assert rows == plain_audit(docs, labels)
    assert not audit.audit_filters(frame.limit(0), marks).count()


def test_audit_of_stored_documents(spark, root_sf001):
    got = audit.audited_filters(spark, root_sf001).toPandas()
    sources = spark.read.parquet(f"{root_sf001}/documents.parquet").groupBy("source").count().collect()
    assert len(got) == len(sources) * 600
    last = got[got["step"] == 5].groupby("part")["kept"].nunique()
    assert (last == 1).all()  # the order changes nothing in the end
    one_order = got[got["filter_order"] == "ABCDE"]
    assert (got.groupby("part")["removed"].sum() == one_order.groupby("part")["shapley"].sum()).all()


def plain_collocations(docs, least, top):
    f, total = Counter(), Counter()
    for lang, text in docs:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", low):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                f.update((lang or "und", *words[i:i + n]) for i in range(len(words) - n + 1))
    often = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    out = []
    for (lang, *words), a in often.items():
        inside = any(p[0] == lang and len(p) > len(words) + 1 and 100 * b >= 80 * a and any(
            list(p[i:i + len(words)]) == words for i in range(1, len(p))) for p, b in often.items())
        cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        if not inside:
            out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    rank, found = Counter(), []
    for lang, score, a, phrase, left, right in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            found.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return found


@pytest.mark.parametrize("id_bits, top, block", [(64, 2000, 1 << 20), (64, 7, 50), (9, 2000, 300)])
def test_collocations_equal_brute_force(spark, monkeypatch, id_bits, top, block):
    """Short ids make words share one until a seed tells them apart; small blocks make many filters."""
    monkeypatch.setattr(phrases, "ID_BITS", id_bits)
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "PART_BYTES", block)
    rng = random.Random(7)
    words = ["New", "york", "city", "the", "é", "日本", "a\u00a0b", "x\x1f", "of", "it", "Ähm", "en", "fr"]  # some are named like languages
    some = ["new york city hall", "of the city", "É é the", "a\tb  c", "it;it,it!it"]
    text = lambda: "".join(rng.choice(words + some * 2) + rng.choice([" ", " ", " ", " ", ". ", "\n", "\t", "\r\n", ", "])
                           for _ in range(60))
    docs = [(rng.choice(["en", "en", "fr", None]), text()) for _ in range(40)]
    docs += [(None, None), ("en", ""), ("xx", "once only"), ("en", " . ")] + docs[:3]
    frame = spark.createDataFrame(docs, "lang string, text string").withColumns(
        {"id": F.lit("x"), "f": F.lit(1), "rank": F.lit(0)}).repartition(3)
    got = [tuple(r) for r in phrases.collocations(frame, 12, top).orderBy("lang", "rank").collect()]
    want = plain_collocations(docs, 12, top)
    assert got == want and len(want) >= 15


def test_empty_tables_have_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert not phrases.collocations(docs).count()
    assert phrases.collocations(spark.createDataFrame([("en", "a b")], docs.schema)).columns == [
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"]

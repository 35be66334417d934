"""Connected components, embeddings, repeated passages and the URL filter, against brute force."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetsync.llm import common, paragraphs, urls, vectors
from fleetsync.llm.components import connected_components

WORDS = [a + b for a in "ka lo mi ru te so na vi".split() for b in "dor lin mas pek tun zar".split()]


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)]
    links += [(200 + i, 200 + (i + 1) % 7) for i in range(7)] + [(300, 301), (301, 300), (5, 5)]
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    parts = [set(range(41)), {100 + i for i in range(50)}, {200 + i for i in range(7)}, {300, 301}]
    assert set(got) == set().union(*parts)
    for part in parts:
        found = {got[n] for n in part}
        assert len(found) == 1 and found <= part


def test_split_buckets_still_hold_every_pair_once(spark):
    rows = spark.createDataFrame([(i % 2 * (i % 5), i) for i in range(80)], "bucket long, id long")
    seen = {}
    for r in common.split_hot(rows, "id", 7).collect():
        seen.setdefault(r["bucket"], []).append((r["id"], r["side"]))
    pairs = [(min(a, b), max(a, b)) for own in seen.values() for i, (a, x) in enumerate(own)
             for b, y in own[i + 1:] if x != y or x == 0]
    same = [(a, b) for a in range(80) for b in range(a + 1, 80)
            if a % 2 * (a % 5) == b % 2 * (b % 5)]
    assert sorted(pairs) == same


def test_embeddings_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    near = base[rng.integers(0, 6, 90)] + rng.normal(scale=0.08, size=(90, 16))
    data = np.vstack([base, near, near[:5], base[:1] * 3])
    rows = [(int(i), v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [None] * 16), (904, [float("nan")] * 16),
           (905, [float("inf")] + [1.0] * 15), (906, [1.0, 2.0])]
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(data))
    while (new := np.where(linked, label, len(data)).min(axis=1)).tolist() != label.tolist():
        label = new
    for most in (4000, 20):  # whole buckets and split ones
        monkeypatch.setattr(vectors, "BUCKET_ROWS", most)
        frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
        got = {r["vec_id"]: r for r in vectors.similar_vectors(
            frame.withColumn("links", F.lit("x"))).collect()}
        assert len(got) == len(rows) + len(odd)
        assert [got[i]["n_links"] for i, _ in rows] == (linked.sum(axis=1) - 1).tolist()
        assert [got[i]["component_id"] for i, _ in rows] == label.tolist()
        assert all(got[i]["kept"] and got[i]["n_links"] == 0 for i, _ in odd)


def sentences(rng, n):
    return " ".join(" ".join(rng.choice(WORDS) for _ in range(rng.randint(8, 14))) + "." for _ in range(n))


def test_repeated_passages(spark):
    rng = random.Random(9)
    passage, long = sentences(rng, 7), " ".join(rng.choice(WORDS) for _ in range(80)) + "."
    rows = [(i, sentences(rng, 12)) for i in range(30)]
    rows[3] = (3, rows[3][1] + " " + passage)
    for i in (7, 11):  # pasted between two words
        words = rows[i][1].split(" ")
        rows[i] = (i, " ".join(words[:40] + [passage] + words[40:]))
    changed = long.split(" ")
    changed[40] = "other"
    rows += [(40, "Été. " * 3 + long), (41, " ".join(changed)), (42, None), (43, ""), (44, long), (44, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"n_chars": F.length("text"), "unit": F.lit(1)}).coalesce(1)
    keyed = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row_key"))
    found = paragraphs.repeated_paragraphs(keyed).collect()
    assert {r["doc_id"] for r in found} == {3, 7, 11, 40, 41, 44}
    assert {r["first_doc_id"] for r in found} == {3, 40}
    out = paragraphs.without_repeats(docs)
    got = [(r["doc_id"], r["text"], r["n_chars"]) for r in out.orderBy("doc_id").collect()]
    assert out.columns == docs.columns and len(got) == len(rows)
    text = {d: t for d, t, _ in got}
    assert all(text[i] == t for i, t in rows if i not in (7, 11, 41, 44))
    assert text[41] == text[44] == ""
    assert all(len(passage) * 0.7 < len(dict(rows)[i]) - len(text[i]) <= len(passage) + 1 for i in (7, 11))
    assert all(n == (None if t is None else len(t)) for _, t, n in got)
    assert not paragraphs.without_repeats(docs.limit(0)).count()


def test_passages_are_found_wherever_sentences_end():
    for ends in (None, 9, 18, 25, 38):
        rng, found = random.Random(4), 0
        text = lambda n: [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]
        for _ in range(200):
            passage, at = text(55), rng.randrange(ends or 1)
            texts = [" ".join(w + "." * bool(ends and (i + at) % ends == 0) for i, w in enumerate(words))
                     for words in (text(60) + passage + text(50), text(60 + (ends or 0)) + passage + text(70))]
            one, two = ({" ".join(map(bytes.decode, words)) for _, _, words, _ in paragraphs.paragraphs(t.encode())}
                        for t in texts)
            found += any(len(unit.split()) >= 8 for unit in one & two)
        assert found >= 180, ends


def test_collisions_equal_plain_grouping_however_batches_are_cut():
    rng = random.Random(2)
    rows = sorted((rng.randrange(40), rng.randrange(4)) for _ in range(90)) + [(50, 1)] * 30 + [(60, 1), (60, 2)]
    units = {}
    for bucket, unit in rows:
        units.setdefault(bucket, []).append(unit)
    want = sorted((b, u, len(set(own)) > 1) for b, own in units.items() if len(own) > 1 for u in set(own))
    for size in (1, 2, 7, 1000):
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[i:i + size])],
                                              names=["bucket", "unit"]) for i in range(0, len(rows), size)]
        got = [tuple(r.values()) for b in paragraphs.collide(iter(batches)) for r in b.to_pylist()]
        assert sorted(got) == want
    assert list(paragraphs.collide(iter([]))) == []


def test_repeated_paragraphs_equal_all_pairs(spark):
    rng = random.Random(12)
    base = [[rng.choice(WORDS) + rng.choice(WORDS) for _ in range(rng.choice([9, 14, 20]))] for _ in range(12)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(3):
            words = list(rng.choice(base)) if rng.random() < 0.5 else [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(12)]
            if rng.random() < 0.3:
                words[-1] = rng.choice(WORDS)  # one of 16 shingles or fewer
            lines.append(" ".join(words))
        rows.append((i, i, "\n".join(lines)))
    units = [(i, " ".join(w.split()), {tuple(w.split()[k:k + 5]) for k in range(len(w.split()) - 4)})
             for i, _, text in rows for w in text.split("\n")]
    label = list(range(len(units)))
    for i, (_, _, a) in enumerate(units):
        for j, (_, _, b) in enumerate(units[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    want = sorted((units[i][0], units[x][0], label.count(x), x != i) for i, x in enumerate(label) if label.count(x) > 1)
    keyed = spark.createDataFrame(rows, "row_key long, doc_id long, text string").coalesce(1)
    got = paragraphs.repeated_paragraphs(keyed, min_passage=0).collect()
    assert want and sorted((r["doc_id"], r["first_doc_id"], r["n_copies"], r["removed"]) for r in got) == want


def test_passages_without_sentence_ends_and_lone_sentences(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))
    passage, lone = text(70), text(10) + "."
    rows = [(i, f"{text(50)} {passage} {text(60)}") for i in range(4)]
    rows += [(10 + i, f"{text(30)}. {lone} {text(30)}.") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    left = {r["doc_id"]: r["text"] for r in paragraphs.without_repeats(docs).collect()}
    assert all(left[d] == t for d, t in rows if d == 0 or d >= 10)
    for d, t in rows[1:4]:
        assert len(passage) / 3 < len(t) - len(left[d]) <= len(passage) + 1
        assert left[d].startswith(t[:300]) and left[d].endswith(t[-300:])


def test_passages_in_short_lines(spark):
    rng = random.Random(9)
    word = lambda: rng.choice(WORDS) + rng.choice(WORDS)
    lines = lambda n: "".join(" ".join(word() for _ in range(5)) + "\n" for _ in range(n))
    passage, below = lines(12), " ".join(word() for _ in range(16)) + ".\n"
    rows = [(i, f"{lines(4 * (i % 2))}{' '.join(word() for _ in range(30))}.\n{lines(3 * (i // 2))}"
                f"{passage}{lines(5 * (i % 2))}") for i in range(4)]
    rows += [(10 + i, lines(1) + below) for i in range(3)]  # one paragraph below unlike headings
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    left = {r["doc_id"]: r["text"] for r in paragraphs.without_repeats(docs).collect()}
    assert left[0] == rows[0][1] and left[10] == rows[4][1]
    for d, t in rows[1:4]:
        assert len(passage) / 2 < len(t) - len(left[d]) <= len(passage)
    assert all(left[d] == t.replace(below[:-1], "") for d, t in rows[5:])


def test_bands_reach_the_recall():
    n = paragraphs.band_count(0.8)
    assert 1 - (1 - 0.8 ** paragraphs.BAND_ROWS) ** n >= paragraphs.RECALL


def test_cascade_is_exact_for_every_key(spark, monkeypatch):
    monkeypatch.setattr(urls, "BITS_PER_KEY", 3)  # many false positives, so several levels
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"),
                                    (F.col("id") % 7 == 0).alias("listed"))
    cascade = urls.FilterCascade(keys)
    assert len(cascade.filters) > 2
    assert not keys.where(cascade.contains(F.col("key")) != F.col("listed")).count()
    empty = urls.FilterCascade(keys.limit(0))
    assert not keys.where(empty.contains(F.col("key"))).count()


def test_long_lists_are_judged_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(urls, "PART_KEYS", 150)
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    got = urls.with_membership(keys.select("key").union(keys.select("key").limit(5)), keys)
    assert got.count() == 3005 and not got.where("listed <> (cast(key as int) % 7 = 0)").count()


def test_url_verdicts(spark, tmp_path):
    rows = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr#a": ("example.net", "/fr", "net/", "block"),
        "http://b.net": ("b.net", "", None, "allow"), "http://notexample.com/de/": (
            "notexample.com", "/de/", None, "allow"),
        "x://y.org/fr/ a\n://b": ("y.org", "/fr/ a\n://b", "org/fr/", "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://junk.example.org/": ("junk.example.org", "/", None, "block"),
        "http://junk.example.org/fr/": ("junk.example.org", "/fr/", "org/fr/", "allow"),
        "http://casino-ads.example.org/": ("casino-ads.example.org", "/", None, "allow"),
        "http://É.com/de/": ("É.com", "/de/", None, "allow"),
    }
    text = lambda url: "<p>### buy*** now$$$</p>" if "junk" in (url or "") else "<p>#1 of a few: " + "plain words " * 20
    frame = spark.createDataFrame([(i, u, text(u)) for i, u in enumerate(rows)] + [(99, "http://none.org", None)],
                                  "page_id long, url string, html string")
    frame.write.parquet(f"{tmp_path}/pages.parquet")
    got = urls.judged_pages(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [*rows.values(), ("none.org", "", None, "allow")]

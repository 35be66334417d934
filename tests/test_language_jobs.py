"""Language jobs against a brute-force pure-Python reading of the same tables.

The stored text is byte-exact JSON as Python's ``json`` writes it, which SQL cannot state,
so these jobs are checked against plain loops over the rows instead.
"""

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from fleetsync.plans import jobs

SCALES = ["sf0.01", "odd"]


def _rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _reject(name):
    raise ValueError(name)


def _parse(text):
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject)
    except (ValueError, RecursionError):
        return False, None


class Brute:
    def __init__(self, root):
        apps = {r["id"]: r["application"] for r in _rows(root, "applications")}
        types = {r["id"]: r["service_type"] for r in _rows(root, "service_types")}
        self.services = _rows(root, "services")
        self.catalog = []
        for s in self.services:
            a, t = apps.get(s["application"]), types.get(s["service_type"])
            if s["application"] in apps and s["service_type"] in types and a is not None \
                    and t is not None and s["service_name"] is not None:
                self.catalog.append(dict(service_id=s["id"], application=a,
                                         application_id=s["application"],
                                         service_name=s["service_name"], service_type=t,
                                         service_type_id=s["service_type"],
                                         key=f"{a}/{t}/{s['service_name']}"))
        best = {}
        for r in _rows(root, "language_responses"):
            rank = (-r["fetched_at"].timestamp(), r["status_code"], r["body"] is None,
                    r["body"] or "")
            if r["request_key"] not in best or rank < best[r["request_key"]][0]:
                best[r["request_key"]] = (rank, r)
        self.chosen = {k: v[1] for k, v in best.items()}
        self.text = {}
        for k, r in self.chosen.items():
            ok, value = _parse(r["body"])
            if r["status_code"] == 200 and ok and value != {}:
                self.text[k] = json.dumps(value, separators=(",", ":")).lower()
        by_key = {(c["application_id"], c["service_name"], c["service_type_id"]): self.text[c["key"]]
                  for c in self.catalog if c["key"] in self.text}
        self.synced = []
        for s in self.services:
            nk = (s["application"], s["service_name"], s["service_type"])
            self.synced.append(dict(s, languages=by_key.get(nk, s["languages"])))

    def exploded(self):
        out = []
        for s in self.synced:
            ok, value = _parse(s["languages"])
            if ok and isinstance(value, dict):
                for lang, share in value.items():
                    number = isinstance(share, (int, float)) and not isinstance(share, bool)
                    out.append((s["id"], s["application"], s["service_type"], lang,
                                float(share) if number else None))
        return out


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, Brute(root)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _same_rows(got, want):
    got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)


def test_language_records(spark, case):
    root, b = case
    got = [tuple(r) for r in jobs.language_records(spark, root).collect()]
    want = [(c["service_id"], c["application"], c["application_id"], c["service_name"],
             c["service_type"], c["service_type_id"], b.text[c["key"]])
            for c in b.catalog if c["key"] in b.text]
    _same_rows(got, want)


def test_language_sync_and_changes(spark, case):
    root, b = case
    got = [tuple(r) for r in jobs.language_sync(spark, root).collect()]
    cols = ["id", "application", "service_type", "service_name", "languages", "status"]
    _same_rows(got, [tuple(s[c] for c in cols) for s in b.synced])
    changes = [tuple(r) for r in jobs.language_changes_this_run(spark, root).collect()]
    want = [(s["id"], o["languages"], s["languages"]) for s, o in zip(b.synced, b.services)
            if s["languages"] != o["languages"]]
    _same_rows(changes, want)


def test_languages_exploded_and_reports(spark, case):
    root, b = case
    rows = b.exploded()
    _same_rows([tuple(r) for r in jobs.languages_exploded(spark, root).collect()], rows)

    users = {}
    for sid, _a, _t, lang, share in rows:
        if share is not None and share > 0:
            users[lang] = users.get(lang, 0) + 1
    top = sorted(users.items(), key=lambda x: (-x[1], x[0]))[:10]
    _same_rows([tuple(r) for r in jobs.top_languages(spark, root).collect()],
               [(lang, n, i + 1) for i, (lang, n) in enumerate(top)])

    shares = {}
    for _sid, _a, _t, lang, share in rows:
        if share is not None:
            shares.setdefault(lang, []).append(share)
    want_q = []
    for lang, vals in shares.items():
        vals.sort()
        n = len(vals)
        want_q.append((lang, n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.9 * n) - 1]))
    _same_rows([tuple(r) for r in jobs.language_share_quantiles(spark, root).collect()], want_q)

    per_service = {}
    for sid, _a, _t, lang, share in rows:
        per_service.setdefault(sid, []).append((lang, share))
    want_p = []
    for sid, langs in per_service.items():
        if len(langs) >= 5:
            main = min(langs, key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
            want_p.append((sid, len(langs), main[0], main[1]))
    _same_rows([tuple(r) for r in jobs.polyglot_services(spark, root).collect()], want_p)


def test_stale_values_report(spark, case):
    root, b = case
    stored = {s["id"]: s["languages"] for s in b.services}
    want = []
    for c in b.catalog:
        if c["key"] in b.text:
            continue
        r = b.chosen.get(c["key"])
        ok, value = _parse(r["body"]) if r else (False, None)
        reason = ("no_response" if r is None else "failed" if r["status_code"] != 200
                  else "invalid" if not ok else "empty")
        want.append((c["service_id"], c["key"], reason, stored[c["service_id"]]))
    _same_rows([tuple(r) for r in jobs.stale_values_report(spark, root).collect()], want)

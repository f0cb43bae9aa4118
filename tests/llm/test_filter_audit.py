"""The filter audit against a plain replay of every order, on small texts made up for the test."""

import re
from collections import Counter
from itertools import permutations

import pyarrow as pa

from moodlens.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "a", "A b\tÉé  b\n", "long" * 40 + " " + "long" * 40 + " " + "long" * 39 + "lonG", "a # b", "ñ" * 70 + " " + "ñ" * 70,
         " ".join(f"w{i}" for i in range(120)), " ".join(f"w{i % 90}" for i in range(120)), "ABC " * 120, "w" * 9 + " " + "w" * 8 + "v",
         " ".join(f"W{i}" for i in range(100)), "x | y"]


def counts(text):
    words = WORD.findall(text or "")
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""), len(re.findall("[#$%&*|]", text or "")))


def test_counts_of_one_pass():
    found = filter_audit.count_text(pa.array(TEXTS))
    assert list(zip(*[c.tolist() for c in found])) == [counts(t) for t in TEXTS]
    assert [len(c) for c in filter_audit.count_text(pa.array([], pa.string()))] == [0] * 5


def test_words_of_equal_hash_stay_apart(monkeypatch):
    monkeypatch.setattr(filter_audit.Scan, "hashes", lambda self: self.starts.astype("uint64") * 0)
    assert filter_audit.count_text(pa.array(TEXTS))[1].tolist() == [counts(t)[1] for t in TEXTS]


def test_audit_equals_a_replay(spark):
    rows = [(i, t, ["en", None, "fr"][i % 3], 7) for i, t in enumerate(TEXTS + TEXTS[:9])] + [(3, "a", "en", 7), (None, "a", "en", 7)]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 20)] + [(4, 0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, words int")
    failed = filter_audit.failed_filters(docs)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in
           filter_audit.audit(failed, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}

    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    fails = []
    for i, text, lang, _ in rows:
        n, distinct, capitals, points, symbols = counts(text)
        copy = i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t, *_ in rows)
        tests = [n < 100, 100 * distinct < 80 * n, 100 * capitals > 10 * points, symbols > 0, copy]
        fails.append((lang or "", i, {f for f, bad in zip("ABCDE", tests) if bad}))
    want, removed_in_all = {}, Counter()
    for part in {p for p, *_ in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for p, i, f in fails if p == part]
            everyone = list(left)
            for step, own in enumerate(order, 1):
                out = [(i, f) for i, f in left if own in f]
                left = [(i, f) for i, f in left if own not in f]
                removed_in_all[part, own] += len(out)
                want[part, order, step] = (
                    len(left), len(out), sum(own in f for _, f in everyone) - len(out), sum(f == {own} for _, f in everyone),
                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out))
    assert got == {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_no_documents(spark):
    empty = filter_audit.failed_filters(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert filter_audit.audit(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0

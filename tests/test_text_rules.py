"""Text rules on hand-made rows (all sample text below is made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from moodlens.functions import text as T

STOPS = ["rt", "re", "i", "me", "my", "a", "an", "the", "and", "not", "no", "nor", "don", "s", "t", "to", "is"]

CASES = [
    # input, cleanse, letters_only, tokenize
    ("RT @ann_1: Not GOOD #fail", "RT : Not GOOD", "rt ann not good fail", ["ann", "good", "fail"]),
    ("see https://example.com/a#top\nnext one", "see  one", "see https example com a top next one",
     ["see", "top", "next", "one"]),
    ("naïve 中文 😀", "naïve", "na ve", ["nave"]),
    ("Q&amp;A @café", "QA", "q amp a caf", ["amp", "caf"]),
    ("xe x9 Xbox 42", "xe x9 Xbox 42", "xbox", ["xe", "x9", "xbox", "42"]),
    ("don't go go", "don't go go", "don t go go", ["go", "go"]),
    ("\t !!! ", "!!!", "", []),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")


def _by_index(df, col):
    return {r["i"]: r[col] for r in df.collect()}


def test_cleanse(rows):
    got = _by_index(rows.select("i", T.cleanse(F.col("t")).alias("c")), "c")
    assert [got[i] for i in range(len(CASES))] == [c[1] for c in CASES]


def test_letters_only(rows):
    got = _by_index(rows.select("i", T.letters_only(F.col("t")).alias("c")), "c")
    assert [got[i] for i in range(len(CASES))] == [c[2] for c in CASES]


def test_tokenize(rows):
    got = _by_index(rows.select("i", T.tokenize(F.col("t"), STOPS).alias("c")), "c")
    assert [got[i] for i in range(len(CASES))] == [c[3] for c in CASES]


def test_split_rules(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("x\ny\n",), (None,)], "t string")
    spaces = [r[0] for r in df.select(T.split_spaces(F.col("t"))).collect()]
    assert spaces == [["a", "", "b", ""], [""], ["x\ny\n"], None]
    lines = [r[0] for r in df.select(T.split_lines(F.col("t"))).collect()]
    assert lines == [["a  b "], [""], ["x", "y", ""], None]


def test_blank_and_trim(spark):
    df = spark.createDataFrame([(" 　x\t",), (" \r\n",), ("",), (None,)], "t string")
    out = df.select(T.trim_unicode(F.col("t")).alias("a"), T.is_blank(F.col("t")).alias("b")).collect()
    assert [(r.a, r.b) for r in out] == [("x", False), ("", True), ("", True), (None, True)]


def _prefix(s, limit):
    out = ""
    for ch in s:
        if len((out + ch).encode("utf-8")) > limit:
            break
        out += ch
    return out


def test_utf8_prefix_matches_brute_force(spark):
    samples = ["a" * 1200, "é" * 700, "😀" * 300, "中" * 400, "a" + "😀" * 250, "ok", "", "x" * 1000,
               "ab" + "€" * 333, None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, s string")
    got = {r.i: r.p for r in df.select("i", T.utf8_prefix(F.col("s"), 1000).alias("p")).collect()}
    for i, s in enumerate(samples):
        assert got[i] == (None if s is None else _prefix(s, 1000))

"""Text rules checked against plain-Python versions on generated strings (all text is made up)."""

import random
import re

import regex
from pyspark.sql import functions as F

from moodlens.functions import text as T
from moodlens.plans import records

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\\p{Z}"
ALPHABET = list("abcxyzABXZ019 _@#&;:/.!?'-~\t\r\n") + ["amp", "&amp;", "http://", "https://a.b/c", "ftp://x",
    "é", "ï", "中", "文", "😀", "🚀", "Ⓜ", " ", "　", " ", "ᾑ1"[:1], "\U0001F911", "ß", "İ", "x9"]


def py_cleanse(s):
    if s is None:
        return None
    s = s.replace("\n", "")
    s = regex.sub("[Ⓜ-\U0001f251\U0001f300-\U0001f64f\U0001f680-\U0001f6ff\U0001f910-\U0001f9ff]+", "", s)
    s = regex.sub("[A-z]+://[^" + WS + "]*", "", s)
    s = regex.sub(r"@[\p{L}\p{N}_]+", "", s)
    s = regex.sub(r"#[\p{L}\p{N}_]+", "", s)
    s = s.replace("&amp;", "")
    return regex.sub("^[" + WS + "]+|[" + WS + "]+$", "", s)


def py_letters(s):
    if s is None:
        return None
    words = [w.lower() for w in re.findall("[A-Za-z]+", s)]
    return " ".join(w for w in words if not (w.startswith("x") and len(w) <= 2))


def py_tokens(s, stops):
    if s is None:
        return None
    s = re.sub(r"[^\x00-\x7f]", "", s)
    s = re.sub(r"https?://[!$-_a-z]+", "", s)
    s = re.sub(r"[!-/:-@\[-`{-~]", " ", s).lower()
    return [t for t in re.split(r"[ \t\n\x0b\x0c\r]+", s) if len(t) > 1 and t not in stops]


def _samples(n=400, seed=5):
    rnd = random.Random(seed)
    out = ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 14))) for _ in range(n)]
    return out + [None, "", " ", "\n", "&amp;&amp;", "@@##", "xx x xe Xe"]


def test_rules_match_python(spark):
    stops = ["a", "an", "the", "amp", "not", "rt"]
    samples = _samples()
    df = spark.createDataFrame(list(enumerate(samples)), "i int, s string")
    out = df.select("i", T.cleanse(F.col("s")).alias("c"), T.letters_only(F.col("s")).alias("l"),
                    T.tokenize(F.col("s"), stops).alias("t")).collect()
    for r in out:
        s = samples[r.i]
        assert r.c == py_cleanse(s), (s, r.c)
        assert r.l == py_letters(s), (s, r.l)
        assert r.t == py_tokens(s, set(stops)), (s, r.t)


def _prefix(s, limit):
    out = []
    size = 0
    for ch in s:
        size += len(ch.encode("utf-8"))
        if size > limit:
            break
        out.append(ch)
    return "".join(out)


def test_validate_requests_matches_python(spark, odd_dir):
    got = {r.request_id: r for r in records.validate_requests(spark, odd_dir).collect()}
    raw = spark.read.parquet(f"{odd_dir}/predict_requests.parquet").collect()
    assert len(got) == len(raw)
    for r in raw:
        g = got[r.request_id]
        t = r.input_txt
        if t is None:
            assert (g.bytes, g.text_used, g.status) == (None, None, "empty")
            continue
        n = len(t.encode("utf-8"))
        status = "empty" if regex.fullmatch("[" + WS + "]*", t) else ("truncated" if n > 1000 else "ok")
        assert (g.bytes, g.text_used, g.status) == (n, _prefix(t, 1000), status)

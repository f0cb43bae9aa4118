"""Bounded-error reports checked against exact brute-force answers."""

import math
from collections import defaultdict

from moodlens.plans import tokens
from moodlens.streaming.live import approx_distinct_users_by_window


def test_top_tokens_within_bound(spark, sf001):
    est = {r.token: r.est for r in tokens.approx_top_tokens(spark, sf001).collect()}
    exact = {r.token: r.n for r in tokens.exact_token_counts(spark, sf001).collect()}
    n = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[49]
    assert all(abs(exact[t] - e) <= 0.001 * n for t, e in est.items())
    assert all(t in est for t, c in exact.items() if c > kth + 2 * 0.001 * n)


def test_quantiles_have_a_rank_within_the_band(spark, sf001):
    scores = defaultdict(list)
    for r in tokens.daily_scores(spark, sf001).collect():
        scores[r.day].append(r.score)
    found = tokens.approx_polarity_quantiles(spark, sf001).collect()
    assert {r.day: r.n for r in found} == {day: len(s) for day, s in scores.items()}
    for r in found:
        s = sorted(scores[r.day])
        for q, v in zip([.1, .25, .5, .75, .9], [r.q10, r.q25, r.q50, r.q75, r.q90]):
            lo, hi = max(1, math.floor((q - .01) * len(s))), min(len(s), math.ceil((q + .01) * len(s)))
            assert v in s[lo - 1:hi]


def test_distinct_users_within_bound(spark, sf001):
    from pyspark.sql import functions as F
    from moodlens.functions.timefmt import window_start
    from moodlens.sources.feed import parse_statuses
    from moodlens.sources.tables import read_table
    st = parse_statuses(read_table(spark, sf001, "feed_lines")).where("user_id IS NOT NULL")
    exact = {r.w: (r.s, r.u) for r in st.groupBy(window_start(F.col("arrived_at"), 60_000_000).alias("w"))
             .agg(F.count("*").alias("s"), F.count_distinct("user_id").alias("u")).collect()}
    got = approx_distinct_users_by_window(spark, sf001).collect()
    assert len(got) == len(exact)
    ok = 0
    for r in got:
        s, u = exact[r.window_start]
        assert r.statuses == s and r.users_est <= s
        ok += abs(r.users_est - u) <= max(2, 0.05 * u)
    assert ok >= 0.95 * len(got)

"""Labelling samples, learned lexicon words and rising terms on small rows made up for the tests."""

from pyspark.sql import functions as F

from moodlens.operators.lexicon import load_lexicon
from moodlens.plans.labelling import draw_labelling_sample, expand_lexicon, word_polarities
from moodlens.plans.records import scan_eval_json
from moodlens.plans.trends import rising_tokens
from moodlens.session import run_dir
from moodlens.sources.tables import read_table


def test_a_sample_reads_back_as_open_evaluation_documents(spark, sf0001):
    out = run_dir(spark, "sample-test")
    sample = {r["text"]: r["label"] for r in draw_labelling_sample(spark, sf0001, per_class=60, out_dir=out).collect()}
    rows = scan_eval_json(spark, out).collect()
    assert sorted(r["text"] for r in rows) == sorted(sample)
    assert {r["polarity"] for r in rows} == {None} and {r["label"] for r in rows} == {None}
    # With the sample among the labelled posts, the next one is all new.
    for name in ("statuses", "polarity_lexicon", "modifier_words"):
        read_table(spark, sf0001, name).write.parquet(f"{out}/{name}.parquet")
    assert not sample.keys() & {r["text"] for r in draw_labelling_sample(spark, out, per_class=60).collect()}


def test_a_larger_sample_keeps_the_smaller_one(spark, sf0001):
    few, many = (set(map(tuple, draw_labelling_sample(spark, sf0001, per_class=n, seed="x").collect())) for n in (3, 9))
    assert few < many and len(few) <= 9


def test_swapping_the_classes_flips_learned_polarities(spark):
    records = spark.createDataFrame([(1, "Fine fine day"), (1, "fine"), (2, "grim day"), (2, "grim"), (2, "grim fine"),
                                     (0, "fine grim day"), (1, "known")], "label int, text string")
    known = spark.createDataFrame([("known",), (None,)], "word string")
    found = {r["word"]: tuple(r)[1:] for r in word_polarities(records, known, 1).collect()}
    # fine: a = 3 * 5, b = 2 * 5; grim: a = 1 * 5, b = 4 * 5; day: a = b.
    assert found == {"fine": (2, 1, 200), "grim": (0, 3, -600), "day": (1, 1, 0)}
    swapped = records.withColumn("label", F.expr("CASE label WHEN 1 THEN 2 WHEN 2 THEN 1 ELSE 0 END"))
    assert {r["word"]: (r[2], r[1], -r[3]) for r in word_polarities(swapped, known, 1).collect()} == found
    assert word_polarities(records.limit(0), known, 1).count() == 0


def test_the_expanded_lexicon_scores_with_old_and_new_words(spark, sf0001):
    out = run_dir(spark, "lexicon-test")
    new = {r["word"]: r["polarity_milli"] for r in expand_lexicon(spark, sf0001, min_records=2, out_dir=out).collect()}
    read_table(spark, sf0001, "modifier_words").write.parquet(f"{out}/modifier_words.parquet")
    assert new and load_lexicon(spark, out).words == load_lexicon(spark, sf0001).words | new


def test_rising_tokens_look_back_over_calendar_days(spark):
    posts = [("2026-01-01", ["old"])] * 3 + [("2026-01-05", ["old", "new"])] * 2 + [("2026-01-05", [])] + [("2026-01-20", ["new"])] * 4
    df = spark.createDataFrame(posts + [(None, ["new"])], "d string, tokens array<string>").select(F.to_date("d").alias("day"), "tokens")
    found = rising_tokens(df, k=5, days=7, min_posts=2).collect()
    # The old word is in every earlier post, and the last day has none within a week before it.
    assert [(str(r["day"]), r["rank"], r["token"], r["posts"], r["base_posts"]) for r in found] == [("2026-01-05", 1, "new", 2, 0)]
    assert abs(found[0]["lift"] - (2 / 3) / (1 / 4)) < 1e-12

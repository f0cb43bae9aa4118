"""Lexicon scoring: hand-computed scores and agreement of the inline and joined forms."""

from moodlens.operators.lexicon import lexicon_from_tables, with_scores
from moodlens.plans import archive

# A small lexicon made up for the tests.
LEXICON = [("great", 800), ("good", 600), ("bad", -600), ("awful", -1000)]
MODIFIERS = [("not", -500), ("never", -500), ("very", 1300)]
TEXTS = [
    (1, "GREAT", 1, 800_000, 0.8, 1),
    (2, "very good", 1, 780_000, 0.78, 1),
    (3, "not good", 1, -300_000, -0.3, 2),
    (4, "good and bad", 2, 0, 0.0, 0),
    (5, "online", 0, 0, 0.0, 0),
    (6, "not bad", 1, 300_000, 0.3, 1),
    (7, "awful awful", 2, -2_000_000, -1.0, 2),
    (8, "", 0, 0, 0.0, 0),
    (9, "caféawful", 1, -1_000_000, -1.0, 2),
]


def _tables(spark):
    return (spark.createDataFrame(LEXICON, "word string, polarity_milli int"),
            spark.createDataFrame(MODIFIERS, "word string, factor_milli int"))


def test_hand_scores_both_forms(spark):
    lex_df, mod_df = _tables(spark)
    rows = spark.createDataFrame([(t[0], t[1]) for t in TEXTS] + [(10, None)], "id int, text string")
    for limit in (5000, 1):  # inline, then joined
        lex = lexicon_from_tables(lex_df, mod_df, inline_limit=limit)
        assert lex.inline == (limit == 5000)
        got = {r.id: r for r in with_scores(rows, "text", lex, key_cols=["id"]).collect()}
        for i, _, hits, s, score, label in TEXTS:
            assert (got[i].hits, got[i].sum_milli, got[i].label) == (hits, s, label)
            assert abs(got[i].score - score) < 1e-12
        assert got[10].hits is None and got[10].label is None


def test_forms_agree_on_archive(spark, sf001):
    from moodlens.sources.tables import read_table
    lex_df, mod_df = read_table(spark, sf001, "polarity_lexicon"), read_table(spark, sf001, "modifier_words")
    docs = archive.full_text_history(spark, sf001).dropDuplicates(["id_str"])
    a = with_scores(docs, "text", lexicon_from_tables(lex_df, mod_df), key_cols=["id_str"])
    b = with_scores(docs, "text", lexicon_from_tables(lex_df, mod_df, inline_limit=1), key_cols=["id_str"])
    cols = ["id_str", "hits", "sum_milli", "label"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    assert b.select(cols).exceptAll(a.select(cols)).count() == 0

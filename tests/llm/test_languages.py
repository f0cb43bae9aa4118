"""Language prediction on sentences put together at random for the test."""

import random

import pyarrow as pa

from moodlens.llm import languages

WORDS = {
    "en": "the and with that have this from they which would there their about other when your been after people work",
    "de": "der und mit dass haben dieser von sie welche würde dort ihre über andere wenn dein gewesen nach leute arbeit",
    "es": "el y con que tener este desde ellos cual sería allí sus sobre otro cuando tu sido después gente trabajo",
    "fr": "le et avec que avoir cette depuis ils lequel serait là leurs sur autre quand votre été après gens travail",
    "xx": "zork blip zorka mivt gruk blipa zorkmi grukt mivta zorb blork gruv mivz zorkta blivt grukmi zob bluk griv mizz",
}


def sentence(draw, language, n):
    words = WORDS[language].split()
    return " ".join(draw.choice(words) for _ in range(n))


def test_held_out_accuracy(spark):
    draw = random.Random(3)
    rows = [(i, sentence(draw, language, 8 + i % 30), language, 1) for i, language in enumerate(list(WORDS) * 80)]
    table = spark.createDataFrame(rows, "id long, text string, lang string, score int")
    model = languages.learn(table.where("id < 300"), sample=40)
    assert ("de", "en") in model.machines and ("es", "fr") in model.machines and ("xx", "") in model.machines
    assert ("en", "fr") not in model.machines
    found = languages.predict(table.where("id >= 300"), model).collect()
    assert found[0].__fields__ == ["id", "text", "lang", "lang_pred", "score"]
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    # Rows in capitals read the same.
    loud = languages.predict(table.where("id >= 300").selectExpr("id", "upper(text) AS text"), model, keep=["id"]).collect()
    assert [(r.id, r.lang_pred) for r in loud] == [(r.id, r.lang_pred) for r in found]


def test_odd_texts_and_few_languages(spark):
    texts = [None, "", "  ", "123 -- 456 €", "a", "é", "word " * 30_000]
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    none = languages.learn(spark.createDataFrame([("hello", None), (None, "en"), ("12", "en")], "text string, lang string"))
    assert [tuple(r)[2:] for r in languages.predict(odd, none).collect()] == [("und", 0.0)] * len(texts)
    one = languages.learn(spark.createDataFrame([("hello you", "en"), ("hello you", "en")], "text string, lang string"))
    assert [r.lang_pred for r in languages.predict(odd, one).collect()] == ["und"] * 4 + ["en"] * 3
    assert languages.predict(odd.limit(0), one).count() == 0


def test_neighbours_stay_inside_a_text():
    together, first = languages.letter_cells(pa.array([" ab ", " b ", "", " ñ1 "]))
    apart = [languages.letter_cells(pa.array([t]))[0].tolist() for t in (" ab ", " b ", "", " ñ1 ")]
    assert [together[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == apart

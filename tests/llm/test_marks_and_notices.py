"""What must stay out of page texts and license lists, rare insults, and the memory of the tokenizers."""

import os
import random

import pyarrow as pa
import pytest

from moodlens.llm import html_text, quality, subwords, toxicity
from tests.llm.test_whole_texts import found_licenses, prose

COMMENTS = "".join(f"<p>{prose(50 + i, 60)}</p>" for i in range(4))


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1>{text}<section id='comments'>{comments}</section></article>",
    "<main><h1>Title</h1>{text}<section id='comments'>{comments}</section></main>",
    "<div><h1>Title</h1>{text}</div><div class='comment-list'>{comments}{comments}{comments}</div>",
    "<article><h1>Title</h1><div class='advert'><p>{advert}</p></div>{text}</article>",
    "<article><h1>Title</h1>{text}<div class='newsletter'>{advert}</div><div class='share-bar'>{advert}</div></article>",
    "<div class='ad-layout'><h1>Title</h1>{text}</div><div class='cookie-notice'>{advert}</div>",
])
def test_comments_and_adverts_always_go(page):
    text = "".join(f"<p>{prose(i, 60)}</p>" for i in range(2))
    html = page.format(text=text, comments=COMMENTS, advert=prose(90, 60))
    assert html_text.main_text(f"<html><body>{html}</body></html>") == "\n".join(["Title", prose(0, 60), prose(1, 60)])


@pytest.mark.parametrize("text", [
    "She studied under the MIT professor for years.", "The parts are catalogued under ISC rules.", "He was trained under BSD staff.",
    "A license to sing.", "MIT and BSD sent people."])
def test_names_without_licensing_words_are_no_notice(text):
    assert found_licenses(text) == []


@pytest.mark.parametrize("license, notice", [
    ("MIT", "MIT License"), ("MIT", "published under MIT"), ("BSD", "the BSD licence"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"), ("GPL", "covered by the GNU General Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike License 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"), ("EPL-2.0", "Eclipse Public License - v 2.0")])
def test_headings_and_further_notices_are_found(license, notice):
    assert found_licenses(f"{prose(2)} {notice} {prose(3)}") == [license]


def test_insults_of_a_small_language_are_learned(spark):
    # The insults are made up for the test; one stands in five texts only.
    ends = lambda i: ("friend", 0) if i % 8 else ("blorgo", 1) if i % 80 == 0 else ("snirkel", 1)
    rows = [(f"{prose(i, 20)}. you are a {ends(i)[0]}", ends(i)[1]) for i in range(400)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    texts = spark.createDataFrame([("they are blorgo",), ("you snirkel",), (prose(999, 30),), (None,)], "text string")
    assert [r.predicted for r in toxicity.score_toxicity(texts, model).collect()] == [1, 1, 0, 0]


def test_every_group_has_an_estimate(spark):
    draw = random.Random(4)
    # Made-up statistics: one large source, one of three rows, and junk in both.
    plain = lambda: (100, draw.randint(480, 560), draw.randint(0, 2), 0, draw.randint(0, 6), False)
    junk = (100, 520, 300, 0, 0, False)
    rows = [("en", "large", *plain()) for _ in range(600)] + [("en", "small", *plain()) for _ in range(2)]
    rows += [("en", "large", *junk), ("en", "small", *junk), (None, None, *plain()), ("en", "small", 3, 9, 0, 0, 0, True)]
    stats = spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long, n_symbols long, "
                                        "n_dup_lines long, n_repeat_words long, base_failed boolean")
    fitted = quality.fit_groups(stats)
    assert fitted.count() == 3
    judged = quality.judge(stats, fitted)
    assert judged.columns == [*stats.columns, "distance", "kept"]
    assert judged.where("kept").count() == 603 and judged.where("n_symbols = 300 AND kept").count() == 0
    nothing = stats.limit(0)
    assert quality.judge(nothing, quality.fit_groups(nothing)).count() == 0


def test_tokenizers_remember_words_but_no_long_texts(monkeypatch):
    class Lengths(subwords.Encoder):
        cuts = False

        def encode(self, texts):
            return [bytes(4 * len(t)) for t in texts]

    encoder, long = Lengths(), "я" * 5000
    assert [len(t) for t in encoder._distinct(["ab", long, "c"])] == [8, 20000, 4]
    assert sorted(encoder.memo) == ["ab", "c"]
    monkeypatch.setattr(subwords, "MEMO_BYTES", 700)
    assert [len(t) for t in encoder._distinct(["ab", "def", "ghij"])] == [8, 12, 16]
    assert sorted(encoder.memo) == ["def", "ghij"]


def test_tokenizers_remember_a_large_vocabulary():
    asked = []

    class Lengths(subwords.Encoder):
        cuts = False

        def encode(self, texts):
            asked.append(len(texts))
            return [bytes(4)] * len(texts)

    encoder, words = Lengths(), [f"w{i}" for i in range(400_000)]
    for part in (words[:200_000], words[200_000:], words):
        encoder._distinct(part)
    assert asked == [200_000, 200_000, 0]


def test_tokenizers_keep_frequent_words_when_room_runs_out(monkeypatch):
    class Lengths(subwords.Encoder):
        cuts = False

        def encode(self, texts):
            return [bytes(4 * len(t)) for t in texts]

    monkeypatch.setattr(subwords, "MEMO_BYTES", 900)
    encoder = Lengths()
    for pieces in (["the", "x1"], ["the", "x2"], ["the", "x3"], ["the", "x4"]):
        assert [len(t) for t in encoder._distinct(pieces)] == [12, 8]
    assert "the" in encoder.memo and "x1" not in encoder.memo


def test_words_are_remembered_without_the_marks_behind_them():
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, model = subwords.ByteLevel(path), tokenizers.Tokenizer.from_file(path)
    texts = ["so tall, so tall. so tall!! x", "it's 5$, don't: a-b c- d", "!! b", "end", "... c", "é. ñ, ü", None, "",
             "a<|endoftext|>. b |> <|endoftext|>, c", "a.  b.\n c ,, d #### e ##### f", "x'. y's, z.' w", "1.5, 2, (3) [4]: 5", "²., x³. ª, y"]
    ids, per_row = encoder.rows(pa.array(texts))
    expected = [model.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert per_row.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])
    assert " tall" in encoder.memo and not {" tall,", " tall.", " tall!!"} & set(encoder.memo)

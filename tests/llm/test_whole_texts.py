"""The training-text operators against brute force, on small rows made up for the tests."""

import math
import os
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodlens.llm import (html_text, interpolation, licenses, mixture, near_duplicates, phrases, quality, record_files,
                          token_counts, toxicity)
from moodlens.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "a", "a b c", "x  y\n\nz é ñ", "<|endoftext|> b", "w " * 3000]


def prose(i: int, n: int = 80) -> str:
    return " ".join(f"word{(i * 37 + k * k) % 997}" for k in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, near copies, null ids and sources, and a column whose name an operator adds."""
    near = prose(1).split()
    near[40] = "changed"
    texts = ODD + [prose(i) for i in range(12)] + [prose(1), " ".join(near), None]
    rows = [(i if i != 5 else None, t, "en", "hot" if i % 3 else None, i, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-3:], "doc_id long, text string, lang string, source string, n_chars long, size string")


def test_token_counts_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in token_counts.count_tokens(docs, path, limit=100).collect():
        assert row.n_tokens == len(model.encode(row.text or ""))
        assert row.n_bytes == len((row.text or "").encode()) and row.over_limit == (row.n_tokens > 100)


def test_records_read_back_as_written(spark, docs):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = run_dir(spark, "record_test")
    record_files.write_records(docs, out, path)
    rows = sorted(record_files.read_records(spark, out).collect(), key=lambda r: r.start)
    model = tokenizers.Tokenizer.from_file(path)
    lengths = Counter((r.doc_id, len(model.encode(r.text or "", add_special_tokens=False).ids) + 1) for r in docs.collect())
    assert Counter((r.doc_id, r.n_tokens) for r in rows) == lengths
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids)


def test_damaged_records_are_refused():
    import io

    data = record_files.frame(b"abc")
    assert list(record_files.payloads(io.BytesIO(data * 2))) == [b"abc", b"abc"]
    for bad in (data[:-1], data[:14] + b"X" + data[15:]):
        with pytest.raises(ValueError):
            list(record_files.payloads(io.BytesIO(bad)))


def test_mix_hits_each_budget(docs):
    sized = mixture.count_words(docs)
    rows = mixture.mix_sources(sized, F.xxhash64("doc_id", "text")).collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.size == len(WORD.findall(r.text or "")) and r.taken <= 3 * r.size for r in own)
    assert mixture.share_out([10, 90], [1, 0.0001]) == [30, 70]


def test_near_duplicates_equal_all_pairs(docs):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = docs.where("doc_id is not null").select("doc_id", "text").collect()
    sets, least = [shingles(r.text) for r in rows], {i: r.doc_id for i, r in enumerate(rows)}
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    found = near_duplicates.link_documents(docs.where("doc_id is not null")).collect()
    assert Counter(map(tuple, found)) == Counter((r.doc_id, len(s), least[i]) for i, (r, s) in enumerate(zip(rows, sets)))
    assert near_duplicates.link_documents(docs.limit(0)).count() == 0


def test_benchmark_windows_equal_brute_force(spark, docs):
    items = spark.createDataFrame([(1, prose(3)[9:200]), (2, "y z"), (3, None), (None, prose(4)), (4, "")], "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item in items.collect():
        words = word.findall((item.text or "").lower())
        n = min(13, len(words))
        for i in range(len(words) - n + 1) if n else ():
            windows.setdefault(tuple(words[i:i + n]), set()).add(item.item_id)
    for row in phrases.find_items(docs, items).collect():
        words, hit, found = word.findall((row.text or "").lower()), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        assert (row.n_words, row.n_hit, row.found_items) == (len(words), len(hit), sorted(str(i) for i in found if i))


def test_language_model_base_is_exact_and_the_model_better(docs):
    role = F.when(F.col("doc_id") % 5 == 2, 0).when(F.col("doc_id") % 5 == 3, 2).otherwise(1)
    rows = interpolation.score_texts(docs, role).collect()
    texts = [(r.doc_id, WORD.findall((r.text or "").lower()) + ["\n"]) for r in docs.collect()]
    counts = Counter(w for i, words in texts if i is None or i % 5 != 2 for w in words)
    total = sum(counts.values())
    expected = Counter((i, len(w), round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 3)) for i, w in texts)
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 3)) for r in rows) == expected
    assert all(r.score <= 0 and r.train_tokens == total for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_corpus_totals_take_little_room(spark):
    # Both blocks hold the same made-up texts, so each needs the corpus totals of all its words and pairs.
    texts = [" ".join(f"{(i * 1000 + k) * 2654435761 % 2**32:x}" for k in range(1000)) for i in range(20)]
    docs = spark.createDataFrame([(b, 1 + i % 2, t) for b in (0, 1) for i, t in enumerate(texts)], "block long, role int, text string")
    totals = interpolation.count_corpus(docs, 2)
    room = sum(len(v) for row in totals.collect() for v in row if isinstance(v, (bytes, bytearray)))
    assert 0 < room < sum(map(len, texts))


def test_packed_numbers_come_back():
    import numpy as np

    for kind in (np.uint8, np.uint32):
        top = int(np.iinfo(kind).max)
        values = np.array([0, 1, top - 1, top, top + 1, 2**48], np.uint64)
        for some in (values, values[:2], values[:0]):
            assert interpolation._unpacked(interpolation._packed(some, kind), kind, len(some)).tolist() == some.tolist()


def test_quality_keeps_prose_and_rejects_junk(spark):
    rows = [(i, prose(i, 60 + i), "en", "s") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "###" for w in prose(i).split()), "en", "s") for i in range(30)] + [(2000, None, None, None)]
    stats = quality.add_stats(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    verdicts = {r.doc_id: r.kept for r in quality.judge(stats, quality.fit_groups(stats)).collect()}
    assert [i for i, kept in verdicts.items() if kept] == [i for i in verdicts if i < 1000]


def test_toxicity_learns_insults(spark):
    # Made-up labels: texts with the invented insult "blorgface" are toxic.
    rows = [(prose(i) + (" you blorgface. " if i % 4 == 0 else ". ") + prose(i + 500, 9), int(i % 4 == 0)) for i in range(200)]
    data = spark.createDataFrame([*rows, (None, 1), ("", 0)], "text string, toxic int")
    model = toxicity.learn(data)
    assert all(r.predicted == r.toxic for r in toxicity.score_toxicity(data, model).where("text <> ''").collect())
    assert toxicity.GRAMMAR.run("GI") == "OA" and toxicity.GRAMMAR.run("NOI") == "OOW" and toxicity.GRAMMAR.run("ROI") == "OOQ"


def test_insults_in_front_of_a_target_are_aimed():
    # A made-up insult, as the lexicon would hold it.
    model = toxicity.Model({("blorgface", True): 1.0})
    texts = ["Blorgface, all of you", "you blorgface", "blorgface", "not a blorgface, you", "said blorgface to you"]
    kinds = [dict(zip(toxicity.KINDS, row)) for row in toxicity.clause_values(pa.array(texts), model)]
    assert ["".join(k for k, value in row.items() if value) for row in kinds] == ["A", "A", "I", "W", "Q"]


def test_licenses_are_found_once_each(spark):
    text = f"{prose(2)}\nReleased under the MIT License.\n{prose(3)} licensed under the apache license, version 2.0. {prose(5)}"
    rows = licenses.scan_licenses(spark.createDataFrame([(text,), (prose(9),), (None,)], "text string")).collect()
    assert [sorted(m.license for m in r.licenses) for r in rows] == [["Apache-2.0", "MIT"], [], []]


def found_licenses(text: str) -> list[str]:
    return [name for name, *_ in licenses.find_matches(pa.array([text]), licenses.Templates(licenses.TEMPLATES, 0.75))[0]]


def test_license_versions_are_told_apart():
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
              "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    known = {("General Public License", "2"): "GPL-2.0", ("General Public License", "3"): "GPL-3.0",
             ("Lesser General Public License", "2.1"): "LGPL-2.1", ("Affero General Public License", "3"): "AGPL-3.0"}
    for (name, version), license in known.items():
        assert found_licenses(f"{prose(2)} {notice.format(name, version)} {prose(3)}") == [license]
        assert found_licenses(f"This work is licensed under the GNU {name}, version {version}.") == [license]
    assert found_licenses(" ".join(notice.format(*k) for k in known)) == list(known.values())


@pytest.mark.parametrize("license, notice", [
    ("All-Rights-Reserved", "Copyright 2020. All rights reserved."),
    ("All-Rights-Reserved", "Tous droits réservés"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "To the extent possible under law, Jo has waived all copyright and related or neighboring rights to this work."),
    ("CC-BY-NC-SA-3.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License."),
    ("CC-BY-ND-4.0", "Text: CC BY-ND 4.0"),
    ("LGPL-2.1", "You may use it under the LGPL v2.1"),
    ("BSD-2-Clause", f"{licenses.BSD_START}: 1. {licenses.BSD_CLAUSES}"),
])
def test_license_notices_of_all_kinds_are_found(license, notice):
    assert found_licenses(f"{prose(2)} {notice} {prose(3)}") == found_licenses(notice) == [license]


def test_edited_notices_are_not_missed():
    # Made-up notices of 21 words; an edit leaves 13 of their 17 shingles, close to the least that counts.
    notices = {f"L{i}": [f"n{i}x{k}" for k in range(21)] for i in range(100)}
    templates = licenses.Templates({name: [" ".join(words)] for name, words in notices.items()}, 0.75)
    for part in range(10):
        texts = [" ".join([f"a{part}x{i}x{k}" for k in range(i % 47)] + words[:3] + ["changed"] + words[4:] +
                          [f"b{part}x{i}x{k}" for k in range(90)]) for i in range(10) for words in notices.values()]
        found = licenses.find_matches(pa.array(texts), templates)
        assert [[name for name, *_ in m] for m in found] == [[name] for name in notices] * 10


def test_page_text_leaves_out_everything_around_the_article():
    page = ("<html><body><nav><a href=x>Menu</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>Title</h1>"
            "<p>A first paragraph with many words,\n and <b>bold</b> ones &amp; more.<p>Short.</p></article>"
            "<div id=comments><p>Nice read, thank you very much!</p></div><footer>&copy; me</footer>")
    assert html_text.main_text(page) == "Title\nA first paragraph with many words, and bold ones & more.\nShort."
    assert html_text.main_text(None) == "" == html_text.main_text("<p")


def test_page_text_survives_misleading_marks():
    long = [f"<p>{prose(i, 40)}</p>" for i in range(4)]
    article = f"<article><h1>Title</h1>{long[0]}{long[1]}</article>"
    expected = "\n".join(["Title", prose(0, 40), prose(1, 40)])
    menu, comments = "<nav><a href=x>Menu</a></nav>", f"<div id=comments><article>{long[2]}</article>{long[3] * 3}</div>"
    for page in (f"<div class='content has-sidebar'>{article}</div>", f"<form id=aspnetForm>{menu}{article}{comments}</form>",
                 f"<form><div class='with-sidebar'>{article}</div>{menu}</form>", f"{menu}{article}{comments}",
                 f"<form>{menu}<div><h1>Title</h1>{long[0]}{long[1]}</div></form>"):
        assert html_text.main_text(f"<html><body>{page}</body></html>") == expected
    inside = (f"<article><h1>Title</h1>{long[0]}<div class=ad><a href=x>Buy</a> now</div><h2 id='related-work'>Related</h2>{long[1]}"
              f"<section id='discussion'><h2>Discussion</h2>{long[2]}</section></article>")
    assert html_text.main_text(inside) == "\n".join(["Title", prose(0, 40), "Related", prose(1, 40), "Discussion", prose(2, 40)])


def test_page_text_without_an_article_element_is_whole():
    body, last = "".join(f"<p>{prose(i, 60)}</p>" for i in range(9)), prose(9, 60)
    page = (f"<html><body><nav><a href=x>Menu</a></nav><div id=page><h1>Title</h1><div>{body}</div><div><h2>Last</h2><p>{last}</p></div>"
            "</div><div id=comments><p>Nice read, thank you very much!</p></div><footer>me</footer>")
    assert html_text.main_text(page) == "\n".join(["Title", *(prose(i, 60) for i in range(9)), "Last", last])

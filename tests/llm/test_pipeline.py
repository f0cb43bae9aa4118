"""The cleaning pipeline on small documents made up for the test: each stage's decisions, and the whole run."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from moodlens.session import run_dir

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int, row string"


def _text(seed, n=120):
    # Invented words, each sequence its own.
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    out = run_dir(spark, "pipeline-test")
    item = _text("item", 40)
    texts = [(i, _text(i)) for i in range(40)]
    texts += [(100, _text(0)), (101, _text(1) + " extra"), (102, item + " " + _text(102)), (103, "too short"), (104, None), (105, "")]
    texts += [(None, _text("unnamed")), (7, _text(7)), (8, _text("other text with a known id"))]
    rows = [(i, t, "en" if (i or 0) % 2 else None, "web" if (i or 0) % 3 else "books", len(t or ""), "extra") for i, t in texts]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def _docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _named(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_quality_rules_drop_what_fails_and_keep_columns(spark, folder):
    docs = _docs(spark, folder)
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    found = _named(kept)
    assert not {103, 104, 105} & {i for i, _ in found}
    assert not found - _named(docs) and sum(found.values()) >= 40


def test_one_document_of_each_group_stays(spark, folder):
    docs = _docs(spark, folder).where("length(text) > 20")
    kept = corpus_pipeline.keep_one_copy(spark, docs, folder)
    assert kept.columns == docs.columns
    expected = Counter({row: 1 for row in _named(docs) if row[0] not in (100, 101)})
    assert _named(kept) == expected


def test_copies_of_benchmark_items_go(spark, folder):
    docs = _docs(spark, folder)
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, folder)
    assert kept.columns == docs.columns and _named(docs) - _named(kept) == Counter({(102, docs.where("doc_id = 102").first()["text"]): 1})


def test_the_mix_keeps_columns_and_cuts_only_at_the_edge(spark, folder):
    docs = _docs(spark, folder).where("length(text) > 20")
    texts = {r["text"] for r in docs.collect()}
    mixed = corpus_pipeline.mix_by_weight(spark, docs, folder)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert all(any(t.startswith(r["text"]) for t in texts) and r["n_chars"] == len(r["text"]) for r in rows)
    # At most one document of each source is cut.
    assert len([r for r in rows if r["text"] not in texts]) <= 2
    assert abs(sum(len(r["text"].split()) for r in rows) - sum(len(r["text"].split()) for r in docs.collect())) <= 2


def test_the_whole_run_writes_the_tokens_of_what_is_left(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    # The run's last stage reads back what it wrote: ids of whole texts, each with its end.
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    lengths = {(i, len(encode(t or "", add_special_tokens=False).ids) + 1) for i, t in _named(_docs(spark, folder))}
    rows = result.collect()
    assert len(rows) > 20 and len([r for r in rows if (r["doc_id"], r["n_tokens"]) not in lengths]) <= 2
    assert not {100, 101, 102, 103, 104, 105} & {r["doc_id"] for r in rows}


def test_an_empty_table_passes_through(spark, folder):
    out = run_dir(spark, "empty-pipeline-test")
    _docs(spark, folder).limit(0).write.parquet(f"{out}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{out}/benchmark.parquet")
    assert corpus_pipeline.run(spark, out).count() == 0

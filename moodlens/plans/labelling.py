"""Better labels: posts to label by hand, and new lexicon words learned from labelled records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions.text import letter_runs
from moodlens.functions.topic import DEFAULT_LANGUAGES, DEFAULT_TERMS
from moodlens.operators.lexicon import load_lexicon, with_scores
from moodlens.plans.archive import SELECT_POSTS_SQL, select_posts
from moodlens.plans.records import _DECODED_SQL, _EVAL_SQL, decode_training_cells, scan_eval_json
from moodlens.session import run_dir
from moodlens.sources.tables import EVAL_FILES, POLARITY_LEXICON, read_table

#: Posts of each class in one evaluation document.
DOCUMENT_SHARE = 50
SAMPLE_SCHEMA = "id_str string, text string, label int, rank int"


def evaluation_documents(sample: DataFrame, share: int = DOCUMENT_SHARE) -> DataFrame:
    """The sample as evaluation documents (file_name, body) with polarity left open for the labeller.

    A document holds `share` posts of each class in the order of their ids, so neither
    its place nor its neighbours give a post's class away.
    """
    result = F.struct(F.col("id_str").try_cast("bigint").alias("id"), F.lit(None).cast("int").alias("polarity"), "text",
                      F.lit(None).cast("string").alias("user_location"), F.lit(None).cast("double").alias("subjectivity"))
    number = F.floor((F.col("rank") - 1) / share) + 1
    bodies = sample.groupBy(number.alias("n")).agg(F.array_sort(F.collect_list(F.struct("id_str", result.alias("r")))).alias("rs"))
    body = F.struct(F.size("rs").alias("count"), F.transform("rs", lambda x: x["r"]).alias("results"))
    return bodies.select(F.format_string("labelling_%06d.json", "n").alias("file_name"),
                         F.to_json(body, {"ignoreNullFields": "false", "pretty": "true"}).alias("body"))


def draw_labelling_sample(spark: SparkSession, data_dir: str, per_class: int = 100, seed: str = "1",
                          terms: Sequence[str] = DEFAULT_TERMS, languages: Sequence[str] = DEFAULT_LANGUAGES,
                          until: str | dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Posts on a topic to label by hand, up to `per_class` of each lexicon class, none labelled before.

    The order of a seeded hash decides, so a larger sample keeps all posts of a smaller
    one. Posts with the same text count once. The sample is also written as the table
    `eval_files` of `out_dir`, which scan_eval_json reads once the labels are filled in.
    """
    posts = select_posts(spark, data_dir, terms, languages, until).groupBy("text").agg(F.min("id_str").alias("id_str"))
    fresh = posts.join(scan_eval_json(spark, data_dir).where("text IS NOT NULL").select("text"), "text", "left_anti")
    scored = with_scores(fresh, "text", load_lexicon(spark, data_dir))
    order = Window.partitionBy("label").orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), "id_str"), 256), "id_str")
    drawn = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_class)
    out = out_dir or run_dir(spark, "labelling_sample")
    drawn.select("id_str", "text", "label", "rank").write.parquet(f"{out}/sample.parquet")
    sample = spark.read.schema(SAMPLE_SCHEMA).parquet(f"{out}/sample.parquet")
    evaluation_documents(sample).select(*EVAL_FILES.names).write.parquet(f"{out}/eval_files.parquet")
    return sample.drop("rank")


DRAW_LABELLING_SAMPLE_SQL = f"""WITH {_EVAL_SQL}, selected AS ({SELECT_POSTS_SQL}),
fresh AS (SELECT text, min(id_str) AS id_str FROM selected
          WHERE text NOT IN (SELECT text FROM ev WHERE text IS NOT NULL) GROUP BY 1),
words AS (SELECT id_str, ws, unnest(generate_series(1, len(ws))) AS i
          FROM (SELECT id_str, list_transform(regexp_extract_all(text, '[A-Za-z]+'), lambda x: lower(x)) AS ws FROM fresh)),
sums AS (SELECT id_str, sum(greatest(-1000000, least(1000000, l.polarity_milli::BIGINT * coalesce(m.factor_milli, 1000)))) AS s
         FROM words w JOIN polarity_lexicon l ON l.word = w.ws[w.i]
         LEFT JOIN modifier_words m ON w.i > 1 AND m.word = w.ws[w.i - 1] GROUP BY 1),
labelled AS (SELECT id_str, text, CASE WHEN coalesce(s, 0) > 0 THEN 1 WHEN coalesce(s, 0) < 0 THEN 2 ELSE 0 END AS label
             FROM fresh LEFT JOIN sums USING (id_str))
SELECT id_str, text, label FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY sha256('1:' || id_str)) AS rank FROM labelled)
WHERE rank <= 100
"""


def word_polarities(records: DataFrame, known: DataFrame, min_records: int) -> DataFrame:
    """Words of labelled records (label 1 positive, 2 negative; text) that `known` lacks, with a polarity in thousandths.

    A word's polarity compares how often it stands in the records of either class, one
    added to each count, and is 0 for a word as common in both.
    """
    records = records.where("label IN (1, 2)")
    is_positive, is_negative = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 2)
    n_positive, n_negative = records.agg(is_positive, is_negative).first()
    words = records.select("label", F.explode(F.array_distinct(letter_runs(F.col("text")))).alias("word"))
    counts = words.groupBy("word").agg(is_positive.alias("positive"), is_negative.alias("negative"))
    counts = counts.where(F.col("positive") + F.col("negative") >= min_records).join(known, "word", "left_anti")
    # Decimals: products of two counts may exceed a bigint.
    share = lambda c, others: (F.col(c) + 1).cast("decimal(16,0)") * F.lit(others + 2).cast("decimal(16,0)")
    counts = counts.select("*", share("positive", n_negative).alias("a"), share("negative", n_positive).alias("b"))
    return counts.select("word", "positive", "negative", F.expr("CAST((1000 * (a - b)) DIV (a + b) AS INT)").alias("polarity_milli"))


def expand_lexicon(spark: SparkSession, data_dir: str, min_records: int = 5, out_dir: str | None = None) -> DataFrame:
    """Proposed lexicon words with a polarity, learned from the labelled records that hold them.

    Words of the lexicon, the modifiers and the stop words are never proposed. The given
    lexicon and the proposals are written together as the table `polarity_lexicon` of
    `out_dir`, in the form that the labelling jobs read.
    """
    lists = [read_table(spark, data_dir, name).select(F.lower("word").alias("word"))
             for name in ("polarity_lexicon", "modifier_words", "stop_words")]
    found = word_polarities(decode_training_cells(spark, data_dir), lists[0].union(lists[1]).union(lists[2]), min_records)
    out = out_dir or run_dir(spark, "expanded_lexicon")
    found.write.parquet(f"{out}/proposals.parquet")
    proposals = spark.read.schema(found.schema).parquet(f"{out}/proposals.parquet")
    given = read_table(spark, data_dir, "polarity_lexicon")
    given.unionByName(proposals.select(*POLARITY_LEXICON.names)).write.parquet(f"{out}/polarity_lexicon.parquet")
    return proposals


EXPAND_LEXICON_SQL = f"""WITH {_DECODED_SQL},
used AS (SELECT row_key, label, text FROM accepted WHERE label IN (1, 2)),
n AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 2) AS n FROM used),
occ AS (SELECT label, unnest(list_distinct(list_transform(regexp_extract_all(text, '[A-Za-z]+'), lambda x: lower(x)))) AS word FROM used),
counts AS (SELECT word, count(*) FILTER (WHERE label = 1) AS positive, count(*) FILTER (WHERE label = 2) AS negative
           FROM occ GROUP BY 1 HAVING count(*) >= 5),
ab AS (SELECT counts.*, (positive + 1) * (n.n + 2) AS a, (negative + 1) * (n.p + 2) AS b FROM counts, n)
SELECT word, positive::BIGINT AS positive, negative::BIGINT AS negative,
       (sign(a - b) * ((1000 * abs(a - b)) // (a + b)))::INT AS polarity_milli
FROM ab WHERE word NOT IN (SELECT lower(word) FROM polarity_lexicon WHERE word IS NOT NULL
  UNION ALL SELECT lower(word) FROM modifier_words WHERE word IS NOT NULL UNION ALL SELECT lower(word) FROM stop_words WHERE word IS NOT NULL)
"""

"""Jobs over stored training records, evaluation documents and prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.text import is_blank, tokenize, utf8_bytes, utf8_prefix
from moodlens.operators.lexicon import load_lexicon, with_scores
from moodlens.operators.vectors import document_vectors_of, table_dim, vector_table
from moodlens.operators.vocab import load_stop_words
from moodlens.plans.archive import tokens_sql
from moodlens.plans.cells import key_in_range, range_plan
from moodlens.plans.sql_parts import lexicon_scores
from moodlens.sources.records import decode_training_cells as decode_cells
from moodlens.sources.records import eval_file_checks, eval_results
from moodlens.sources.tables import read_table

REQUEST_BYTE_LIMIT = 1000


def decoded_cells(spark: SparkSession, data_dir: str, start: str | None = None, stop: str | None = None) -> DataFrame:
    cells = read_table(spark, data_dir, "trainset_cells").where(key_in_range(F.col("row_key"), start, stop))
    return decode_cells(cells)


def decode_training_cells(spark: SparkSession, data_dir: str, start: str | None = None,
                          stop: str | None = None) -> DataFrame:
    """Accepted training records with their labeller code and the common-scheme label."""
    return (decoded_cells(spark, data_dir, start, stop).where(F.col("reject").isNull())
            .select("row_key", "id", "polarity", "label", "text"))


def training_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training cells decode_training_cells quarantines, with the reason."""
    return decoded_cells(spark, data_dir).where(F.col("reject").isNotNull()).select("row_key", "reject")


_DECODED_SQL = """
decoded AS (
  SELECT row_key, r, json_extract_string(r, '$.id') AS id, json_type(r, '$.polarity') AS ptype,
         TRY_CAST(json_extract(r, '$.polarity') AS BIGINT) AS p, json_type(r, '$.text') AS ttype,
         json_extract_string(r, '$.text') AS text
  FROM (SELECT row_key, CASE WHEN json_type(e, '$.value') = 'VARCHAR' THEN try((e ->> '$.value')::JSON) END AS r
        FROM (SELECT row_key, try(cell::JSON) AS e FROM trainset_cells))
), accepted AS (
  SELECT row_key, id, p::INT AS polarity, CASE p WHEN 0 THEN 1 WHEN 1 THEN 0 WHEN 2 THEN 2 END AS label, text
  FROM decoded
  WHERE json_type(r) = 'OBJECT' AND ptype IN ('BIGINT', 'UBIGINT') AND p IN (0, 1, 2) AND ttype = 'VARCHAR' AND text <> ''
)"""

DECODE_TRAINING_CELLS_SQL = f"WITH {_DECODED_SQL}\nSELECT row_key, id, polarity, label, text FROM accepted\n"


def training_class_balance(spark: SparkSession, data_dir: str, part: int = 10) -> DataFrame:
    """Accepted records per class and rejected cells per key range of the training table."""
    decoded = decoded_cells(spark, data_dir)
    ranges, keyed = range_plan(decoded.select(F.col("row_key").alias("key")).where("key IS NOT NULL"), part)
    per_key = decoded.join(keyed, decoded["row_key"] == keyed["key"], "inner")
    agg = per_key.groupBy("range_no").agg(
        F.count_if(F.col("reject").isNull() & (F.col("label") == 0)).alias("neutral"),
        F.count_if(F.col("reject").isNull() & (F.col("label") == 1)).alias("positive"),
        F.count_if(F.col("reject").isNull() & (F.col("label") == 2)).alias("negative"),
        F.count_if(F.col("reject").isNotNull()).alias("rejected"))
    zero = F.lit(0).cast("bigint")
    return ranges.join(agg, "range_no", "left").select(
        "range_no", *[F.coalesce(c, zero).alias(c) for c in ["neutral", "positive", "negative", "rejected"]])


TRAINING_CLASS_BALANCE_SQL = f"""WITH {_DECODED_SQL},
keys AS (SELECT DISTINCT row_key AS key FROM trainset_cells WHERE row_key IS NOT NULL),
idx AS (SELECT key, row_number() OVER (ORDER BY key) - 1 AS i FROM keys),
st AS (SELECT greatest(1, (SELECT count(*) FROM keys) // 10) AS step),
keyed AS (SELECT key, (i // step)::INT AS range_no FROM idx, st)
SELECT k.range_no,
  count(*) FILTER (WHERE a.label = 0)::BIGINT AS neutral, count(*) FILTER (WHERE a.label = 1)::BIGINT AS positive,
  count(*) FILTER (WHERE a.label = 2)::BIGINT AS negative,
  count(*) FILTER (WHERE a.row_key IS NULL)::BIGINT AS rejected
FROM trainset_cells c JOIN keyed k ON k.key = c.row_key LEFT JOIN accepted a ON a.row_key = c.row_key
GROUP BY 1
"""


def scan_eval_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnested results of the evaluation documents, hand labels recoded to the common scheme."""
    return eval_results(read_table(spark, data_dir, "eval_files"))


def eval_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation files that do not parse or whose count disagrees with their results."""
    checks = eval_file_checks(read_table(spark, data_dir, "eval_files"))
    return checks.where(~F.col("parsed") | F.col("count_mismatch"))


_EVAL_SQL = """
docs AS (SELECT file_name, try(body::JSON) AS d FROM eval_files),
elems AS (SELECT file_name, unnest(generate_series(0, json_array_length(d, '$.results')::BIGINT - 1)) AS pos, d
          FROM docs WHERE json_type(d) = 'OBJECT' AND json_type(d, '$.results') = 'ARRAY'),
ev AS (
  SELECT file_name, pos::INT AS pos,
    CASE WHEN json_type(x, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(x, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(x, '$.polarity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(x, '$.polarity') AS INT) END AS polarity,
    CASE WHEN json_type(x, '$.text') = 'VARCHAR' THEN json_extract_string(x, '$.text') END AS text,
    CASE WHEN json_type(x, '$.user_location') = 'VARCHAR' THEN json_extract_string(x, '$.user_location') END AS user_location,
    TRY_CAST(json_extract(x, '$.subjectivity') AS DOUBLE) AS subjectivity
  FROM (SELECT file_name, pos, json_extract(d, '$.results[' || pos || ']') AS x FROM elems)
), evl AS (
  SELECT *, CASE polarity WHEN 0 THEN 2 WHEN 1 THEN 0 WHEN 2 THEN 1 END AS label FROM ev
)"""

SCAN_EVAL_JSON_SQL = f"WITH {_EVAL_SQL}\nSELECT file_name, pos, id, polarity, label, text, user_location, subjectivity FROM evl\n"


def lexicon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand label vs lexicon label of the evaluation rows, as pair counts."""
    rows = scan_eval_json(spark, data_dir).where(F.col("label").isNotNull() & F.col("text").isNotNull())
    scored = with_scores(rows.select("file_name", "pos", F.col("label").alias("hand"), "text"), "text",
                         load_lexicon(spark, data_dir), key_cols=["file_name", "pos"])
    return (scored.groupBy(F.col("hand").alias("label"), F.col("label").alias("lexicon_label"))
            .agg(F.count("*").alias("rows")))


LEXICON_AGREEMENT_SQL = f"WITH {_EVAL_SQL},\nrows_ AS (SELECT * EXCLUDE (label), label AS hand FROM evl WHERE label IS NOT NULL AND text IS NOT NULL),\n" \
    + lexicon_scores("rows_", "file_name, pos", "text") + """
SELECT hand AS label, label AS lexicon_label, count(*)::BIGINT AS rows FROM scores GROUP BY 1, 2
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte size, the text actually used (cut to 1,000 UTF-8 bytes) and a status per request."""
    df = read_table(spark, data_dir, "predict_requests")
    nbytes = utf8_bytes(F.col("input_txt")).cast("int")
    status = (F.when(is_blank(F.col("input_txt")), F.lit("empty"))
              .when(nbytes > REQUEST_BYTE_LIMIT, F.lit("truncated")).otherwise(F.lit("ok")))
    return df.select("request_id", nbytes.alias("bytes"),
                     utf8_prefix(F.col("input_txt"), REQUEST_BYTE_LIMIT).alias("text_used"), status.alias("status"))


def record_features(records: DataFrame, stops: list[str], vectors: DataFrame, dim: int) -> DataFrame:
    """Labelled records (row_key, label, text) as model inputs: label (double) and document vector; no-vector rows dropped."""
    docs = records.select("row_key", "label", tokenize(F.col("text"), stops).alias("tokens"))
    vecs = document_vectors_of(docs, "row_key", vectors, dim, keep=["label"])
    return vecs.where(F.col("vector").isNotNull()).select(
        "row_key", F.col("label").cast("double").alias("label"), F.col("vector").alias("features"))


def labelled_features(spark: SparkSession, data_dir: str, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Model inputs of the accepted training records whose key lies in the given range."""
    return record_features(decode_training_cells(spark, data_dir, start, stop), load_stop_words(spark, data_dir),
                           vector_table(spark, data_dir), table_dim(spark, data_dir))


LABELLED_FEATURES_SQL = f"""WITH {_DECODED_SQL},
sw AS (SELECT list(word) AS stops FROM stop_words),
toks AS (SELECT row_key, label, {tokens_sql('text')} AS tokens FROM accepted, sw),
occ AS (SELECT row_key, label, unnest(tokens) AS word FROM toks),
hits AS (SELECT o.row_key, o.label, CAST(v.vector AS DOUBLE[]) AS vec FROM occ o JOIN word_vecs v ON v.word = o.word),
dims AS (SELECT row_key, label, unnest(generate_series(1, len(vec))) AS d, vec FROM hits),
per_dim AS (SELECT row_key, label, d, sum(vec[d] + 1) / count(*) AS m FROM dims GROUP BY ALL)
SELECT row_key, label::DOUBLE AS label, list(m ORDER BY d) AS features FROM per_dim GROUP BY 1, 2
"""

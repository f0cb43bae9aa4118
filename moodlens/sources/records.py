"""Decoders for JSON held in tables: training cells and evaluation documents.

Both are parsed through Spark's VARIANT type, which rejects truncated or
trailing-garbage JSON and keeps value types, so a polarity of "1" or 1.5 is
not mistaken for the integer 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions.classes import recode


def _type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is(v: Column, path: str, *types: str) -> Column:
    return F.coalesce(_type(v, path).isin(list(types)), F.lit(False))


INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def decode_training_cells(cells: DataFrame) -> DataFrame:
    """row_key, id, polarity (labeller codes), label (common codes), text, reject (NULL when accepted).

    A cell is accepted when its envelope parses, the envelope's value is a
    JSON record, polarity is an integer 0, 1 or 2 and text a non-empty string.
    """
    env = cells.select("row_key", F.explode(F.array(F.try_parse_json(F.col("cell")))).alias("_e"))
    env = env.withColumn("_value", F.when(_is(F.col("_e"), "$.value", "STRING"),
                                          F.try_variant_get(F.col("_e"), "$.value", "string")))
    rec = env.select("row_key", "_e", "_value", F.explode(F.array(F.try_parse_json(F.col("_value")))).alias("_r"))
    r = F.col("_r")
    polarity = F.when(_is(r, "$.polarity", *INTEGER_TYPES), F.try_variant_get(r, "$.polarity", "bigint"))
    text = F.when(_is(r, "$.text", "STRING"), F.try_variant_get(r, "$.text", "string"))
    record_id = F.when(_is(r, "$.id", "STRING"), F.try_variant_get(r, "$.id", "string")).otherwise(
        F.try_variant_get(r, "$.id", "string"))
    out = rec.select("row_key", "_e", "_value", "_r", record_id.alias("id"), polarity.alias("_p"), text.alias("text"))
    reason = (F.when(F.col("_e").isNull(), F.lit("bad_envelope"))
              .when(F.coalesce(F.col("_value"), F.lit("")) == F.lit(""), F.lit("empty_value"))
              .when(F.col("_r").isNull() | ~F.coalesce(F.schema_of_variant("_r").startswith("OBJECT"), F.lit(False)),
                    F.lit("bad_record"))
              .when(F.col("_p").isNull() | ~F.col("_p").isin(0, 1, 2), F.lit("bad_polarity"))
              .when(F.coalesce(F.col("text"), F.lit("")) == F.lit(""), F.lit("empty_text")))
    out = out.withColumn("reject", reason).withColumn("polarity", F.col("_p").cast("int"))
    return out.select("row_key", "id", "polarity", recode(F.col("polarity"), "positive_first").alias("label"),
                      "text", "reject")


EVAL_ELEMENT_FIELDS = [("id", "$.id", "bigint"), ("polarity", "$.polarity", "int"),
                       ("text", "$.text", "string"), ("user_location", "$.user_location", "string"),
                       ("subjectivity", "$.subjectivity", "double")]


def parse_eval_files(files: DataFrame) -> DataFrame:
    """file_name, parsed document `_d` (NULL when the body is not one JSON object)."""
    parsed = files.select("file_name", F.explode(F.array(F.try_parse_json(F.col("body")))).alias("_d"))
    ok = F.coalesce(F.schema_of_variant("_d").startswith("OBJECT"), F.lit(False))
    return parsed.withColumn("_d", F.when(ok, F.col("_d")))


def eval_results(files: DataFrame) -> DataFrame:
    """One row per results element: file_name, pos, id, polarity, label, text, user_location, subjectivity."""
    docs = parse_eval_files(files).where(F.col("_d").isNotNull())
    elems = docs.select("file_name", F.posexplode(F.try_variant_get("_d", "$.results", "array<variant>"))
                        .alias("pos", "_x"))
    x = F.col("_x")
    cols = []
    for name, path, dtype in EVAL_ELEMENT_FIELDS:
        if dtype == "string":
            cols.append(F.when(_is(x, path, "STRING"), F.try_variant_get(x, path, "string")).alias(name))
        elif dtype in ("bigint", "int"):
            cols.append(F.when(_is(x, path, *INTEGER_TYPES), F.try_variant_get(x, path, dtype)).alias(name))
        else:
            cols.append(F.try_variant_get(x, path, dtype).alias(name))
    out = elems.select("file_name", F.col("pos").cast("int").alias("pos"), *cols)
    return out.select("file_name", "pos", "id", "polarity", recode(F.col("polarity"), "negative_first").alias("label"),
                      "text", "user_location", "subjectivity")


def eval_file_checks(files: DataFrame) -> DataFrame:
    """Per file: parsed (bool), declared count, number of results, count_mismatch flag."""
    docs = parse_eval_files(files)
    n = F.size(F.try_variant_get("_d", "$.results", "array<variant>"))
    declared = F.try_variant_get("_d", "$.count", "bigint")
    return docs.select("file_name", F.col("_d").isNotNull().alias("parsed"), declared.alias("declared_count"),
                       n.alias("results"),
                       F.coalesce(declared != n, F.col("_d").isNotNull()).alias("count_mismatch"))

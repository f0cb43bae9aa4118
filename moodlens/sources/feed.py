"""The live feed: raw JSON messages, one per received line.

A line is a status when its value parses as exactly one JSON object (strict:
no trailing text, no truncation) carrying a string `id_str` and a string
`text` or `extended_tweet.full_text`. Everything else -- blank keep-alive
lines, cut-off JSON, delete and limit notices, statuses without text -- is
quarantined with a reason. Parsing goes through Spark's VARIANT type, which is
strict and keeps JSON types, so a numeric id is not mistaken for a string.
The same functions serve batch tables and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions.text import is_blank
from moodlens.operators.compute import with_computed
from moodlens.functions.timefmt import parse_feed_time

# Declared fields of a status message: output name, JSON path, Spark type.
STATUS_FIELDS = [
    ("created_at_raw", "$.created_at", "string"),
    ("id_str", "$.id_str", "string"),
    ("user_id", "$.user.id", "bigint"),
    ("screen_name", "$.user.screen_name", "string"),
    ("user_location", "$.user.location", "string"),
    ("lang", "$.lang", "string"),
    ("text", "$.text", "string"),
    ("truncated", "$.truncated", "boolean"),
    ("full_text", "$.extended_tweet.full_text", "string"),
    ("retweeted_id_str", "$.retweeted_status.id_str", "string"),
    ("retweeted_text", "$.retweeted_status.full_text", "string"),
]


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_string(v: Column, path: str) -> Column:
    return F.coalesce(_json_type(v, path) == F.lit("STRING"), F.lit(False))


def classify_lines(feed: DataFrame) -> DataFrame:
    """Add `_v` (parsed message) and `reject` (NULL for statuses, else the reason)."""
    # The parse sits behind a one-element explode: filters on its fields cannot
    # be pushed below a generator, so the JSON is parsed once per line instead
    # of once per field reference.
    df = with_computed(feed, "_v", F.try_parse_json(F.col("value")))
    v = F.col("_v")
    has_id = _is_string(v, "$.id_str")
    has_text = _is_string(v, "$.text") | _is_string(v, "$.extended_tweet.full_text")
    # Accepted rows leave the CASE early; the reason tests only run for rejects.
    reason = (F.when(v.isNull(), F.when(is_blank(F.col("value")), F.lit("blank")).otherwise(F.lit("malformed_json")))
              .when(has_id & has_text, F.lit(None).cast("string"))
              .when(F.try_variant_get(v, "$.delete", "variant").isNotNull(), F.lit("delete_notice"))
              .when(F.try_variant_get(v, "$.limit", "variant").isNotNull(), F.lit("limit_notice"))
              .when(~has_id, F.lit("no_id"))
              .otherwise(F.lit("no_text")))
    return df.withColumn("reject", reason)


def _extract(v: Column) -> list[Column]:
    cols = []
    for name, path, dtype in STATUS_FIELDS:
        if dtype == "string":
            # Only genuine JSON strings count as text; other types give NULL.
            cols.append(F.when(_is_string(v, path), F.try_variant_get(v, path, "string")).alias(name))
        else:
            cols.append(F.try_variant_get(v, path, dtype).alias(name))
    return cols


def parse_statuses(feed: DataFrame, keep: tuple[str, ...] = ("line_id", "arrived_at")) -> DataFrame:
    """Status rows of the feed: the kept columns plus the declared status fields,
    created_at parsed as UTC and `post_text` (extended text when present, else text)."""
    classified = classify_lines(feed).where(F.col("reject").isNull())
    out = classified.select(*keep, *_extract(F.col("_v")))
    return (out.withColumn("created_at", parse_feed_time(F.col("created_at_raw")))
               .withColumn("post_text", F.coalesce(F.col("full_text"), F.col("text"))))


def archive_rows(feed: DataFrame) -> DataFrame:
    """Status rows of the feed in the form of the status archive, retrieved when they arrived."""
    def message(path: str, *fields: tuple[str, str]) -> Column:
        is_object = F.coalesce(_json_type(F.col("_v"), path).startswith("OBJECT"), F.lit(False))
        return F.when(is_object, F.struct(*[F.col(c).alias(name) for name, c in fields]))

    classified = classify_lines(feed).where(F.col("reject").isNull())
    out = classified.select("arrived_at", "_v", *_extract(F.col("_v")))
    return out.select(
        "id_str", parse_feed_time(F.col("created_at_raw")).alias("created_at"), "user_id", "screen_name", "user_location",
        "lang", "text", F.coalesce("full_text", "text").alias("full_text"),
        message("$.extended_tweet", ("full_text", "full_text")).alias("extended_tweet"),
        message("$.retweeted_status", ("id_str", "retweeted_id_str"), ("full_text", "retweeted_text")).alias("retweeted_status"),
        F.col("arrived_at").alias("retrieved_at"))


def quarantine(feed: DataFrame) -> DataFrame:
    """Rejected feed lines with their reason."""
    return classify_lines(feed).where(F.col("reject").isNotNull()).select("line_id", "reject")


def deleted_ids(feed: DataFrame) -> DataFrame:
    """id_str of each delete notice: its string id_str, else its integer id as digits; other lines give nothing."""
    v = F.col("_v")
    parsed = with_computed(feed, "_v", F.try_parse_json(F.col("value"))).where(v.isNotNull())
    whole = F.coalesce(_json_type(v, "$.delete.status.id").rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$"), F.lit(False))
    found = (F.when(_is_string(v, "$.delete.status.id_str"), F.try_variant_get(v, "$.delete.status.id_str", "string"))
             .when(whole, F.try_variant_get(v, "$.delete.status.id", "string")))
    return with_computed(parsed, "id_str", found).where("id_str IS NOT NULL").select("id_str")

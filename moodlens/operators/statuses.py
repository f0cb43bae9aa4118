"""Archived statuses: one canonical row per id, post text, numeric id order.

The archive holds repeated fetches of the same status. Wherever a job counts
a status once, it takes the canonical copy: the earliest retrieved_at, then
the least created_at, text and full_text (NULL first), then the remaining
columns. The choice is a min over a struct, a partially aggregated
shuffle on id_str, so even an id with a third of all rows is combined on the
map side before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.sources.tables import read_table

# Columns that decide which copy of a status is canonical, in priority order.
ORDER_COLUMNS = ["retrieved_at", "created_at", "text", "full_text"]
ALL_COLUMNS = ["id_str", "created_at", "user_id", "screen_name", "user_location", "lang", "text",
               "full_text", "extended_tweet", "retweeted_status", "retrieved_at"]

#: Status ids count milliseconds above their 22 lowest bits; a day has this many ids.
IDS_PER_DAY = 86_400_000 << 22


def canonical_statuses(statuses: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per id_str (non-NULL ids), keeping `columns` (all by default) of the canonical copy."""
    wanted = list(columns) if columns else [c for c in ALL_COLUMNS if c != "id_str"]
    rest = [c for c in ALL_COLUMNS if c not in ORDER_COLUMNS and c != "id_str"]
    order = ORDER_COLUMNS + [c for c in rest if c in wanted or not columns]
    if columns and set(wanted) <= {"retrieved_at", "created_at"}:
        # The canonical copy's first two keys are the minimum over those keys alone, so
        # the text columns that only break later ties need not be shuffled.
        order = ["retrieved_at", "created_at"]
    picked = (statuses.where(F.col("id_str").isNotNull())
              .groupBy("id_str").agg(F.min(F.struct(*order)).alias("_c")))
    return picked.select("id_str", *[F.col(f"_c.{c}").alias(c) for c in wanted if c != "id_str"])


def history_text(retweeted_status: Column | None = None, full_text: Column | None = None) -> Column:
    """The archive's complete post text: the original's for retweets, else full_text."""
    rs = retweeted_status if retweeted_status is not None else F.col("retweeted_status")
    ft = full_text if full_text is not None else F.col("full_text")
    return F.when(rs.isNotNull(), rs["full_text"]).otherwise(ft)


def stream_text() -> Column:
    """The live collector's text: extended text when present, else the short text."""
    ext = F.col("extended_tweet")
    return F.when(ext.isNotNull() & ext["full_text"].isNotNull(), ext["full_text"]).otherwise(F.col("text"))


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def is_digits(id_str: Column) -> Column:
    return F.coalesce(id_str.rlike(r"^[0-9]+\z"), F.lit(False))


def numeric_order(id_str: Column) -> Column:
    """A sort key equal to the numeric order of an all-digit id of any length:
    (digit count without leading zeros, the digits)."""
    stripped = F.regexp_replace(id_str, r"^0+", "")
    stripped = F.when(stripped == F.lit(""), F.lit("0")).otherwise(stripped)
    return F.struct(F.length(stripped).alias("n"), stripped.alias("d"))


def id_day(id_str: Column) -> Column:
    """The day that a status id belongs to, as a number; NULL for ids that aren't numbers."""
    return F.floor(id_str.try_cast("decimal(38,0)") / F.lit(IDS_PER_DAY))


def id_below(id_str: Column, last_id: str | None) -> Column:
    """Numeric id strictly below `last_id` (an all-digit string); no bound for None."""
    if last_id is None:
        return F.lit(True)
    bound = str(last_id).lstrip("0") or "0"
    key = numeric_order(id_str)
    return (key["n"] < len(bound)) | ((key["n"] == len(bound)) & (key["d"] < F.lit(bound)))


def canonical_matching(statuses: DataFrame, may_match: Column, columns: Sequence[str]) -> DataFrame:
    """Canonical statuses restricted to ids having at least one copy that satisfies `may_match`.

    The canonical copy of a status is one of its copies, so a status whose
    canonical copy passes a row filter has some copy passing it. A semi-join
    picks every copy of just those ids, which alone are deduplicated; Spark
    broadcasts the ids when they turn out small. Callers apply their filter
    again to the canonical rows.
    """
    ids = statuses.where(F.col("id_str").isNotNull() & may_match).select("id_str").distinct()
    return canonical_statuses(statuses.join(ids, "id_str", "left_semi"), columns)


def canonical_archive(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The canonical statuses of a data folder, reading and shuffling only what `columns` need.

    Nothing is stored: a caller with many jobs over the same archive can write
    this table once and read it back.
    """
    return canonical_statuses(read_table(spark, data_dir, "statuses"), columns)

"""Lexicon sentiment scoring.

A text's words are its lower-cased runs of ASCII letters (stop words kept).
Each word found in the polarity lexicon is a hit worth polarity_milli times
the factor_milli of the word just before it when that word is a modifier
(negators are negative, intensifiers above 1000), else times 1000; each hit
is clamped to +-1,000,000. The integer sum decides the class by its sign, so
summation order can never flip a neutral text; the score is sum / hits / 1e6
(0 without hits).

Two forms compute the same thing:
  * inline: the lexicon becomes literal arrays inside a per-row higher-order
    expression -- no shuffle at all, and the only choice ahead of a streaming
    window. Every job uses it, whatever the lexicon's length: a word list grows
    with a language, not with the posts;
  * join: words are exploded and hash-joined to the lexicon tables, for callers
    that ask for it with `inline_limit`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.classes import sign_to_class
from moodlens.functions.text import letter_runs
from moodlens.operators.compute import with_computed
from moodlens.sources.tables import read_table

CLAMP = 1_000_000
NO_MODIFIER = 1000


@dataclass
class Lexicon:
    """A polarity lexicon and its modifiers, as literals or as tables to join."""

    words: dict[str, int] | None = None
    modifiers: dict[str, int] | None = None
    words_df: DataFrame | None = field(default=None, repr=False)
    modifiers_df: DataFrame | None = field(default=None, repr=False)

    @property
    def inline(self) -> bool:
        return self.words is not None and self.modifiers is not None


def _bounded_dict(df: DataFrame, key: str, value: str, limit: int | None) -> dict[str, int] | None:
    """Collect a two-column table, unless it has more than `limit` rows (None: of any length)."""
    df = df.select(key, value)
    rows = (df if limit is None else df.limit(limit + 1)).collect()
    if limit is not None and len(rows) > limit:
        return None
    return {r[0]: int(r[1]) for r in rows if r[0] is not None and r[1] is not None}


def lexicon_from_tables(lexicon_df: DataFrame, modifiers_df: DataFrame,
                        inline_limit: int | None = None) -> Lexicon:
    """The lexicon as literals; with `inline_limit`, one with more entries stays a table to join."""
    words = _bounded_dict(lexicon_df, "word", "polarity_milli", inline_limit)
    mods = _bounded_dict(modifiers_df, "word", "factor_milli", inline_limit)
    if words is not None and mods is not None:
        return Lexicon(words=words, modifiers=mods)
    return Lexicon(words_df=lexicon_df.select("word", "polarity_milli"),
                   modifiers_df=modifiers_df.select("word", "factor_milli"))


def load_lexicon(spark: SparkSession, data_dir: str, inline_limit: int | None = None) -> Lexicon:
    from moodlens.operators.memo import remember
    return remember(spark, ("lexicon", data_dir, inline_limit), lambda: lexicon_from_tables(
        read_table(spark, data_dir, "polarity_lexicon"), read_table(spark, data_dir, "modifier_words"), inline_limit))


def _lookup(keys: list[str], values: list[int], word: Column) -> tuple[Column, Column]:
    """(is_member, value) for a word against literal key/value arrays."""
    if not keys:
        return F.lit(False), F.lit(None).cast("bigint")
    table = F.map_from_arrays(F.lit(keys), F.lit(values).cast("array<bigint>"))
    return word.isin(keys), F.element_at(table, word)


def hit_values(words: Column, lex: Lexicon) -> Column:
    """What each word of a word array (letter_runs of a text) contributes, at its place; NULL for words that are no hits.

    `words` should be a plain column: it is read again inside the per-word
    lambda (for the preceding word).
    """
    if not lex.inline:
        raise ValueError("lexicon is too large to inline; use with_scores with key columns")
    lex_keys = sorted(lex.words)
    mod_keys = sorted(lex.modifiers)

    def contribution(w: Column, i: Column) -> Column:
        is_hit, polarity = _lookup(lex_keys, [lex.words[k] for k in lex_keys], w)
        prev = F.get(words, i - 1)
        is_mod, factor = _lookup(mod_keys, [lex.modifiers[k] for k in mod_keys], prev)
        f = F.when((i > 0) & is_mod, factor).otherwise(F.lit(NO_MODIFIER).cast("bigint"))
        raw = polarity * f
        return F.when(is_hit, F.greatest(F.lit(-CLAMP).cast("bigint"), F.least(F.lit(CLAMP).cast("bigint"), raw)))

    return F.transform(words, contribution)


def inline_score(words: Column, lex: Lexicon) -> tuple[Column, Column]:
    """(hits int, sum_milli bigint) of a word-array column with an inlined lexicon. NULL words give NULLs."""
    contribs = hit_values(words, lex)
    hits = F.size(F.filter(contribs, lambda x: x.isNotNull())).cast("int")
    total = F.aggregate(contribs, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("bigint")))
    return (F.when(words.isNotNull(), hits), F.when(words.isNotNull(), total))


def explain_scores(df: DataFrame, text_col: str, lex: Lexicon, keep: list[str]) -> DataFrame:
    """Which words moved a text's score: keep, word, hits and sum_milli for each lexicon word in a text.

    Summed over a text's words they give the hits and sum_milli of with_scores. A
    modifier counts under the word it changes. Texts without a hit give no row.
    """
    words = with_computed(df.select(*keep, text_col), "_words", letter_runs(F.col(text_col)))
    valued = with_computed(words.select(*keep, "_words"), "_values", hit_values(F.col("_words"), lex))
    pairs = with_computed(valued, "_hits", F.filter(
        F.arrays_zip(F.col("_words").alias("word"), F.col("_values").alias("milli")), lambda x: x["milli"].isNotNull()))
    each = pairs.select(*keep, "_hits", F.explode(F.array_distinct(F.transform("_hits", lambda x: x["word"]))).alias("word"))
    own = F.filter("_hits", lambda x: x["word"] == F.col("word"))
    return each.select(*keep, "word", F.size(own).cast("bigint").alias("hits"),
                       F.aggregate(own, F.lit(0).cast("bigint"), lambda acc, x: acc + x["milli"]).alias("sum_milli"))


def score_from_sums(hits: Column, sum_milli: Column) -> Column:
    return F.when(hits > 0, sum_milli / hits / F.lit(1e6)).when(hits.isNotNull(), F.lit(0.0))


def with_scores(df: DataFrame, text_col: str, lex: Lexicon, key_cols: list[str] | None = None,
                label_scheme: str = "neutral_first") -> DataFrame:
    """Add hits, sum_milli, score and label columns for `text_col`.

    With an inlined lexicon this is a per-row projection. Otherwise `key_cols`
    must identify rows uniquely: words are exploded, joined to the lexicon and
    modifier tables, summed per key and joined back.
    """
    if lex.inline:
        # The words are computed once, behind a one-element explode, so the optimizer
        # cannot copy the extraction into the per-word lambda that looks back one word.
        words = with_computed(df, "_words", letter_runs(F.col(text_col)))
        hits, total = inline_score(F.col("_words"), lex)
        out = words.withColumn("hits", hits).withColumn("sum_milli", total).drop("_words")
    else:
        if not key_cols:
            raise ValueError("joined lexicon scoring needs key columns that identify rows")
        out = _joined_scores(df, text_col, lex, key_cols)
    return (out.withColumn("score", score_from_sums(F.col("hits"), F.col("sum_milli")))
               .withColumn("label", sign_to_class(F.col("sum_milli"), label_scheme)))


def _joined_scores(df: DataFrame, text_col: str, lex: Lexicon, key_cols: list[str]) -> DataFrame:
    words = with_computed(df.select(*key_cols, text_col), "_w", letter_runs(F.col(text_col))).drop(text_col)
    previous = F.transform("_w", lambda w, i: F.get(F.col("_w"), i - 1))
    pairs = words.select(*key_cols, F.explode(F.arrays_zip(F.col("_w").alias("word"),
                                                           previous.alias("prev"))).alias("_z"))
    pairs = pairs.select(*key_cols, F.col("_z.word").alias("word"), F.col("_z.prev").alias("prev"))
    hits = (pairs.join(lex.words_df, "word", "inner")
            .join(lex.modifiers_df.withColumnRenamed("word", "prev"), "prev", "left")
            .select(*key_cols, F.greatest(F.lit(-CLAMP).cast("bigint"), F.least(
                F.lit(CLAMP).cast("bigint"),
                F.col("polarity_milli").cast("bigint") * F.coalesce(F.col("factor_milli").cast("bigint"),
                                                                    F.lit(NO_MODIFIER).cast("bigint"))))
                    .alias("c")))
    sums = hits.groupBy(*key_cols).agg(F.count("*").cast("int").alias("_h"), F.sum("c").cast("bigint").alias("_s"))
    return (df.join(sums, key_cols, "left")
              .withColumn("hits", F.when(F.col(text_col).isNotNull(), F.coalesce("_h", F.lit(0))))
              .withColumn("sum_milli", F.when(F.col(text_col).isNotNull(), F.coalesce("_s", F.lit(0).cast("bigint"))))
              .drop("_h", "_s"))

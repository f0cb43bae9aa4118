"""Sentiment class codes and conversions between the coding schemes.

Three schemes occur in the stored data:
  neutral_first  0 neutral, 1 positive, 2 negative   (the common scheme; display, live scoring)
  positive_first 0 positive, 1 neutral, 2 negative   (the labeller's training records)
  negative_first 0 negative, 1 neutral, 2 positive   (the hand-labelled evaluation files)
Every labelled input is recoded to neutral_first on the way in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEUTRAL, POSITIVE, NEGATIVE = 0, 1, 2
# Class names in the common scheme, in code order.
CLASS_NAMES = ["neutral", "positive", "negative"]
# The class names in code order, per scheme.
SCHEMES = {
    "neutral_first": ["neutral", "positive", "negative"],
    "positive_first": ["positive", "neutral", "negative"],
    "negative_first": ["negative", "neutral", "positive"],
}


def recode(code: Column, source: str, target: str = "neutral_first") -> Column:
    """Convert a class code between schemes; codes outside 0..2 give NULL."""
    src, dst = SCHEMES[source], SCHEMES[target]
    mapping = [dst.index(name) for name in src]
    out = F.lit(None).cast("int")
    for i in reversed(range(3)):
        out = F.when(code == i, F.lit(mapping[i])).otherwise(out)
    return out


def class_name(code: Column, scheme: str = "neutral_first") -> Column:
    names = SCHEMES[scheme]
    return (F.when(code == 0, names[0]).when(code == 1, names[1]).when(code == 2, names[2]))


def sign_to_class(sum_milli: Column, scheme: str = "neutral_first") -> Column:
    """Class from the sign of an integer score: only exactly 0 (or no hit) is neutral."""
    names = SCHEMES[scheme]
    pos, neu, neg = names.index("positive"), names.index("neutral"), names.index("negative")
    return (F.when(sum_milli > 0, F.lit(pos)).when(sum_milli < 0, F.lit(neg))
            .when(sum_milli.isNotNull(), F.lit(neu)).cast("int"))


def tally_columns(label: Column) -> list[Column]:
    """positive, negative, neutral counts of a common-scheme label column."""
    return [F.count_if(label == POSITIVE).cast("bigint").alias("positive"),
            F.count_if(label == NEGATIVE).cast("bigint").alias("negative"),
            F.count_if(label == NEUTRAL).cast("bigint").alias("neutral")]

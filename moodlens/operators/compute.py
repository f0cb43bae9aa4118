"""Computing an expensive column once per row.

Catalyst substitutes a projected expression into every filter pushed below
the projection (and into lambdas that read it), so a costly text rule used by
both a filter and the output is evaluated several times per row. A
one-element explode is a generator boundary that filters cannot cross: the
expression runs once, and later references read the generated column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """`df` plus column `name` = `expr`, evaluated once per row (NULL stays NULL, no row is lost)."""
    return df.select("*", F.explode(F.array(expr)).alias(name))

"""Mix sources to target weights, exactly and repeatably.

Each document gets a key from a seeded hash of its content. Within a source the
documents are ordered by that key and their sizes summed up; the source's
budget cuts the order at one place. A budget above the source's size takes the
source whole as often as it fits and cuts the rest. Because hash keys are
spread evenly, a source of n documents is range-split into about sqrt(n) parts
of sqrt(n) documents without sampling, so no task holds a whole source.

Null sources form a source of their own, sorted last. Null or empty texts have
size 0 and are never taken. Equal rows are ordered arbitrarily among
themselves, which leaves the result the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from moodlens.llm.rows import map_texts
from moodlens.llm.words import SPACED, Words

MOST_EPOCHS = 3


def count_words(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `size`: the number of space-separated words of each text (null: 0)."""
    return map_texts(docs, lambda column: [Words(column, SPACED, lower=False).per_row], "size long", text, keep)


def share_out(sizes: list[int], weights: list[float], most: float = MOST_EPOCHS) -> list[float]:
    """Split the sum of sizes by weight, no part above `most` times its own size.

    What a full part can't take is shared among the others by weight again.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / total > most * sizes[i]}
        for i in full or free:
            targets[i] = most * float(sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def mix_sources(docs: DataFrame, key: Column, source: str = "source", size: str = "size",
                cycle: tuple[float, ...] = (1, 2, 3), most: float = MOST_EPOCHS) -> DataFrame:
    """Add source_size, target and taken to documents that have a `size`.

    Sources weigh `cycle`, repeating, in code point order. `taken` is how many
    words of the document the mix takes, repeats counted: at most `most` times
    its size. `key` is a 64-bit hash that identifies a document's content. One
    row for each source passes through the driver.
    """
    spark = docs.sparkSession
    totals = (docs.groupBy(F.col(source).alias("_source")).agg(F.sum(size).alias("n"), F.count("*").alias("rows"))
              .orderBy(F.col("_source").asc_nulls_last()).collect())
    targets = share_out([r.n or 0 for r in totals], [cycle[i % len(cycle)] for i in range(len(totals))], most)
    plan = spark.createDataFrame(
        [(r["_source"], r.n or 0, t, int(t + 0.5), int(r.rows ** 0.5) + 1) for r, t in zip(totals, targets)],
        StructType([StructField("_source", docs.schema[source].dataType), StructField("source_size", LongType()),
                    StructField("target", DoubleType()), StructField("_budget", LongType()),
                    StructField("_parts", LongType())]))
    plain = docs.select(*[docs[c] for c in docs.columns if c not in ("source_size", "target", "taken")], key.alias("_key"))
    keyed = plain.join(plan, plain[source].eqNullSafe(plan["_source"])).drop("_source").withColumn(
        # The key's upper 32 bits, as a number from 0 to 2**32 - 1, pick the part.
        "_part", F.shiftright((F.shiftright("_key", 32) + 2 ** 31) * F.col("_parts"), 32))
    parts = keyed.groupBy(source, "_part").agg(F.sum(size).alias("_n"))
    before = parts.select(
        F.col(source).alias("_of"), F.col("_part").alias("_at"),
        (F.sum("_n").over(Window.partitionBy(source).orderBy("_part")) - F.col("_n")).alias("_before"))
    order = Window.partitionBy(source, "_part").orderBy("_key", size)
    rows = keyed.join(before, keyed[source].eqNullSafe(before["_of"]) & (keyed["_part"] == before["_at"]))
    start = F.col("_before") + F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size)
    rest = F.col("_budget") % F.col("source_size")
    taken = (F.floor(F.col("_budget") / F.col("source_size")) * F.col(size)
             + F.greatest(F.lit(0), F.least(F.col(size), rest - F.col("_start"))))
    return (rows.withColumn("_start", start)
            .withColumn("taken", F.when(F.col(size) > 0, taken).otherwise(0).cast("long"))
            .drop("_key", "_budget", "_parts", "_part", "_of", "_at", "_before", "_start"))


def write_out_mix(mixed: DataFrame, text: str = "text", size: str = "size") -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time cut after its last taken word."""
    copies = mixed.where(F.col("taken") > 0).withColumn(
        "_words", F.explode(F.transform(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col(size))),
                                        lambda i: F.least(F.col(size), F.col("taken") - (i - 1) * F.col(size)))))
    return copies.withColumn(text, F.when(F.col("_words") < F.col(size), first_words(F.col(text), F.col("_words")))
                             .otherwise(F.col(text))).drop("_words")


def first_words(text: Column, n: Column) -> Column:
    """The first n space-separated words of a text, one space between them."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), " ")

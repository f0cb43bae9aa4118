"""moodlens: sentiment analytics on short social posts, built on Spark.

The package selects posts by topic, language and date, cleanses and tokenizes
them, labels them from a sentiment lexicon, trains word vectors and a random
forest, classifies new text as neutral, positive or negative, and counts the
classes per time window -- in batch over archived tables and live over a
Structured Streaming feed.

Layout:
  sources/    declared-schema readers for the raw tables and the feed
  functions/  Column -> Column building blocks (text rules, class codes, time)
  operators/  DataFrame -> DataFrame building blocks (lexicon, numbering, vectors, forest)
  plans/      the batch jobs, one function per query, each taking (spark, data_dir)
  streaming/  the live jobs on Structured Streaming
"""

__all__ = ["session"]

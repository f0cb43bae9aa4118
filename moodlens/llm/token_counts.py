"""How many tokens a tokenizer makes of each document.

Texts reach the tokenizer in Arrow batches cut to a number of bytes, not of
rows, so a run of long documents takes no more memory than many short ones.
Only lengths leave the Python workers. A null text counts as empty; repeated
rows are counted one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.rows import map_texts
from moodlens.llm.subwords import open_encoder
from moodlens.llm.words import text_bytes

#: Large batches repeat more of their words, each of which is encoded once.
BATCH_BYTES = 8_000_000


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 4096, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    `vocabulary` is the path, readable on every executor, of a SentencePiece
    `.model` or a tokenizers `.json` file. No begin, end or padding tokens.
    """
    def lengths(column):
        sizes = np.diff(text_bytes(column)[1])
        return [sizes, open_encoder(vocabulary).rows(column, ids=False)[1]]

    counted = map_texts(docs, lengths, "n_bytes long, n_tokens long", text, keep, BATCH_BYTES)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

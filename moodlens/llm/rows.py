"""Add columns computed from whole texts to the rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from moodlens.llm.words import SLICE_BYTES, slices_by_bytes

_TEXT = "__whole_text"


def map_texts(docs: DataFrame, compute: Callable[[pa.Array], list], added: str, text: str = "text",
              keep: list[str] | None = None, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The columns `keep` of `docs` (default: all) and the `added` ones, computed from `text`.

    `compute` gets the texts of a few whole rows at a time and returns one
    array for each added column. An added column takes the place of one with
    the same name. Rows keep their order and number; nothing is shuffled.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    schema = StructType([docs.schema[c] for c in kept] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in new]
        for part in slices_by_bytes(batches, _TEXT, slice_bytes):
            values = compute(part.column(len(kept)))
            values = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays([part.column(i) for i in range(len(kept))] + values, names=schema.names)

    return docs.select(*[docs[c] for c in kept], docs[text].alias(_TEXT)).mapInArrow(run, schema)

"""Helpers shared by the text operators: columns computed per Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_rows(rows: DataFrame, schema: str, row: Callable[..., tuple | None]) -> DataFrame:
    """One output row per input row (none where ``row`` gives None).

    ``row`` takes the input columns in order.  Rows travel in Arrow batches and
    are handled one at a time, so memory is bounded by one batch.
    """
    fields = StructType.fromDDL(schema).fieldNames()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            made = [out for given in zip(*(column.to_pylist() for column in batch.columns))
                    if (out := row(*given)) is not None]
            if made:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*made), types)], fields)

    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(field.dataType) for field in StructType.fromDDL(schema)]
    return rows.mapInArrow(batches, schema)


class WordCache(dict):
    """Remembers ``compute(word)``; forgets everything at ``limit`` words, so that
    a vocabulary without end cannot fill a worker's memory."""

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value

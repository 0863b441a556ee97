"""Arrow batches as plain tuples and back, for functions that read sorted rows as a stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


class BatchMaker:
    """Makes Arrow batches of the columns that a DDL string names."""

    def __init__(self, columns: str):
        self.columns = columns
        self.schema = to_arrow_schema(StructType.fromDDL(columns))

    def __call__(self, rows: list[tuple]) -> pa.RecordBatch:
        values = zip(*rows) if rows else [()] * len(self.schema)
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(values, self.schema)],
            schema=self.schema)

"""Running Python-only I/O, such as unzipping, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 16 << 20


def expand_rows(
    df: DataFrame, expand_fn: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map each row to the tuples yielded by `expand_fn(*row)`.

    Output is streamed in Arrow batches of bounded size, so a row may expand to more data than
    fits in a task's memory.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*records)], schema=arrow_schema
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                for record in expand_fn(*row):
                    buffer.append(record)
                    buffer_bytes += sum(
                        len(v) if isinstance(v, (bytes, str)) else 8 for v in record
                    )
                    if buffer_bytes >= BATCH_BYTES:
                        yield to_record_batch(buffer)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(expand_batches, schema)

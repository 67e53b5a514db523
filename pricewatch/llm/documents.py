"""Reading the document table and walking its texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str,
             batch: int = 20_000) -> DataFrame:
    """Turn ``df`` into new rows with ``rows``, a function from a task's input tuples to output tuples.

    Rows cross to Python in Arrow batches. Output is handed over every ``batch``
    rows, or earlier when its texts and byte strings reach 16 MB, so memory
    depends on neither the partition nor the number of rows made from one input.
    """
    names = StructType.fromDDL(schema).fieldNames()
    types = _arrow_types(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def inputs():
            for b in batches:
                for at in range(0, b.num_rows, 256):
                    yield from zip(*(c.to_pylist() for c in b.slice(at, 256).columns))

        held, size = [], 0
        for row in rows(inputs()):
            held.append(row)
            size += sum(len(v) for v in row if type(v) in (str, bytes))
            if len(held) >= batch or size >= 1 << 24:
                yield _batch(held, names, types)
                held, size = [], 0
        if held:
            yield _batch(held, names, types)

    return df.mapInArrow(run, schema)


def _arrow_types(schema: str) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in StructType.fromDDL(schema).fields]


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

"""Run numpy code on Spark rows in chunks of bounded size.

Spark splits Arrow batches mainly by row count, but vectorized code needs tens of bytes of memory
per byte of text. These helpers further split each batch by size. Rows are never split, so task
memory scales with the chunk size or the longest document, whichever is larger.
"""

import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillroll.llm.arrays import lengths_to_offsets

CHUNK_SIZE = 1 << 20
# Fixed per-row overhead, so that chunks of empty strings are also bounded.
ROW_SIZE = 64


def chunk_slices(column: pa.Array, size: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``size`` bytes for strings or ``size`` elements for lists."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    row_offsets = lengths_to_offsets(
        length_func(column).fill_null(0).to_numpy() + ROW_SIZE
    )[:-1]
    chunk_starts = np.flatnonzero(np.diff(row_offsets // size, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(column)])
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    sized_by: str = "text",
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``. It must return a mapping of column names to values."""
    result_type = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_slices(batch[sized_by], size):
                yield pa.RecordBatch.from_pydict(func(batch[chunk_slice]), arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, result_type)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, for work such as file I/O."""
    result_type = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 64]
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        buffer, buffered_bytes = [], 0
        for row in func(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(row)
            buffered_bytes += sum(map(sys.getsizeof, row.values()))
            if buffered_bytes >= CHUNK_SIZE:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(apply, result_type)


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = CHUNK_SIZE
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF that runs in chunks sized by its first argument."""
    result_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk_slice] for column in columns)).cast(arrow_type)
            for chunk_slice in chunk_slices(columns[0], size)
        ]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, result_type)


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

"""Apply vectorized functions to texts in blocks, so task memory does not grow with input size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 1024


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return slices of whole texts, each exceeding ``block_bytes`` by at most one text.

    Each text has a minimum cost, which caps a default-sized block at ``BLOCK_ROWS`` rows.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    costs = np.maximum(sizes, BLOCK_BYTES // BLOCK_ROWS, dtype=np.int64)
    _, starts = np.unique((np.cumsum(costs) - costs) // block_bytes, return_index=True)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)])]


def iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks sized by the ``text`` column, preserving row order."""
    for batch in batches:
        yield from (batch[rows] for rows in block_slices(batch["text"], block_bytes))


def map_texts(
    text: Column | str,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_columns: Column | str
) -> Column:
    """Apply ``func`` to blocks of ``text`` and ``extra_columns`` as a UDF of ``return_type``."""

    def process_blocks(*columns: pa.Array) -> pa.Array:
        blocks = block_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in blocks]
        )

    return arrow_udf(process_blocks, return_type)(text, *extra_columns)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block to any number of rows, which ``func`` returns as a dict of column arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_bytes):
            yield pa.RecordBatch.from_pydict(func(block), arrow_schema)

    return df.mapInArrow(process_blocks, schema)

"""Helpers for applying Python functions to a column in Arrow batches of about 1 MB."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from waitmart.llm.documents import null_to_empty

SLICE_BYTES = 1 << 20


def slice_by_size(
    values: pa.Array, sizes: pa.Array, budget: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split an array into slices whose total size exceeds ``budget`` by at most one element."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // budget
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def map_texts(batch_fn: Callable[[list[bytes]], pa.Array], return_type: str) -> Column:
    """Apply ``batch_fn`` to batches of complete ``text`` values, passed as UTF-8 bytes.

    Nulls are treated as empty. Each task has its own copy of ``batch_fn``, so it can keep a cache.
    """

    @arrow_udf(return_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slice_by_size(batch, pc.binary_length(batch)):
                yield batch_fn(texts.to_pylist())

    return map_texts_udf(null_to_empty().cast("binary"))

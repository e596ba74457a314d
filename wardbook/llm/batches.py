"""Helpers for splitting Arrow batches into size-bounded chunks and converting columns between Arrow and NumPy."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wardbook.llm.arrays import lengths_to_offsets, run_offsets

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**18

_ROW_BYTES = 16

Rows = pa.RecordBatch | pa.Table


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as a single contiguous array, combining its chunks if necessary."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def numbers(rows: Rows | pa.StructArray, *names: str) -> list[np.ndarray]:
    """Convert the named columns or struct fields to NumPy arrays. They must not contain nulls."""
    get_column = rows.field if isinstance(rows, pa.StructArray) else rows.column
    return [get_column(name).to_numpy(zero_copy_only=False) for name in names]


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of a list column and the length of each list. Null lists are treated as empty."""
    column = whole(column)
    return column.flatten(), pc.list_value_length(column).fill_null(0).to_numpy()


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Build a list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each string in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_chunk_slices(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``chunk_bytes`` of text. Rows are never split, even if oversized."""
    byte_offsets = lengths_to_offsets(byte_lengths(texts) + _ROW_BYTES)[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(byte_offsets // chunk_bytes).tolist())
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of about ``chunk_bytes``, measured on the ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
    )


def make_text_udf(
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` chunk by chunk. The UDF's first argument must be the text column."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF as nondeterministic so the optimizer doesn't duplicate the call in each filter on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def iter_group_batches(
    batches: Iterable[pa.RecordBatch],
    key_cols: Sequence[str],
    size_fn: Callable[[Rows], np.ndarray],
    target_size: int,
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key_cols`` into tables of about ``target_size``, without splitting any group.

    ``size_fn`` returns the size of each row.
    """
    buffered_batches = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*buffered_batches, batch])
        group_starts = run_offsets(*numbers(table, *key_cols))[:-1]
        splits = group_starts[
            run_offsets(
                lengths_to_offsets(size_fn(table))[group_starts] // target_size
            )[:-1]
        ].tolist()
        yield from (table[start:end] for start, end in pairwise(splits))
        buffered_batches = table[splits[-1] :].to_batches()
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)

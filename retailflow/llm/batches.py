"""Executor-side helpers for limiting the size of Arrow batches and viewing them as NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use several times as much memory as the input text.
SLICE_SIZE = 2 << 20


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to a string or array column via `iter_slices`."""

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return apply_to_slices


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about `SLICE_SIZE` bytes or elements, never splitting a string or list."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy())
    for start, size in zip(*find_runs(end_offsets // SLICE_SIZE)):
        yield values.slice(start, size)


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(keys))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array with no nulls."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` so that all rows with the same key are in one table."""
    buffer = []
    for batch in batches:
        starts, _ = find_runs(batch[key].to_numpy())
        if len(starts) > 1:
            yield pa.Table.from_batches([*buffer, batch.slice(0, starts[-1])])
            buffer, batch = [], batch.slice(starts[-1])
        elif buffer and buffer[-1][key][0] != batch[key][0]:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting them in small chunks."""
    for batch in batches:
        for start, end in pairwise([*range(0, len(batch), 256), len(batch)]):
            yield from batch.slice(start, end - start).to_pylist()


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, largest_column: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about `SLICE_SIZE`, estimating row size from `largest_column`."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row.get(largest_column) or "") + 256
        if size >= SLICE_SIZE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)

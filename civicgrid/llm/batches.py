"""Arrow and NumPy helpers for the work inside a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicgrid.session import register_module_by_value

register_module_by_value(__name__)

CHUNK_BYTES = 2 << 20

# Parquet options for rows of megabytes: small row groups keep a reader's memory low.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive row ranges with about ``max_bytes`` of text each. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = find_run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def rechunk_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are bounded by the bytes of ``column``, not by their number."""
    for batch in batches:
        yield from (batch[rows] for rows in iter_chunk_slices(batch[column], max_bytes))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows as dicts, of which only one exists at a time."""
    for batch in batches:
        for row in range(len(batch)):
            yield from batch.slice(row, 1).to_pylist()


def map_large_rows(
    rows: DataFrame, function: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """The rows that ``function`` yields for each row, where a row is a whole block of data."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            yield pa.RecordBatch.from_pylist(list(function(row)), arrow_schema)

    return rows.mapInArrow(apply, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive lists of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_lists(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive lists of these lengths: its list, and its place in that."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - lengths_to_offsets(lengths)[owner]


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Where the runs of equal values start, followed by where the last one ends."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def reduce_by_key(
    reducer: np.ufunc, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each element, the reduction of the values of all elements that have its key."""
    order = np.argsort(keys)
    bounds = find_run_offsets(keys[order])
    result = np.empty_like(values)
    result[order] = np.repeat(
        reducer.reduceat(values[order], bounds[:-1]), np.diff(bounds)
    )
    return result


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """``values`` cut into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` in a row, and each one's offset. A null has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data`` cut at the elements ``offsets``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def collect_by_key(
    key: str, keys: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """One row per distinct key, with each column's values for that key as an array.

    Shuffled like this, an entry of a few bytes does not pay for a row of its own.
    """
    low = int(keys.min(initial=0))
    high = int(keys.max(initial=0))
    radix_sortable = low >= 0 and high <= np.iinfo(np.uint16).max
    order = np.argsort(
        keys.astype(np.uint16) if radix_sortable else keys, kind="stable"
    )
    bounds = find_run_offsets(keys[order])
    lists = {
        name: to_list_array(bounds, values[order]) for name, values in columns.items()
    }
    return pa.record_batch({key: keys[order[bounds[:-1]]], **lists})


def flatten_array_columns(
    rows: pa.RecordBatch | pa.Table, *names: str
) -> list[np.ndarray]:
    """The elements of the named array columns, row after row."""
    return [
        pc.list_flatten(rows[name]).to_numpy(zero_copy_only=False) for name in names
    ]

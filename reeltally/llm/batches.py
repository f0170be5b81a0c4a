"""Utilities for processing Arrow batches in Spark tasks: slicing, rebatching, ragged arrays and cached broadcasts."""

from __future__ import annotations

import itertools
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Sequence[pa.Array | np.ndarray | Sequence]
Batches = Iterable[pa.RecordBatch]
Value = TypeVar("Value")

# Keep slices small: intermediate arrays take about 20x the memory of the input text.
SLICE_BYTES = 2 << 20
ROW_BYTES = 64

STRIPES = 256


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def cast_column(column, data_type: pa.DataType) -> pa.Array:
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(
                    list(map(cast_column, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to batch slices bounded by the byte size of the string or binary column ``by``."""
    return map_partitions(df, lambda batches: map(func, slices(batches, by)), schema)


def sum_counts(
    df: DataFrame, count_fn: Callable[[Batches, np.ndarray], None], size: int
) -> np.ndarray:
    """Fill an array of ``size`` counts per partition with ``count_fn`` and return the element-wise sum.

    The arrays are split into stripes and summed on the executors, so only the final result is collected.
    """
    schema = "stripe int, counts binary"
    stripe_width = -(-size // STRIPES)

    def compress_stripes(stripes: Iterable[tuple[int, np.ndarray]]) -> list[Columns]:
        return [
            list(
                zip(
                    *(
                        (stripe, zstandard.compress(counts, 1))
                        for stripe, counts in stripes
                        if counts.any()
                    )
                )
            )
        ]

    def sum_stripes(batches: Batches) -> dict[int, np.ndarray]:
        sums = defaultdict(lambda: np.zeros(stripe_width, np.int64))
        for row in iter_rows(batches):
            sums[row["stripe"]] += np.frombuffer(
                zstandard.decompress(row["counts"]), np.int64
            )
        return sums

    def count_partition(batches: Batches) -> list[Columns]:
        counts = np.zeros((STRIPES, stripe_width), np.int64)
        count_fn(batches, counts.ravel()[:size])
        return compress_stripes(enumerate(counts))

    stripes_df = map_partitions(df, count_partition, schema).repartition("stripe")
    sums_df = map_partitions(
        stripes_df,
        lambda batches: compress_stripes(sum_stripes(batches).items()),
        schema,
    )
    totals = sum_stripes(sums_df.toArrow().to_batches())
    return np.concatenate([totals[stripe] for stripe in range(STRIPES)])[:size]


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts. Intended for rows that each represent a large unit of work, such as file names."""
    for batch in batches:
        yield from batch.to_pylist()


def slices(
    batches: Batches, by: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into zero-copy slices that exceed ``target_bytes`` of column ``by`` by less than their last row."""
    for batch in batches:
        offsets = lengths_to_bounds(
            pc.binary_length(batch[by]).fill_null(0).to_numpy() + ROW_BYTES
        )[:-1]
        for start, end in itertools.pairwise(
            run_bounds(offsets // target_bytes).tolist()
        ):
            yield batch.slice(start, end - start)


def rebatch_by_size(
    batches: Batches, by: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split or combine batches so that each one except the last just reaches ``target_bytes`` of column ``by``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        while len(batch):
            cumulative_bytes = pending_bytes + np.cumsum(
                pc.binary_length(batch[by]).to_numpy(), dtype=np.int64
            )
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, target_bytes)) + 1, len(batch)
            )
            pending.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            pending_bytes = int(cumulative_bytes[num_rows - 1])
            if pending_bytes >= target_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def whole_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


class RaggedArray:
    """Variable-length numeric rows stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.

    In a DataFrame each row is a single binary value, so Spark can move it without deserializing the elements.
    """

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values, self.bounds = values, bounds

    @classmethod
    def unpack(cls, array: pa.Array, dtype: str = "u1") -> RaggedArray:
        """Return a view of the bytes of an Arrow string or binary array as ``dtype`` values."""
        if not len(array):
            return cls(np.zeros(0, dtype), lengths_to_bounds([]))
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def pack(self) -> pa.Array:
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def astype(self, dtype: str) -> RaggedArray:
        return RaggedArray(self.values.astype(dtype, copy=False), self.bounds)

    def rows(self, start: int, end: int) -> RaggedArray:
        bounds = self.bounds[start : end + 1]
        return RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.unpack(self.pack().take(indices), self.values.dtype)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def counted(self, bits: int) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts. Values must be below ``2**bits``."""
        keys = np.sort(self.owners() << bits | self.values.astype(np.int64))
        runs = run_bounds(keys)
        keys = keys[runs[:-1]]
        bounds = np.searchsorted(keys, np.arange(len(self) + 1) << bits)
        return RaggedArray(
            (keys & (1 << bits) - 1).astype(self.values.dtype), bounds
        ), np.diff(runs)

    def joined(self, bounds: np.ndarray) -> RaggedArray:
        """Concatenate rows ``bounds[i]:bounds[i + 1]`` into output row ``i``."""
        return RaggedArray(self.values, self.bounds[bounds])


class CachedBroadcast(Generic[Value]):
    """A bounded-size broadcast object, deserialized once per Python worker so its caches are reused across tasks."""

    def __init__(self, spark: SparkSession, value: Value):
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> Value:
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]

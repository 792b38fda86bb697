"""Aggregation by 64-bit hash, using one row per hash bucket instead of one row per hash.

A corpus has about as many n-grams as words. Packing them into arrays makes the shuffle much smaller
and faster, but only while each row holds many keys. Fan-out is therefore capped at ``MAX_FAN_OUT``
rows per stage, and larger bucket counts use a multi-stage shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from hemline.llm.arrays import find_run_starts, text_slices

# Parallel arrays of uint64 keys and int64 values.
Entries = tuple[np.ndarray, np.ndarray]
# Reducer that takes values sorted by key and each key's start index, and returns one value per key.
Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Target number of entries per bucket, for choosing the bucket count.
BUCKET_ENTRIES = 1 << 19
MAX_FAN_OUT = 2048
PACKED_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())]
)
_SLICE_BYTES = 2 << 20


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition keys into equal-width buckets, so sorted keys are also sorted by bucket."""
    return ((keys >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def scatter_texts(
    docs: DataFrame,
    n_buckets: int,
    extract_entries: Callable[[pa.Array], Entries],
    combine: Combine,
) -> DataFrame:
    """Extract entries from all texts as ``PACKED_SCHEMA`` rows, with a map-side combine per slice.

    Even a hot key that occurs in every document produces only one entry per slice.
    """
    stride = 1
    while n_buckets > stride * MAX_FAN_OUT:
        stride *= MAX_FAN_OUT

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            entries = _combine_by_key([extract_entries(batch["text"])], combine)
            yield pa.record_batch(
                scatter(*entries, n_buckets, stride), schema=PACKED_SCHEMA
            )

    packed = docs.select("text").mapInArrow(
        pack_partition, from_arrow_schema(PACKED_SCHEMA)
    )
    return _shuffle_in_stages(packed, n_buckets, stride, combine)


def scatter(
    keys: np.ndarray, values: np.ndarray, n_buckets: int, stride: int = 1
) -> list:
    """Pack entries sorted by key into ``PACKED_SCHEMA`` columns, ``stride`` buckets per row."""
    buckets = assign_buckets(keys, n_buckets) // stride
    starts = find_run_starts(buckets)
    parts = [
        _pack(keys[a:b], values[a:b]) for a, b in zip(starts, [*starts[1:], len(keys)])
    ]
    return [buckets[starts], [part[0] for part in parts], [part[1] for part in parts]]


def gather(
    packed: DataFrame,
    combine: Combine,
    finalise: Callable[[int, np.ndarray, np.ndarray], list],
    schema: pa.Schema,
) -> DataFrame:
    """Aggregate each bucket incrementally, then build its output columns with ``finalise``."""

    def reduce_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        acc = []
        for chunk in _iter_entry_chunks(batches):
            acc = [_combine_by_key(acc + chunk, combine)]
        yield pa.record_batch(finalise(key[0].as_py(), *acc[0]), schema=schema)

    return packed.groupBy("bucket").applyInArrow(
        reduce_bucket, from_arrow_schema(schema)
    )


def _shuffle_in_stages(
    packed: DataFrame, n_buckets: int, stride: int, combine: Combine
) -> DataFrame:
    """Recursively split rows spanning ``stride`` buckets until each row holds a single bucket.

    Salting keeps each intermediate group at about the size of one bucket.
    """
    if stride == 1:
        return packed
    next_stride = stride // MAX_FAN_OUT

    def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_entry_chunks(batches):
            entries = _combine_by_key(chunk, combine)
            yield pa.record_batch(
                scatter(*entries, n_buckets, next_stride), schema=PACKED_SCHEMA
            )

    salted = packed.withColumn("relay", pmod(xxhash64("keys"), lit(stride)))
    rebucketed = salted.groupBy("bucket", "relay").applyInArrow(
        rebucket, from_arrow_schema(PACKED_SCHEMA)
    )
    return _shuffle_in_stages(rebucketed, n_buckets, next_stride, combine)


def _iter_entry_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Entries]]:
    """Unpack rows and yield their entries in chunks of bounded size."""
    chunk, n_entries = [], 0
    for batch in batches:
        for keys, values in zip(batch["keys"], batch["values"]):
            chunk.append(_unpack(keys.as_py(), values.as_py()))
            n_entries += len(chunk[-1][0])
            if n_entries > 2 * BUCKET_ENTRIES:
                yield chunk
                chunk, n_entries = [], 0
    if chunk:
        yield chunk


def _combine_by_key(parts: list[Entries], combine: Combine) -> Entries:
    keys, values = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    starts = find_run_starts(keys)
    return keys[starts], combine(values[order], starts)


def _pack(keys: np.ndarray, values: np.ndarray) -> tuple[bytes, bytes]:
    """Serialise entries, sorting by value and byte-transposing keys to aid shuffle compression."""
    order = np.argsort(values)
    return (
        keys[order].view(np.uint8).reshape(-1, 8).T.tobytes(),
        values[order].tobytes(),
    )


def _unpack(keys: bytes, values: bytes) -> Entries:
    key_bytes = np.frombuffer(keys, np.uint8).reshape(8, -1).T.flatten()
    return key_bytes.view(np.uint64), np.frombuffer(values, np.int64)

"""Pack documents into training sequences with roughly equal compute cost.

Attention is masked between the pieces of a sequence, so a piece of ``n`` tokens costs
``n + n * n / attention_break_even``: a linear term for the dense layers and a quadratic term for
attention. Pieces are assigned greedily, longest first, to the lowest-cost sequence they fit in.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby, islice
from operator import itemgetter
from os import PathLike
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hemline.llm.arrays import text_slices
from hemline.llm.frames import select_id_and_text, collapse_hot_key_duplicates
from hemline.llm.tokenizing import CachingEncoder, TokenizerFile

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
# Keep slices small: encoding allocates temporary arrays many times the size of the input.
_SLICE_BYTES = 1 << 20
_PIECES_PER_BATCH = 1000
# Process several pools per task to amortise the cost of warming the encoder's word cache.
_POOLS_PER_TASK = 12
_COPIES_PER_RUN = 1 << 16


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing."""

    capacity: int = 1024
    end_id: int = 0
    # Length at which attention costs as much as the dense layers: six times the hidden size.
    attention_break_even: float = 6 * 768
    # Fraction of capacity reserved as headroom. A small amount avoids many document splits.
    slack: float = 0.002
    # Approximate number of documents per pool. Costs are balanced within each pool.
    pool_docs: int = 2048

    def cost(self, length):
        """Estimate the compute cost of a piece. ``length`` may be a number or a Column."""
        return length + length * length / self.attention_break_even


class Placement(NamedTuple):
    """Assignment of an item's tokens ``start`` to ``start + length`` to a sequence ``offset``."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | PathLike,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and return one row per piece of a sequence.

    Output columns: ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, ``ids`` (little-endian uint32) and ``cost``.
    Sequence ids are unique but not consecutive, and don't depend on how the input is partitioned.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    only ``end_id``. A long text fills whole sequences, and its remainder is packed like a short
    text. Ties in length are broken by id. Empty input gives empty output. Other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast(TokenizerFile.read(tokenizer_path))
    n_pools = max(1, math.ceil(docs.count() / packing.pool_docs))
    n_waves = math.ceil(n_pools / _POOLS_PER_TASK / sc.defaultParallelism)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(tokenizer.value)
        for pool_id, pool_rows in groupby(
            _tokenize_batches(batches, encoder, packing.end_id), itemgetter(0)
        ):
            pieces = _pack_pool(pool_rows, count(pool_id << 32), packing)
            while rows := list(islice(pieces, _PIECES_PER_BATCH)):
                yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)

    return (
        _with_copy_numbers(select_id_and_text(docs), packing)
        .withColumn(
            "pool", pmod(xxhash64("doc_id", "text", "copy"), lit(n_pools)).cast("int")
        )
        .drop("copy")
        .repartitionById(min(n_pools, n_waves * sc.defaultParallelism), "pool")
        .sortWithinPartitions("pool", "doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))
        .withColumn("cost", packing.cost(col("length")))
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids``, ``piece_lengths`` (for attention masking) and cost.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, token_ids).otherwise(padded_ids).alias("ids"),
        col("pieces.length").alias("piece_lengths"),
        "n_tokens",
        "cost",
    )


def balance(lengths: Sequence[int], packing: PackingConfig) -> list[Placement]:
    """Assign items, longest first, to the lowest-cost sequence with enough free capacity.

    Uses the fewest sequences that hold all items with the configured slack. An item that fits in no
    sequence is split: it fills the largest gap, and its remainder is requeued.
    """
    n_sequences = math.ceil(sum(lengths) / (packing.capacity * (1 - packing.slack)))
    used_tokens = [0] * n_sequences
    costs = [0.0] * n_sequences
    pending = sorted((-length, item, 0) for item, length in enumerate(lengths))
    # Item lengths never increase, so a sequence stays in usage_heap until an item fits in it.
    cost_heap = []
    usage_heap = [(0, sequence) for sequence in range(n_sequences)]
    placements = []
    while pending:
        neg_length, item, start = heapq.heappop(pending)
        length = -neg_length
        while usage_heap and usage_heap[0][0] + length <= packing.capacity:
            _, sequence = heapq.heappop(usage_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        _, sequence = heapq.heappop(cost_heap or usage_heap)
        n_placed = min(length, packing.capacity - used_tokens[sequence])
        if n_placed < length:
            heapq.heappush(pending, (n_placed - length, item, start + n_placed))
        placements.append(
            Placement(item, start, n_placed, sequence, used_tokens[sequence])
        )
        used_tokens[sequence] += n_placed
        costs[sequence] += packing.cost(n_placed)
        heapq.heappush(usage_heap, (used_tokens[sequence], sequence))
    return placements


def _with_copy_numbers(docs: DataFrame, packing: PackingConfig) -> DataFrame:
    """Salt heavily duplicated rows with a ``copy`` number to spread them across all pools."""
    collapsed = collapse_hot_key_duplicates(docs, "doc_id", packing.pool_docs)
    run_start_expr = f"explode(sequence(0, n_copies - 1, {_COPIES_PER_RUN})) AS first"
    copy_expr = f"explode(sequence(first, least(first + {_COPIES_PER_RUN}, n_copies) - 1)) AS copy"
    salted = (
        collapsed.where("n_copies > 1")
        .selectExpr("*", run_start_expr)
        .repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "doc_id", "text", "first"
        )
        .selectExpr("doc_id", "text", copy_expr)
    )
    unsalted = collapsed.where("n_copies = 1").drop("n_copies")
    return unsalted.unionByName(salted, allowMissingColumns=True)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: CachingEncoder, end_id: int
) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Yield ``(pool, doc_id, token_ids)`` for each document, with ``end_id`` appended."""
    for batch in text_slices(batches, _SLICE_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        terminated_ids = np.insert(token_ids, offsets[1:], end_id)
        ids_per_doc = np.split(terminated_ids, offsets[1:-1] + np.arange(1, len(batch)))
        yield from zip(
            batch["pool"].to_pylist(), batch["doc_id"].to_pylist(), ids_per_doc
        )


def _pack_pool(
    pool_rows: Iterator[tuple], id_generator: Iterator[int], packing: PackingConfig
) -> Iterator:
    """Yield the pieces of one pool, in bounded chunks because hashing doesn't cap the pool size."""
    capacity = packing.capacity
    while True:
        remainders, n_docs = [], 0
        for n_docs, (_, doc_id, ids) in enumerate(
            islice(pool_rows, 2 * packing.pool_docs), 1
        ):
            remainder_start = len(ids) - len(ids) % capacity
            for start in range(0, remainder_start, capacity):
                yield doc_id, start, capacity, len(ids), next(id_generator), 0, ids[
                    start:
                ][:capacity].tobytes()
            if remainder_start < len(ids):
                remainders.append(
                    (doc_id, remainder_start, ids[remainder_start:].copy())
                )
        if not n_docs:
            return
        placements = balance(
            [len(remainder) for _, _, remainder in remainders], packing
        )
        sequence_ids = dict(
            zip(sorted({placement.sequence for placement in placements}), id_generator)
        )
        for item, start, length, sequence, offset in placements:
            doc_id, remainder_start, remainder = remainders[item]
            ids = remainder[start : start + length].tobytes()
            doc_tokens = remainder_start + len(remainder)
            yield doc_id, remainder_start + start, length, doc_tokens, sequence_ids[
                sequence
            ], offset, ids

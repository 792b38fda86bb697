"""Find and remove documents that contain exact or near-exact matches of benchmark items.

The corpus is searched map-side, so only matches are shuffled. Each pass normalises every text once
and searches it against a broadcast chunk of several million benchmark characters. Larger benchmarks
take multiple passes, each of which is materialized before the next chunk is fetched.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count_distinct, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from hemline.llm.arrays import text_slices
from hemline.llm.frames import (
    select_id_and_text,
    materialize_lookup,
    text_or_empty,
    exclude_ids,
)
from hemline.llm.qgrams import PassageIndex, fold, build_normalisation_table
from hemline.sources.workspace import materialize

log = logging.getLogger(__name__)

_COLUMNS = ("doc_id", "item_id", "passage", "edits", "start", "end")
_LEAKS_SCHEMA = pa.schema([(name, pa.int64()) for name in _COLUMNS])
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LeakConfig:
    """Leak detection settings. Lengths are measured after normalising case and punctuation."""

    # Maximum number of edits allowed per 100 characters of a passage.
    edit_percent: int = 10
    # Long items are split into equal passages at least this long. Leaks are reported per passage.
    passage_chars: int = 80
    # Shorter items, such as a bare answer, match by chance and are skipped. UTF-8 bytes keep the
    # threshold comparable for scripts with denser characters. See ``find_skipped_items``.
    min_item_bytes: int = 20
    # An excerpt of at least this length counts as a leak, regardless of its offset in the item.
    excerpt_chars: int = 64
    # The remaining settings affect only speed and memory. Short passages use shorter q-grams.
    max_q: int = 8
    block_chars: int = 1 << 20
    blocks_per_pass: int = 6

    def budget(self, length: int) -> int:
        return length * self.edit_percent // 100

    def is_evidence(self, codes: np.ndarray) -> bool:
        """Return whether a normalised item is long enough to search for."""
        return len(codes.tobytes().decode("utf-32-le").encode()) >= max(
            self.min_item_bytes, 1
        )

    def excerpt_budgets(self) -> dict[int, int]:
        """Return the edit budget for each excerpt length that needs checking.

        Any longer excerpt within budget contains one of these lengths that is also within budget.
        """
        return {
            n: self.budget(n) for n in range(self.excerpt_chars, 2 * self.excerpt_chars)
        }


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return the closest match for each benchmark passage found in each document.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. Returns
    ``doc_id``, ``item_id``, the ``passage`` index within its item, ``edits``, and ``start`` and
    ``end`` as code point offsets in the raw text. Ties are broken by the earliest match.
    If a document doesn't contain a whole passage, the closest excerpt starting in that passage
    is reported instead, so partial leaks are detected at any offset in the item.

    Null and empty texts never match, and texts are searched in full regardless of length. Null
    IDs are preserved. Duplicate documents produce duplicate matches; items are deduplicated.
    If either table is empty, so is the result. Other columns are ignored.
    """
    spark = docs.sparkSession
    norm_table = build_normalisation_table()
    schema = from_arrow_schema(_LEAKS_SCHEMA)
    blocks = _iter_passage_blocks(benchmark, norm_table, rules)
    results = []
    while pass_blocks := list(islice(blocks, rules.blocks_per_pass)):
        broadcast_data = spark.sparkContext.broadcast((norm_table, pass_blocks))
        search = partial(_search_batches, broadcast_data, rules)
        results.append(materialize(select_id_and_text(docs).mapInArrow(search, schema)))
        broadcast_data.unpersist()
    return (
        reduce(DataFrame.union, results)
        if results
        else spark.createDataFrame([], schema)
    )


def find_skipped_items(
    benchmark: DataFrame, rules: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return the ``benchmark`` rows too short to search for. ``find_leaks`` logs their count."""
    norm_table = build_normalisation_table()

    @arrow_udf("boolean")
    def is_searchable(texts: pa.Array) -> pa.Array:
        normalised = (fold([text], norm_table).codes[:-1] for text in texts.to_pylist())
        return pa.array(map(rules.is_evidence, normalised), pa.bool_())

    return benchmark.where(~is_searchable(text_or_empty()))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag, matched item count and closest leak for each ``docs`` row.

    Rows with the same ID, including null, get the same result. See ``find_leaks``.
    """
    best_match = F.min(struct("edits", "item_id", "start", "end"))
    leaks = materialize_lookup(
        find_leaks(docs, benchmark, rules)
        .groupBy(col("doc_id").alias("leaking_id"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            best_match.alias("closest"),
        )
    )
    return (
        docs.select("doc_id")
        .join(leaks, col("doc_id").eqNullSafe(col("leaking_id")), "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "closest.*",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rules: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` would flag, keeping all columns."""
    return exclude_ids(docs, find_leaks(docs, benchmark, rules))


def _iter_passage_blocks(
    benchmark: DataFrame, norm_table: np.ndarray, rules: LeakConfig
) -> Iterator[list]:
    """Yield blocks of (item ID, passage index, normalised passage, continuation) tuples.

    A block holds at most ``block_chars`` characters plus one passage. The continuation is the text
    after the passage that an excerpt starting in the passage can extend into.
    """
    items = benchmark.select(col("item_id").cast("long"), text_or_empty())
    block, n_chars, n_skipped = [], 0, 0
    for item_id, text in items.distinct().coalesce(16).toLocalIterator():
        codes = fold([text], norm_table).codes[:-1]
        if not rules.is_evidence(codes):
            n_skipped += 1
            continue
        passages = np.array_split(codes, max(1, len(codes) // rules.passage_chars))
        end = 0
        for passage_idx, passage in enumerate(passages):
            end += len(passage)
            block.append(
                (
                    item_id,
                    passage_idx,
                    passage,
                    codes[end : end + 2 * rules.excerpt_chars - 2],
                )
            )
            n_chars += len(passage)
            if n_chars >= rules.block_chars:
                yield block
                block, n_chars = [], 0
    if n_skipped:
        log.warning("%d benchmark items are too short to be searched for", n_skipped)
    if block:
        yield block


def _build_indexes(
    block: list, rules: LeakConfig
) -> Iterator[tuple[tuple, PassageIndex]]:
    """Yield (passage keys, index) for each q-gram length that the passages require."""
    by_q = defaultdict(list)
    excerpt_budgets = rules.excerpt_budgets()
    excerpt_q = min(
        length // (budget + 1) for length, budget in excerpt_budgets.items()
    )
    for item_id, passage_idx, passage, continuation in block:
        budget = rules.budget(len(passage))
        q = min(rules.max_q, excerpt_q, len(passage) // (budget + 1))
        by_q[q].append(((item_id, passage_idx), passage, budget, continuation))
    for q, entries in by_q.items():
        passage_keys, passages, budgets, continuations = zip(*entries)
        yield passage_keys, PassageIndex(
            passages, budgets, q, continuations, excerpt_budgets
        )


def _search_batches(
    shipped: Broadcast, rules: LeakConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    norm_table, blocks = shipped.value
    indexes = [index for block in blocks for index in _build_indexes(block, rules)]
    for batch in text_slices(batches, _SLICE_BYTES):
        doc_ids = batch["doc_id"].to_pylist()
        texts = fold(batch["text"].to_pylist(), norm_table)
        for passage_keys, index in indexes:
            best_matches = {}
            for doc_idx, key_idx, *match in sorted(index.search(texts)):
                best_matches.setdefault(
                    (doc_idx, key_idx),
                    (doc_ids[doc_idx], *passage_keys[key_idx], *match),
                )
            if best_matches:
                yield pa.record_batch(
                    list(zip(*best_matches.values())), schema=_LEAKS_SCHEMA
                )

"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

All training n-grams are counted without pruning, so the filter grows with the corpus and is built
in shards. Up to a size threshold, the shards are broadcast and texts are scored without a shuffle.
Above it, the lookup keys are shuffled to the shards instead. Both strategies give the same scores.

Exact word counts are stored alongside the filter. They provide an add-one unigram baseline for
comparison and are not used by the model itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hemline.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    text_slices,
    hash_words,
)
from hemline.llm.bloom import build_filter, expected_counts, read_levels
from hemline.llm.buckets import (
    BUCKET_ENTRIES,
    MAX_FAN_OUT,
    assign_buckets,
    gather,
    scatter_texts,
)
from hemline.llm.frames import select_id_and_text, text_or_empty
from hemline.sources.workspace import materialize

# Unigram keys are odd and higher-order n-gram keys are even. This is the end-of-text token's key.
_END_TOKEN_HASH = np.uint64(0x5851F42D4C957F2D)
_BYTES_PER_WORD = 7
_SLICE_BYTES = 1 << 19
_BLOCK_BYTES = 2 << 20
_SHARD_GROUP_BYTES = 128 << 20
_SHARDS_PER_ROUTING_GROUP = 16
_SHARDS_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("n_tokens", pa.int64())]
    + [(name, pa.binary()) for name in ("bits", "words", "counts")]
)
_SCORES_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_tokens", "n_known")]
    + [("base_score", pa.float64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class SmoothingConfig:
    """Settings for interpolated smoothing, from add-one unigrams up to n-grams of length ``order``.

    For a context seen ``c`` times, its relative frequencies get the weight
    ``max_weight * c / (c + half_weight_count)``, and the lower-order model gets the remainder.
    """

    order: int = 2
    max_weight: float = 0.5
    half_weight_count: float = 20.0
    # Each probe halves the filter's false positive rate and costs 1.44 bits per entry.
    n_probes: int = 7


@dataclass(frozen=True)
class ModelMetadata:
    """Smoothing settings and model totals needed for scoring."""

    smoothing: SmoothingConfig
    n_shards: int
    n_tokens: int
    n_words: int
    filter_bytes: int

    @property
    def n_bytes(self) -> int:
        return self.filter_bytes + 16 * self.n_words


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a materialized table of shards and its metadata."""

    shards: DataFrame
    summary: ModelMetadata

    def score(self, docs: DataFrame, max_broadcast_bytes: int = 160 << 20) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known``, ``base_score``, ``score``, ``perplexity``.

        Scores are log10 probabilities of the whole text, including the end token. A null or empty
        text consists of just that token. Rows are scored independently, regardless of id or
        duplicates. Empty input gives empty output, and other columns are ignored.
        """
        score_fn = (
            _score_by_broadcast
            if self.summary.n_bytes <= max_broadcast_bytes
            else _score_by_shuffle
        )
        scores = score_fn(select_id_and_text(docs), self.shards, self.summary)
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


def train_language_model(
    docs: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> LanguageModel:
    """Train a model by counting all n-grams in ``docs.text``.

    Text is split on ASCII whitespace, with A-Z lowercased. Every row adds one end token, even if
    its text is null. Duplicate rows are each counted. A model trained on no rows scores every
    text as 0.
    """
    texts = docs.select(text_or_empty())
    n_entries = smoothing.order * _total_bytes(texts) / _BYTES_PER_WORD
    n_shards = math.ceil(n_entries / 2 / BUCKET_ENTRIES)

    def emit_ngrams(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys = _hash_ngrams(batch, smoothing.order)[0]
        keys = keys[keys != 0]
        return keys, np.ones(len(keys), np.int64)

    def build_shard(shard: int, keys: np.ndarray, counts: np.ndarray) -> list:
        is_word = keys & 1 == 1
        words = keys[is_word]
        word_counts = counts[is_word]
        bits = build_filter(keys, counts, smoothing.n_probes)
        return [
            [shard],
            [word_counts.sum()],
            [bits],
            [words.tobytes()],
            [word_counts.tobytes()],
        ]

    partial_counts = scatter_texts(texts, n_shards, emit_ngrams, np.add.reduceat)
    shards = materialize(
        gather(partial_counts, np.add.reduceat, build_shard, _SHARDS_SCHEMA)
    )
    totals = shards.agg(
        F.sum("n_tokens"), F.sum(F.length("words")), F.sum(F.length("bits"))
    )
    n_tokens, word_bytes, filter_bytes = (total or 0 for total in totals.first())
    summary = ModelMetadata(
        smoothing, n_shards, n_tokens, word_bytes // 8, filter_bytes
    )
    return LanguageModel(shards, summary)


class _ShardStore(NamedTuple):
    """In-memory shards: concatenated filters, their byte ranges, and sorted word keys and counts."""

    bits: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def look_up(self, keys: np.ndarray, shards: np.ndarray, n_probes: int) -> tuple:
        """Return each key's filter level and its exact count (0 unless it is a known word)."""
        levels = read_levels(
            self.bits, self.starts[shards], self.ends[shards], keys, n_probes
        )
        word_indices = np.flatnonzero(keys & 1) if len(self.words) else np.empty(0, int)
        positions = np.searchsorted(self.words, keys[word_indices]).clip(
            max=len(self.words) - 1
        )
        counts = np.zeros(len(keys), np.int64)
        counts[word_indices] = np.where(
            self.words[positions] == keys[word_indices], self.counts[positions], 0
        )
        return levels, counts


class _NgramQueryBatch:
    """Holds the distinct n-gram keys of a batch of texts and scores the texts from their counts."""

    def __init__(self, docs: pa.RecordBatch, summary: ModelMetadata) -> None:
        self._doc_ids = docs["doc_id"]
        self._summary = summary
        ngram_keys, self._n_tokens = _hash_ngrams(docs["text"], summary.smoothing.order)
        self.keys, self._grid = np.unique(ngram_keys, return_inverse=True)
        self.shards = assign_buckets(self.keys, summary.n_shards)

    def scores(self, levels: np.ndarray, exact_counts: np.ndarray) -> pa.RecordBatch:
        smoothing = self._summary.smoothing
        denominator = self._summary.n_tokens + self._summary.n_words + 1
        estimates = np.where(self.keys != 0, expected_counts(levels), 0.0)
        counts = estimates[self._grid[0]]
        probs = np.minimum((counts + 1) / denominator, 1.0)
        for ngrams in self._grid[1:]:
            # A text's first token follows the previous text's end token, which acts as a start token.
            context_counts = np.where(self.keys[ngrams] != 0, np.roll(counts, 1), 0.0)
            # An n-gram can't be more frequent than its subsequences; this cap fixes most filter errors.
            counts = np.minimum(estimates[ngrams], np.minimum(context_counts, counts))
            weight_per_count = smoothing.max_weight / (
                context_counts + smoothing.half_weight_count
            )
            probs = (
                weight_per_count * counts
                + (1 - weight_per_count * context_counts) * probs
            )

        unigram_counts = exact_counts[self._grid[0]]
        per_token = (
            np.sign(unigram_counts),
            np.log10((unigram_counts + 1) / denominator),
            np.log10(probs),
        )
        sums = (
            np.add.reduceat(values, lengths_to_offsets(self._n_tokens)[:-1])
            for values in per_token
        )
        return pa.record_batch(
            [self._doc_ids, self._n_tokens, *sums], schema=_SCORES_SCHEMA
        )


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token, by order, and each text's token count.

    An n-gram may begin with its text's start token. One that would begin earlier gets the key 0.
    """
    words, n_words = hash_words(texts)
    tokens = np.insert(words | 1, np.cumsum(n_words), _END_TOKEN_HASH)
    positions = concat_ranges(0, n_words + 1)
    keys = [tokens]
    for length in range(2, order + 1):
        ngram_keys = mix64(np.roll(keys[-1], 1) * HASH_MULTIPLIER + tokens) >> 1 << 1
        keys.append(np.where(positions >= length - 2, ngram_keys, 0))
    return np.stack(keys), n_words + 1


def _total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1


def _score_by_broadcast(
    texts: DataFrame, shards: DataFrame, summary: ModelMetadata
) -> DataFrame:
    broadcast_store = texts.sparkSession.sparkContext.broadcast(
        tuple(_collect_shards(shards, summary))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            query = _NgramQueryBatch(batch, summary)
            store = _ShardStore(*broadcast_store.value)
            yield query.scores(
                *store.look_up(query.keys, query.shards, summary.smoothing.n_probes)
            )

    return texts.mapInArrow(score_batches, from_arrow_schema(_SCORES_SCHEMA))


def _collect_shards(shards: DataFrame, summary: ModelMetadata) -> _ShardStore:
    """Collect all shards into one store on the driver, one partition at a time."""
    # A shard that received no keys in training is represented by a single zero byte.
    sizes = np.repeat([[1], [0]], summary.n_shards, axis=1)
    for shard, *lengths in shards.select(
        "shard", F.length("bits"), F.length("words")
    ).collect():
        sizes[:, shard] = lengths
    filter_offsets = lengths_to_offsets(sizes[0])
    word_offsets = lengths_to_offsets(sizes[1] // 8)
    bits = np.zeros(filter_offsets[-1], np.uint8)
    words = np.empty(word_offsets[-1], np.uint64)
    counts = np.empty(word_offsets[-1], np.int64)
    for shard, *buffers in shards.select(
        "shard", "bits", "words", "counts"
    ).toLocalIterator():
        for target, offsets, buffer in zip(
            (bits, words, counts), (filter_offsets, word_offsets, word_offsets), buffers
        ):
            target[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
                buffer, target.dtype
            )
    counts = counts.astype(np.min_scalar_type(-1 - summary.n_tokens))
    return _ShardStore(bits, filter_offsets[:-1], filter_offsets[1:], words, counts)


def _score_by_shuffle(
    texts: DataFrame, shards: DataFrame, summary: ModelMetadata
) -> DataFrame:
    """Score blocks of texts by shuffling their distinct keys to the shards for lookup.

    With many shards, one request row per shard would hold only a key or two, so requests go to
    groups of consecutive shards. Each group is replicated across several routing keys (the
    ``desk`` column), and the blocks are distributed among the replicas.
    """
    max_shards_per_group = max(
        1, _SHARD_GROUP_BYTES * summary.n_shards // max(summary.n_bytes, 1)
    )
    shards_per_group = min(
        math.ceil(summary.n_shards / MAX_FAN_OUT), max_shards_per_group
    )
    n_replicas = math.ceil(shards_per_group / _SHARDS_PER_ROUTING_GROUP)
    n_blocks = math.ceil(_total_bytes(texts) / _BLOCK_BYTES)
    # Deduplicate first to avoid skew, since identical rows would all hash to the same block.
    blocks = materialize(texts.groupBy("doc_id", "text").count())
    blocks = blocks.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(n_blocks)))

    def build_query(docs: pa.Table) -> _NgramQueryBatch:
        return _NgramQueryBatch(docs.combine_chunks().to_batches()[0], summary)

    def build_requests(docs: pa.Table) -> pa.Table:
        query, block = build_query(docs), docs["block"][0]
        routing_keys = (
            query.shards // shards_per_group * n_replicas + block.as_py() % n_replicas
        )
        starts = find_run_starts(routing_keys)
        keys = pa.ListArray.from_arrays(
            [*starts, len(query.keys)], query.keys.view(np.int64)
        )
        return pa.table(
            {
                "desk": routing_keys[starts],
                "block": pa.repeat(block, len(keys)),
                "keys": keys,
            }
        )

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up requested keys. Rows must be sorted by routing key, with shards before requests."""
        routing_key = None
        for batch in batches:
            starts = find_run_starts(batch["desk"].to_numpy())
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                rows = batch.slice(start, end - start)
                if rows["desk"][0].as_py() != routing_key:
                    routing_key = rows["desk"][0].as_py()
                    shard_group = []
                    store = None
                n_shards = rows["block"].null_count
                shard_group += rows.slice(0, n_shards).to_pylist()
                if not len(rows := rows.slice(n_shards)):
                    continue
                store = store or _build_shard_store(shard_group)
                keys = rows["keys"].flatten().to_numpy().view(np.uint64)
                shard_indices = (
                    assign_buckets(keys, summary.n_shards) % shards_per_group
                )
                results = store.look_up(keys, shard_indices, summary.smoothing.n_probes)
                offsets = lengths_to_offsets(rows["keys"].value_lengths().to_numpy())
                levels, counts = (
                    pa.ListArray.from_arrays(offsets, x.astype(int)) for x in results
                )
                response = rows.select(["desk", "block"])
                yield response.append_column("levels", levels).append_column(
                    "counts", counts
                )

    def score_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("desk")
        results = (
            pc.list_flatten(responses[name]).to_numpy() for name in ("levels", "counts")
        )
        return pa.table(build_query(docs).scores(*results)).append_column(
            "count", docs["count"]
        )

    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "desk long, block long, keys array<long>"
    )
    shard_ids = texts.sparkSession.range(summary.n_shards).selectExpr(
        "int(id) AS shard"
    )
    first_routing_key = expr(f"shard div {shards_per_group} * {n_replicas}")
    shard_routing_keys = explode(
        sequence(first_routing_key, first_routing_key + n_replicas - 1)
    )
    replicated_shards = shard_ids.join(shards, "shard", "left").withColumn(
        "desk", shard_routing_keys
    )
    responses = (
        requests.unionByName(replicated_shards, allowMissingColumns=True)
        .repartition("desk")
        .sortWithinPartitions("desk", "block", "shard")
        .mapInArrow(
            process_requests,
            "desk long, block long, levels array<long>, counts array<long>",
        )
    )
    cogrouped = blocks.groupBy("block").cogroup(materialize(responses).groupBy("block"))
    scores = cogrouped.applyInArrow(
        score_block, from_arrow_schema(_SCORES_SCHEMA).add("count", "long")
    )
    copies = explode(sequence(lit(1), "count"))
    return scores.withColumn("count", copies).drop("count")


def _build_shard_store(shards: list[dict]) -> _ShardStore:
    """Build a store from consecutive shards, using an all-zero filter for any empty shard."""
    filters = [shard["bits"] or bytes(1) for shard in shards]
    offsets = lengths_to_offsets(list(map(len, filters)))
    words, counts = (
        np.frombuffer(b"".join(shard[name] or b"" for shard in shards), dtype)
        for name, dtype in (("words", np.uint64), ("counts", np.int64))
    )
    bits = np.frombuffer(b"".join(filters), np.uint8)
    return _ShardStore(bits, offsets[:-1], offsets[1:], words, counts)

"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many unique shingles to match any other set. This removes most sets.
3. Apply prefix filtering: two linked sets share one of their rarest shingles. Group those posting
   lists into cells, so that every link falls within a cell, and split large cells into tiles.
4. Search each tile's inverted lists with DivideSkip. Tasks return a spanning forest and link
   counts instead of the pairs, and union-find merges the forests.

No step loses a link. Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hemline.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
    text_slices,
    hash_words,
)
from hemline.llm.buckets import (
    BUCKET_ENTRIES,
    PACKED_SCHEMA,
    gather,
    scatter,
    scatter_texts,
)
from hemline.llm.divide_skip import InvertedLists
from hemline.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    materialize_lookup,
    exclude_ids,
)
from hemline.llm.union_find import connected_components, with_root
from hemline.operators.relational import lookup_join
from hemline.sources.workspace import materialize

_SLICE_BYTES = 1 << 20
# Sentinel owner id for a shingle that occurs in more than one set.
_SHARED_OWNER = 0
_UNIQUE_COUNTS_SCHEMA = pa.schema([("owner", pa.int64()), ("n_private", pa.int64())])
_FOREST_SCHEMA = pa.schema(
    [("node", pa.int64()), ("parent", pa.int64()), ("n_links", pa.int64())]
)


@dataclass(frozen=True)
class JaccardConfig:
    """Shingle width and the minimum Jaccard similarity for linking two documents."""

    shingle_words: int = 5
    min_percent: int = 80
    # Approximate size of the tile that one task indexes. These affect only speed and memory.
    tile_sets: int = 512
    tile_shingles: int = 500_000

    def least_overlap(self, size: str) -> Column:
        """Return the minimum number of shingles a set must share with another to be linked."""
        return expr(f"({self.min_percent} * {size} + 99) div 100")


def link_documents(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Words are split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id
    in the row's connected component, and ``n_links`` counts the other rows linked directly to it.

    A text shorter than the shingle width forms one shingle; long texts are not truncated. A null
    or blank text has no shingles and no links. The similarity threshold is inclusive. Duplicate
    rows are treated like any other exact copies. A component's id is null only if all of its ids
    are null. Empty input gives empty output, and other columns are ignored.
    """
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    doc_profiles = materialize(_profile_shingle_sets(texts, config.shingle_words))
    distinct_sets = materialize(
        doc_profiles.where("n_shingles > 0")
        .groupBy("digest", "owner", "n_shingles")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min("text_hash").alias("text_hash"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = materialize(_find_candidate_sets(texts, distinct_sets, config))
    forests = materialize(_search_tiles(candidates, _cells(candidates, config), config))
    roots = broadcast_if_small(connected_components(forests.select("node", "parent")))

    link_counts = forests.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = distinct_sets.join(link_counts, "node", "left").where(
        "copies > 1 OR n_links > 0"
    )
    linked = materialize(with_root(linked, "node", roots, "root"))
    component_ids = materialize_lookup(
        linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    components_by_digest = linked.join(component_ids, "root").select(
        "digest",
        "component_id",
        expr("coalesce(n_links, 0) + copies - 1").alias("n_links"),
    )
    return doc_profiles.join(
        materialize_lookup(components_by_digest), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each component and preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are always kept.
    """
    return exclude_ids(
        docs, link_documents(docs, config).where("doc_id != component_id")
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles."""
    word_hashes, word_counts = hash_words(texts)
    # Zero-pad texts that are shorter than one shingle.
    lengths = np.maximum(word_counts, width)
    starts = lengths_to_offsets(lengths)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * HASH_MULTIPLIER
            + padded[offset : offset + len(window_hashes)]
        )
    hashes = mix64(window_hashes)
    ends = np.where(word_counts > 0, starts[1:] - width + 1, starts[:-1])
    return [sorted_distinct(hashes[start:end]) for start, end in zip(starts, ends)]


def _compute_fingerprints(sets: list[np.ndarray]) -> tuple[list[bytes], np.ndarray]:
    """Return each set's digest and the derived 64-bit owner id used to tag its shingles."""
    digests = [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets]
    return digests, np.frombuffer(b"".join(digests), np.int64)[::2] | 1


def _profile_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            sets = build_shingle_sets(batch["text"], width)
            digests, owners = _compute_fingerprints(sets)
            profile_columns = {
                "digest": digests,
                "owner": owners,
                "n_shingles": list(map(len, sets)),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "text_hash")}
                | profile_columns
            )

    schema = "doc_id long, text_hash long, digest binary, owner long, n_shingles long"
    return texts.mapInArrow(profile_batches, schema)


def _find_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Return the sets, with their ``shingles``, that overlap the other sets enough to be linked."""
    total_shingles = distinct_sets.agg(F.sum("n_shingles")).first()[0] or 1
    unique_counts = _count_unique_shingles(
        texts, math.ceil(total_shingles / BUCKET_ENTRIES), config.shingle_words
    )
    n_shared = col("n_shingles") - coalesce("n_private", lit(0))
    candidates = materialize_lookup(
        distinct_sets.join(unique_counts, "owner", "left")
        .where(n_shared >= config.least_overlap("n_shingles"))
        .select("text_hash", "node", "digest", "n_shingles", "copies")
    )

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            sets = build_shingle_sets(batch["text"], config.shingle_words)
            shingles = pa.array(
                [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
            )
            # Check the digest, since a 64-bit hash collision can join an unrelated text.
            digest_matches = pc.equal(
                batch["digest"], pa.array(_compute_fingerprints(sets)[0])
            )
            projected = batch.select(["node", "n_shingles", "copies"])
            yield projected.append_column("shingles", shingles).filter(digest_matches)

    candidate_texts = lookup_join(
        texts.drop("doc_id"), candidates, "text_hash", how="inner"
    ).distinct()
    schema = "node long, n_shingles long, copies long, shingles array<long>"
    return candidate_texts.mapInArrow(with_shingles, schema)


def _count_unique_shingles(texts: DataFrame, n_buckets: int, width: int) -> DataFrame:
    """Return, per ``owner``, a lower bound on the number of its shingles found in no other set.

    Hashes are truncated to about 32 bits within their bucket. Collisions can only make a unique
    shingle appear shared.
    """
    dropped_bits = max(0, 32 - n_buckets.bit_length()) // 8 * 8

    def build_postings(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sets = build_shingle_sets(batch, width)
        owners = np.repeat(_compute_fingerprints(sets)[1], list(map(len, sets)))
        return np.concatenate(sets) >> dropped_bits << dropped_bits, owners

    def reduce_owners(owners: np.ndarray, starts: np.ndarray) -> np.ndarray:
        min_owners = np.minimum.reduceat(owners, starts)
        return np.where(
            min_owners == np.maximum.reduceat(owners, starts), min_owners, _SHARED_OWNER
        )

    def count_by_owner(bucket: int, shingles: np.ndarray, owners: np.ndarray) -> list:
        sole_owners = owners[owners != _SHARED_OWNER].view(np.uint64)
        return scatter(*np.unique(sole_owners, return_counts=True), n_buckets)

    def emit_totals(bucket: int, owners: np.ndarray, counts: np.ndarray) -> list:
        return [owners.view(np.int64), counts]

    postings = scatter_texts(texts, n_buckets, build_postings, reduce_owners)
    partial_counts = gather(postings, reduce_owners, count_by_owner, PACKED_SCHEMA)
    return gather(partial_counts, np.add.reduceat, emit_totals, _UNIQUE_COUNTS_SCHEMA)


def _cells(sets: DataFrame, config: JaccardConfig) -> DataFrame:
    """Assign each set to ``cells`` (blocking keys) so that any two linked sets share a cell.

    This is prefix filtering: with shingles sorted by ascending frequency, two linked sets share
    one in the prefix that omits the last ``least_overlap - 1``. All sets in such a shingle's
    posting list go to one cell, identified by the smallest node id in that list or an overlapping
    one. This groups near-duplicates into a single cell without merging long chains of weakly
    overlapping sets.
    """
    postings = sets.select("node", "n_shingles", explode("shingles").alias("shingle"))
    frequencies = materialize(postings.groupBy("shingle").count().where("count > 1"))
    prefix_length = (
        F.size("rarest") - config.least_overlap("n_shingles").cast("int") + 1
    )
    prefixes = materialize(
        postings.join(frequencies, "shingle")
        .groupBy("node", "n_shingles")
        .agg(sort_array(collect_list(struct("count", "shingle"))).alias("rarest"))
        .where(prefix_length > 0)
        .withColumn("shingle", explode(F.slice("rarest.shingle", 1, prefix_length)))
        .drop("rarest")
    )
    min_cell = F.min("cell").alias("cell")
    shingle_cells = prefixes.groupBy("shingle").agg(
        F.min("node").alias("cell"), count("*").alias("n")
    )
    shared_postings = materialize(
        prefixes.join(materialize_lookup(shingle_cells.where("n > 1")), "shingle")
    )
    node_cells = materialize_lookup(shared_postings.groupBy("node").agg(min_cell))
    shingle_cells = materialize_lookup(
        shared_postings.drop("cell")
        .join(node_cells, "node")
        .groupBy("shingle")
        .agg(min_cell)
    )
    members = prefixes.join(shingle_cells, "shingle").groupBy("node", "n_shingles")
    return materialize(members.agg(collect_set("cell").alias("cells")))


def _search_tiles(
    sets: DataFrame, cells: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Split each cell into tiles and run the similarity search on every ordered pair of them."""
    members = cells.withColumn("cell", explode("cells"))
    tiles_needed = greatest(
        count("*") / config.tile_sets, F.sum("n_shingles") / config.tile_shingles
    )
    tile_counts = materialize_lookup(
        members.groupBy("cell").agg(ceil(tiles_needed).alias("n_tiles"))
    )
    tile_pairs_sql = """array_distinct(flatten(transform(sequence(0, n_tiles - 1), other -> array(
        named_struct('asking', tile, 'asked', other), named_struct('asking', other, 'asked', tile)
    ))))"""
    replicated = (
        members.join(tile_counts, "cell")
        .join(sets.drop("n_shingles"), "node")
        .withColumn("tile", pmod(xxhash64("node"), "n_tiles"))
        .select("*", inline(expr(tile_pairs_sql)))
    )

    def search_tile_pair(tiles: pa.Table) -> pa.Table:
        return _build_spanning_forest(tiles, config.min_percent)

    tile_pairs = replicated.groupBy("cell", "asking", "asked")
    return tile_pairs.applyInArrow(search_tile_pair, from_arrow_schema(_FOREST_SCHEMA))


def _build_spanning_forest(tiles: pa.Table, min_percent: int) -> pa.Table:
    """Return each linked set's parent node and linked document count within this tile pair."""
    tiles = tiles.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    nodes, sizes, copies, tile_ids = (
        tiles[name].to_numpy() for name in ("node", "n_shingles", "copies", "tile")
    )
    cell, query_tile, index_tile = (
        tiles[name][0].as_py() for name in ("cell", "asking", "asked")
    )
    index = InvertedLists(
        pc.list_flatten(tiles["shingles"]).to_numpy(), sizes, tile_ids == index_tile
    )
    # A pair that shares several cells is counted only in the one with the lowest id.
    earlier_cells = [
        {other for other in cells if other < cell}
        for cells in tiles["cells"].to_pylist()
    ]

    parents = nodes.copy()
    n_links = np.zeros(len(nodes), np.int64)
    for query in np.flatnonzero(tile_ids[:-1] == query_tile):
        matches = index.similar_after(query, min_percent)
        if earlier_cells[query]:
            matches = [
                other
                for other in matches
                if earlier_cells[query].isdisjoint(earlier_cells[other])
            ]
        if len(matches):
            n_links[query] += copies[matches].sum()
            n_links[matches] += copies[query]
            roots_to_merge = np.append(parents[matches], parents[query])
            parents[np.isin(parents, roots_to_merge)] = roots_to_merge.min()
    return pa.table([nodes, parents, n_links], schema=_FOREST_SCHEMA).filter(
        n_links > 0
    )

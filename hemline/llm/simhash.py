"""Near-duplicate detection using SimHash fingerprints bucketed by the anchors of a covering code.

1. Compute each fingerprint bit as a majority vote over the document's shingle hashes.
2. Deduplicate the fingerprints, so each distinct value is searched once.
3. Index each fingerprint under its own anchor, and probe every anchor within the covering radius
   plus the distance threshold. Joining the index and the probes on anchor finds every matching pair.
4. Group the pairs into connected components with union-find.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    sequence,
    size,
    split,
    translate,
    when,
    xxhash64,
)

from hemline.llm.covering_code import with_anchors
from hemline.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    materialize_lookup,
    exclude_ids,
)
from hemline.llm.union_find import connected_components, with_root
from hemline.operators.relational import find_hot_keys, lookup_join
from hemline.sources.workspace import materialize, materialize_result

_BITS = 64
# Up to this many fingerprints, a two-block anchor indexes at most 64 of them on average.
_TWO_BLOCK_LIMIT = 1 << 30


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Documents match within a Hamming distance of ``max_distance`` (0 to 4)."""

    shingle_words: int = 5
    max_distance: int = 3
    # These two only affect performance. If unset, anchor_blocks is chosen from the corpus size.
    anchor_blocks: int | None = None
    crowded_residents: int = 1024


def cluster_by_fingerprint(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and the ``component_id`` of each document.

    ``component_id`` is the smallest ``doc_id`` in the connected component, so equal fingerprints
    need no tie-break. Text that is null or has no words gets fingerprint 0 and is matched normally.
    Long text is not truncated. Rows are deduplicated on id and text, so different texts with the
    same id remain separate. Null ids are ignored when choosing the component id. Empty input gives
    empty output. Other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, config.shingle_words))
    components = materialize_result(lambda: _assign_components(fingerprints, config))
    hot_keys = find_hot_keys(fingerprints, "fingerprint")
    return lookup_join(fingerprints, components, "fingerprint", hot=hot_keys)


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the rows of ``docs`` whose id is null or the smallest in its component."""
    return exclude_ids(
        docs, cluster_by_fingerprint(docs, config).filter("doc_id != component_id")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id`` and a ``fingerprint`` of the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, A-Z are lowercased, and shingles are hashed with XXH64.
    Repeated shingles count once per occurrence, and a text with too few words is a single shingle.
    """
    normalized = translate(
        "text", f"{ascii_uppercase}\t\n\v\f\r", f"{ascii_lowercase}     "
    )
    n_words = size("words")
    starts = sequence(lit(0), greatest(n_words - shingle_words, lit(0)))
    shingle = concat_ws(
        " ", *(get("words", col("start") + n) for n in range(shingle_words))
    )
    majority_bits = (
        f"if(2 * sum(shiftright(hash, {bit}) & 1) > count(hash), shiftleft(1L, {bit}), 0L)"
        for bit in range(_BITS)
    )
    return (
        select_id_and_text(docs)
        .select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            array_remove(split(normalized, " "), "").alias("words"),
        )
        .withColumn("start", explode(starts))
        .withColumn("hash", when(n_words > 0, xxhash64(shingle)).otherwise(0))
        .groupBy("doc_id", "text_hash")
        .agg(expr(" | ".join(majority_bits)).alias("fingerprint"))
        .drop("text_hash")
    )


def find_near_duplicate_pairs(
    df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Find matching pairs ``one`` < ``other`` among materialized, distinct ``fingerprint`` values.

    A skewed anchor, such as one with many near duplicates, is split into sub-buckets keyed by every
    value within half the distance threshold of an indexed or probing fingerprint. Matching
    fingerprints always share a sub-bucket and few others do, so the anchor's work is linear and
    distributed across all tasks. A pair is emitted once for each sub-bucket it shares.
    """
    distance = config.max_distance
    n_blocks = config.anchor_blocks or (2 if df.count() <= _TWO_BLOCK_LIMIT else 3)
    fingerprints = df.select("fingerprint")
    index = materialize(with_anchors(fingerprints.toDF("one"), "one", n_blocks, 0))
    probes = with_anchors(fingerprints.toDF("other"), "other", n_blocks, distance)
    anchor_counts = index.groupBy("anchor").agg(count("*").alias("crowd"))
    hot_anchors = materialize_lookup(
        anchor_counts.filter(col("crowd") > config.crowded_residents)
    )

    def with_sub_buckets(anchored: DataFrame, column: str, n_flips: int) -> DataFrame:
        is_hot = col("crowd").isNotNull()
        flips = explode_outer(when(is_hot, _bit_flip_masks(n_flips))).alias("flip")
        sub_bucket = coalesce(col(column).bitwiseXOR(col("flip")), lit(0)).alias(
            "place"
        )
        exploded = anchored.join(hot_anchors, "anchor", "left").select(
            "anchor", column, flips
        )
        return exploded.select("anchor", sub_bucket, column)

    bucketed_index = with_sub_buckets(index, "one", distance - distance // 2)
    return (
        with_sub_buckets(probes, "other", distance // 2)
        .join(bucketed_index.hint("merge"), ["anchor", "place"])
        .filter(f"one < other AND bit_count(one ^ other) <= {distance}")
        .select("one", "other")
    )


def _assign_components(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return the ``component_id`` of each distinct ``fingerprint``."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = broadcast_if_small(
        connected_components(find_near_duplicate_pairs(nodes, config))
    )
    node_roots = materialize(with_root(nodes, "fingerprint", roots, "root"))
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    assigned = lookup_join(
        node_roots, component_ids, "root", hot=find_hot_keys(node_roots, "root")
    )
    return assigned.select("fingerprint", "component_id")


def _bit_flip_masks(max_bits: int) -> Column:
    """Return an array column of all 64-bit masks with at most ``max_bits`` bits set."""
    masks = (
        sum(1 << bit for bit in bits)
        for n_bits in range(max_bits + 1)
        for bits in combinations(range(_BITS), n_bits)
    )
    signed_masks = (int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks)
    return expr("array({})".format(", ".join(f"{mask}L" for mask in signed_masks)))

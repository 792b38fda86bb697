"""Merkle manifests: a root digest for a dataset and an inclusion proof for each row.

1. Number the rows in each group using range partitioning, so no task processes a whole group.
2. Build each group's tree in tiles of a few hundred nodes, several levels per shuffle. The group
   roots (subroots) are the leaves of a top-level tree, whose root is the dataset root.
3. Build proofs by pointer jumping. Each node starts with its siblings and a parent pointer. Each
   self-join doubles the pointer distance and concatenates the siblings along the path, until every
   leaf points to the root.

Digests are lowercase hex SHA-256. A parent is the hash of its children's concatenated hex digests.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from hemline.functions.iteration import scan_left
from hemline.llm.frames import with_positions
from hemline.operators.relational import find_hot_keys, lookup_join, union_all
from hemline.sources.workspace import materialize, release, materialize_result

_NO_SIBLINGS = "cast(array() AS array<struct<before: binary, after: binary>>)"
# ID of the top-level tree over the subroots. It can't collide with a length-prefixed group name.
_TOP = "top"


@dataclass(frozen=True)
class MerkleConfig:
    """Merkle tree settings. Leaves hash ``fields`` and are ordered by ``key`` within ``group``."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    fan_out: int = 2
    # Minimum number of nodes in a full tile. Only affects performance.
    tile_nodes: int = 256

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("a node needs room for at least two children")

    @property
    def tile_height(self) -> int:
        return next(
            height for height in count(1) if self.fan_out**height >= self.tile_nodes
        )

    def leaves(self, df: DataFrame) -> DataFrame:
        """Return the ``key``, ``group`` and ``leaf`` digest of each row."""
        leaf = sha2(concat(*(_length_prefix(df[name]) for name in self.fields)), 256)
        return df.select(df[self.key], df[self.group], leaf).toDF(
            "key", "group", "leaf"
        )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root``, per-group ``subroots`` and per-row inclusion proofs."""

    layout: MerkleConfig
    root: str | None
    subroots: DataFrame
    _leaves: DataFrame
    _paths: DataFrame

    def entries(self) -> DataFrame:
        """Return each row's ``key``, ``group``, ``leaf``, ``position``, ``subroot`` and ``proof``.

        A proof has one step per level, with the sibling digests ``before`` and ``after`` the node.
        """
        return self._with_proofs(self._leaves)

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning ``entries`` with ``folded_root`` and ``verified``.

        ``folded_root`` is the root recomputed from the matching row in ``df``, and the entry is
        ``verified`` if it equals the manifest root. If several rows share the key, an unchanged row
        is preferred, then the one with the smallest digest. If none match, ``folded_root`` is null.
        """
        actual_leaves = materialize(
            self.layout.leaves(df).select("key", "leaf").distinct()
        )
        min_digests = actual_leaves.groupBy("key").agg(F.min("leaf").alias("least"))
        exact_lookup = actual_leaves.withColumn("unchanged", col("leaf"))
        hot_keys = find_hot_keys(self._leaves, "key")
        matched = lookup_join(
            self._leaves, exact_lookup, "key", "leaf", nulls_match=True, hot=hot_keys
        )
        matched = lookup_join(
            matched, min_digests, "key", nulls_match=True, hot=hot_keys
        )
        return (
            self._with_proofs(matched)
            .withColumn(
                "folded_root",
                compute_root_from_proof(coalesce("unchanged", "least"), col("proof")),
            )
            .withColumn("verified", col("folded_root").eqNullSafe(self.root))
            .drop("unchanged", "least")
        )

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return ``key``, ``group`` and ``leaf`` for distinct rows of ``df`` not in the manifest."""
        return self.layout.leaves(df).subtract(
            self._leaves.select("key", "group", "leaf")
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        def to_hex(step: Column) -> Column:
            return struct(
                *(lower(F.hex(step[x])).alias(x) for x in ("before", "after"))
            )

        node_id = _node_id(_length_prefix(col("group")), lit(0), col("position"))
        joined = leaves.withColumn("node", node_id).join(
            self._paths.hint("merge"), "node"
        )
        proof = transform("segment", to_hex).alias("proof")
        return joined.select(*leaves.columns, "subroot", proof)


def build_manifest(df: DataFrame, config: MerkleConfig = MerkleConfig()) -> Manifest:
    """Build a Merkle tree per group, a top-level tree over the groups, and a proof for every row.

    Nodes are hashed in chunks of ``fan_out`` until one remains; a level's last chunk may be shorter,
    even a single node. Keys and groups sort ascending with nulls first, and ties are broken by
    digest, so each copy of a duplicate row gets its own leaf. Null and empty fields hash differently,
    and long fields are not truncated. Empty input gives no entries and a null root. Columns not
    named in ``config`` are ignored.
    """
    leaves = _assign_positions(config.leaves(df), ["group"], ["key", "leaf"])
    leaf_nodes = leaves.select(
        _length_prefix(col("group")).alias("tree"), "group", "position", "leaf"
    )
    group_links, group_roots = _build_trees(
        leaf_nodes.withColumnRenamed("leaf", "digest"), config
    )
    group_roots = _assign_positions(group_roots, [], ["group"])
    top_links, root_df = _build_trees(
        group_roots.withColumns({"tree": lit(_TOP), "group": lit(_TOP)}), config
    )
    # Link each group's root to its leaf in the top-level tree, recording the subroot but no siblings.
    subroot_links = group_roots.select(
        _node_id(col("tree"), col("level"), lit(0)).alias("node"),
        _node_id(lit(_TOP), lit(0), col("position")).alias("ancestor"),
        expr(_NO_SIBLINGS).alias("segment"),
        col("digest").alias("subroot"),
        "level",
    )
    root, top_height = root_df.select("digest", "level").first() or (None, 0)
    depth = (group_roots.agg(F.max("level")).first()[0] or 0) + 1 + top_height
    paths = _jump_to_root(
        union_all([group_links, subroot_links, top_links.drop("level")]), depth
    )
    subroots = group_roots.select("group", col("digest").alias("subroot"))
    return Manifest(config, root, subroots, leaves, paths)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from ``leaf`` and its ``proof``, without needing the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def _assign_positions(
    df: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    return materialize_result(
        lambda: with_positions(materialize(df), group_cols, order_cols)
    )


def _build_trees(nodes: DataFrame, config: MerkleConfig) -> tuple[DataFrame, DataFrame]:
    """Build trees from numbered leaves and return the parent links and each tree's root.

    If a tree's first tile isn't full, it is the only tile and ends at its first single-node level.
    Every other tile is built to full height, and its root becomes an input to the next pass.
    """
    fan_out = config.fan_out
    tile_height = config.tile_height
    tile_width = fan_out**tile_height

    def hash_level(level: Column, _: Column) -> Column:
        return transform(
            sequence(lit(1), size(level), lit(fan_out)),
            lambda start: sha2(concat_ws("", F.slice(level, start, fan_out)), 256),
        )

    ordered_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    levels = scan_left(col("digests"), array_repeat(lit(0), tile_height), hash_level)
    is_only_tile = (col("tile") == 0) & (size("digests") < tile_width)
    root_level = size(F.filter("levels", lambda level: size(level) > 1))
    tile_root = col("levels")[col("height")][0].alias("digest")
    passes = []
    while not passes or not nodes.isEmpty():
        tiles = (
            nodes.groupBy(
                "tree", "group", expr(f"position div {tile_width}").alias("tile")
            )
            .agg(ordered_digests.alias("digests"))
            .select(
                "tree",
                "group",
                "tile",
                levels.alias("levels"),
                is_only_tile.alias("is_only"),
            )
            .withColumn(
                "height", when(col("is_only"), root_level).otherwise(tile_height)
            )
            .withColumn("base", lit(len(passes) * tile_height))
        )
        passes.append(materialize(tiles))
        pending_tiles = passes[-1].filter(~col("is_only"))
        nodes = pending_tiles.select(
            "tree", "group", col("tile").alias("position"), tile_root
        )
    tiles = union_all(passes)
    roots = tiles.filter("is_only").select(
        "tree", "group", expr("base + height AS level"), tile_root
    )
    return _build_parent_links(tiles, config), roots


def _build_parent_links(tiles: DataFrame, config: MerkleConfig) -> DataFrame:
    """Return the parent and a one-step proof ``segment`` for each node below its tile's root."""
    fan_out = config.fan_out
    tree = col("tree")
    level = col("base") + col("depth")
    level_widths = lit([fan_out**height for height in range(config.tile_height, 0, -1)])
    position = col("tile") * level_widths[col("depth")] + col("place")
    n_before = col("place") % fan_out

    def concat_siblings(start: Column, n_siblings: Column) -> Column:
        return unhex(concat_ws("", F.slice("digests", start + 1, n_siblings)))

    proof_step = struct(
        concat_siblings(col("place") - n_before, n_before).alias("before"),
        concat_siblings(col("place") + 1, fan_out - 1 - n_before).alias("after"),
    )
    return (
        tiles.select(
            "*", posexplode(F.slice("levels", 1, "height")).alias("depth", "digests")
        )
        .withColumn("place", explode(sequence(lit(0), size("digests") - 1)))
        .select(
            _node_id(tree, level, position).alias("node"),
            _node_id(tree, level + 1, floor(position / fan_out)).alias("ancestor"),
            array(proof_step).alias("segment"),
            level.alias("level"),
        )
    )


def _jump_to_root(links: DataFrame, depth: int) -> DataFrame:
    """Compute the ``subroot`` and full proof (``segment``) of each leaf ``node`` by pointer jumping.

    Once pointers span ``distance`` levels, a leaf's path visits only every ``distance``-th level of
    its group's tree, so the other levels are pruned. The top-level tree (null ``level``) is kept in
    full, since paths can enter it at any step. Hot ancestor keys are salted to avoid join skew.
    """
    nodes, distance = materialize(links), 1
    while distance < depth:
        offset = col("level") % (2 * distance)
        active_nodes = nodes.filter(offset.isNull() | (offset == 0))
        ancestors = nodes.filter(offset.isNull() | (offset == distance)).selectExpr(
            "node AS ancestor",
            "ancestor AS higher",
            "segment AS further",
            "subroot AS passed",
        )
        hot_keys = find_hot_keys(active_nodes, "ancestor")
        next_nodes = lookup_join(
            active_nodes, ancestors, "ancestor", hot=hot_keys
        ).select(
            "node",
            coalesce("higher", "ancestor").alias("ancestor"),
            coalesce(concat("segment", "further"), "segment").alias("segment"),
            coalesce("subroot", "passed").alias("subroot"),
            "level",
        )
        previous = nodes
        nodes = materialize(next_nodes)
        distance = 2 * distance
        release(previous)
    return nodes.filter("level = 0").select("node", "subroot", "segment")


def _node_id(tree: Column, level: Column, position: Column) -> Column:
    return concat_ws("/", level, position, tree)


def _length_prefix(value: Column) -> Column:
    """Prefix a value with its byte length so concatenated fields are unambiguous. Null becomes ``-``."""
    text = value.cast("string")
    return coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))

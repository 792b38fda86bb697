"""Union-find over DataFrames using aggregations and joins, materialized after each iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from hemline.llm.frames import broadcast_if_small
from hemline.sources.workspace import materialize

_JUMPS_PER_STEP = 4


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve a forest of ``node``, ``parent`` rows to ``node``, ``root``, ``depth`` rows.

    Root nodes have no row in the input or the output. Pointer jumping keeps the number of
    iterations logarithmic in the maximum depth.
    """
    paths = materialize(
        parents.select(
            "node", col("parent").alias("root"), lit(1).cast("long").alias("depth")
        )
    )
    while True:
        ancestors = broadcast_if_small(paths).toDF("root", "higher", "further")
        for _ in range(_JUMPS_PER_STEP):
            paths = paths.join(ancestors, "root", "left").select(
                "node",
                coalesce("higher", "root").alias("root"),
                (col("depth") + coalesce("further", lit(0))).alias("depth"),
                col("higher").isNotNull().alias("moved"),
            )
        updated_paths = materialize(paths)
        paths = updated_paths.drop("moved")
        if updated_paths.filter("moved").isEmpty():
            return paths


def connected_components(
    edges: DataFrame, initial_roots: DataFrame | None = None
) -> DataFrame:
    """Return materialized ``node``, ``root`` rows for all but the smallest node of each component.

    ``edges`` has two non-null node columns, and may contain duplicate edges or self-loops.
    ``initial_roots`` is a previous result to extend. Each iteration attaches every tree to its
    smallest neighbour, which at least halves the number of trees every two iterations.
    """
    edges = edges.toDF("node", "parent")
    roots = (
        edges.toDF("node", "root").limit(0) if initial_roots is None else initial_roots
    )
    if initial_roots is not None:
        edges = _contract_edges(edges, broadcast_if_small(initial_roots))
    while True:
        edge_cols = ("node", "parent")
        edges = edges.select(greatest(*edge_cols), least(*edge_cols)).toDF(*edge_cols)
        edges = materialize(edges.filter("node != parent"))
        if edges.isEmpty():
            return materialize(roots)
        new_roots = find_roots(
            edges.groupBy("node").agg(F.min("parent").alias("parent"))
        ).drop("depth")
        lookup = broadcast_if_small(new_roots)
        roots = with_root(roots, "root", lookup).unionByName(new_roots)
        edges = _contract_edges(edges, lookup)


def with_root(
    df: DataFrame, column: str, roots: DataFrame, output_col: str | None = None
) -> DataFrame:
    """Add the root of each node in ``column`` as ``output_col``, or overwrite ``column`` if unset."""
    joined = df.join(
        roots.select("node", "root").toDF(column, "found_root"), column, "left"
    )
    return joined.withColumn(output_col or column, coalesce("found_root", column)).drop(
        "found_root"
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    return with_root(with_root(edges, "node", roots), "parent", roots)

"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
)

from hemline.operators.relational import get_conf_bytes
from hemline.operators.running_totals import with_prior_totals
from hemline.sources.workspace import materialize

MAX_BROADCAST_BYTES = 48 << 20
# Estimated size of a row with a few numeric columns in a broadcast hash table.
_ROW_BYTES = 96
_HASHES_PER_PART = 1 << 15
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name.parquet`` from an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to a few megabytes.

    Spark's default batch holds 10,000 full texts. Both the executor and its Python worker buffer
    several batches off-heap, where they can't spill to disk.
    """
    previous_limit = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(
        _BATCH_SETTING, min(get_conf_bytes(spark, _BATCH_SETTING), _BATCH_BYTES)
    )
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_BATCH_SETTING)
        else:
            spark.conf.set(_BATCH_SETTING, previous_limit)


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit("")).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def broadcast_if_small(
    materialized_df: DataFrame, extra_bytes: Column | int = 0
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small. Otherwise joins shuffle it.

    ``extra_bytes`` is the size of a row's arrays or strings. A materialized DataFrame has no known
    partitioning, so adaptive execution can split skewed keys on the other side. It won't do so if
    the join result is then grouped by the same key; use ``lookup_join`` for those joins.
    """
    size_bytes = (
        materialized_df.agg(F.sum(lit(_ROW_BYTES) + extra_bytes)).first()[0] or 0
    )
    return (
        broadcast(materialized_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def materialize_lookup(rows: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Materialize the lookup side of a join, and broadcast it only if it is small."""
    return broadcast_if_small(materialize(rows), extra_bytes)


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose ``doc_id`` is in ``excluded_df``, using a null-safe anti join."""
    ids = materialize_lookup(excluded_df.select(col("doc_id").alias("unwanted_id")))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["unwanted_id"]), "left_anti")


def collapse_hot_key_duplicates(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deduplicate rows whose ``key`` occurs more than ``max_rows`` times, and add ``n_copies``.

    Only keys are counted, and duplicates are pre-aggregated map-side, so other rows aren't shuffled
    and a heavily duplicated row never overloads one task. Null is treated as a regular key.
    """
    counts = rows.groupBy(col(key).alias("frequent")).count()
    hot_keys = materialize(counts.filter(col("count") > max_rows).select("frequent"))
    default_count = lit(1).cast("long")
    if hot_keys.isEmpty():
        return rows.withColumn("n_copies", default_count)
    hot_keys = broadcast_if_small(hot_keys)
    join_cond = col(key).eqNullSafe(col("frequent"))
    hot_groups = rows.join(hot_keys, join_cond, "left_semi").groupBy(rows.columns)
    other_rows = rows.join(hot_keys, join_cond, "left_anti").withColumn(
        "n_copies", default_count
    )
    return other_rows.unionByName(hot_groups.agg(count("*").alias("n_copies")))


def find_duplicate_hashes(
    materialized_df: DataFrame, name: str, n_rows: int
) -> DataFrame:
    """Return each hash that occurs more than once in column ``name``, with its ``count``.

    Partial aggregation doesn't reduce mostly unique hashes, so they are shuffled as one array per
    bucket, with the bucket count derived from ``n_rows``. Sorting a bucket makes its duplicates
    adjacent. Buckets that are oversized due to frequent hashes use a regular grouped count instead,
    which combines them map-side. Nulls are ignored.
    """
    hashes = materialized_df.select(
        name, pmod(name, n_rows // _HASHES_PER_PART + 1).alias("part")
    )
    bucket_sizes = hashes.groupBy("part").agg(count(name).alias("size"))
    oversized_buckets = bucket_sizes.filter(
        col("size") > 2 * _HASHES_PER_PART
    ).collect()
    is_oversized = col("part").isin([row["part"] for row in oversized_buckets])
    duplicates = (
        hashes.filter(~is_oversized)
        .groupBy("part")
        .agg(sort_array(collect_list(name)).alias("in_order"))
        .select("in_order", posexplode("in_order").alias("place", name))
        .filter(col(name) == get("in_order", col("place") + 1))
        .groupBy(name)
        .agg((count("*") + 1).alias("count"))
    )
    return duplicates.union(
        hashes.filter(is_oversized).groupBy(name).count().filter("count > 1")
    )


def with_positions(
    materialized_df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, a zero-based row number within each group. Large groups span many tasks.

    Ties in ``order`` are broken by physical row order, so duplicates also spread across tasks.
    """
    indexed_df = materialized_df.withColumns(
        {"_one": lit(1), "_place": monotonically_increasing_id()}
    )
    sort_cols = [col(name) for name in (*order, "_place")]
    return with_prior_totals(
        indexed_df, group_cols, sort_cols, {"position": "_one"}
    ).drop("_one", "_place")

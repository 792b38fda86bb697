"""Repartitioning by row count, for aggregations and joins that hold nearly every row in memory.

Adaptive execution (AQE) coalesces partitions by compressed size, but a narrow row takes over ten
times that space in a hash table. These helpers scale the task count with the row count to keep
task size bounded. Estimates affect only partitioning, never results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from hemline.operators.relational import estimated_bytes, get_conf_bytes

# Approximate size of a narrow row in a hash table, and its minimum size on disk.
_HELD_ROW_BYTES, _STORED_ROW_BYTES = 256, 8
_MIN_ROWS_PER_TASK = 1000
# Rows sampled per task. A key is hot if its sample count reaches a quarter of this.
_SAMPLES_PER_TASK = 100


def distinct_rows(
    rows: DataFrame, keys: Sequence[str], salt_col: str | None = None
) -> DataFrame:
    """Deduplicate like ``rows.distinct()``, with bounded partition sizes.

    Rows with the same ``keys`` land in one partition, so partial aggregation on those columns
    reduces the data before any later shuffle. Hot keys are salted across all partitions instead,
    and heavily duplicated rows are deduplicated map-side.

    If ``salt_col`` is given, that column holds the salt, or null for unsalted keys. Windows
    partitioned by ``keys`` and that column need no further shuffle.
    """
    key_hash = xxhash64(*keys)
    row_hash = xxhash64(*rows.columns)
    n_tasks, (hot_key_hashes, hot_row_hashes) = _estimate_tasks_and_hot_keys(
        rows, key_hash, row_hash
    )
    null_salt = {salt_col: lit(None).cast("long")} if salt_col else {}
    if not n_tasks:
        return rows.distinct().withColumns(null_salt)
    if hot_row_hashes:
        rows = rows.filter(~row_hash.isin(hot_row_hashes)).union(
            rows.filter(row_hash.isin(hot_row_hashes)).distinct()
        )
    if not hot_key_hashes:
        return rows.repartition(n_tasks, *keys).distinct().withColumns(null_salt)
    rows = rows.withColumn("_salt", when(key_hash.isin(hot_key_hashes), row_hash))
    rows = rows.repartition(n_tasks, *keys, "_salt").distinct()
    return rows.withColumnRenamed("_salt", salt_col) if salt_col else rows.drop("_salt")


def aggregate_by(rows: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Aggregate by mostly unique ``keys``, with bounded partition sizes.

    Map-side aggregation of such keys would use memory without reducing the shuffle. It is applied
    only to hot keys, whose rows would otherwise all be sent to one task.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*agg_exprs)

    key_hash = xxhash64(*keys)
    n_tasks, (hot_key_hashes,) = _estimate_tasks_and_hot_keys(rows, key_hash)
    if not n_tasks:
        return aggregate(rows)
    if not hot_key_hashes:
        return aggregate(rows.repartition(n_tasks, *keys))
    non_skewed = rows.filter(~key_hash.isin(hot_key_hashes)).repartition(n_tasks, *keys)
    return aggregate(non_skewed).union(
        aggregate(rows.filter(key_hash.isin(hot_key_hashes)))
    )


def spread_by(rows: DataFrame, keys: Sequence[str], source: DataFrame) -> DataFrame:
    """Repartition ``rows`` by ``keys``, sized by the row count of ``source``. Assumes no hot keys.

    Repartitioning uses at least the session's shuffle partition count. In a join, a side just
    aggregated by the same keys then needs no further shuffle, and AQE coalesces neither side.
    """
    spark = rows.sparkSession
    n_tasks = (
        0 if _is_small(source) else math.ceil(source.count() / _rows_per_task(spark))
    )
    min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(max(n_tasks, min_partitions), *keys) if n_tasks > 1 else rows
    )


def _estimate_tasks_and_hot_keys(
    rows: DataFrame, *hashes: Column
) -> tuple[int, list[list[int]]]:
    """Estimate the task count (0 if ``rows`` fits in one task) and the hot values of each hash."""
    spark = rows.sparkSession
    if _is_small(rows):
        return 0, [[] for _ in hashes]
    sample = rows.sample(_SAMPLES_PER_TASK / _rows_per_task(spark), seed=0)
    counts = sample.select(posexplode(array(*hashes))).groupBy("pos", "col").count()
    hot_hash = when(col("count") * 4 >= _SAMPLES_PER_TASK, col("col"))
    collect_exprs = (
        collect_list(when(col("pos") == i, hot_hash)) for i in range(len(hashes))
    )
    n_values, *hot_hashes = counts.agg(
        zeroifnull(F.sum("count")), *collect_exprs
    ).first()
    n_tasks = math.ceil(n_values / len(hashes) / _SAMPLES_PER_TASK)
    return (
        max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else 0
    ), hot_hashes


def _rows_per_task(spark: SparkSession) -> int:
    advisory_bytes = get_conf_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return max(advisory_bytes // _HELD_ROW_BYTES, _MIN_ROWS_PER_TASK)


def _is_small(rows: DataFrame) -> bool:
    return (
        estimated_bytes(rows) <= _rows_per_task(rows.sparkSession) * _STORED_ROW_BYTES
    )

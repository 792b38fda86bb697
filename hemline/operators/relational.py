"""Join and union helpers for large, skewed tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    current_timestamp,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hemline.functions.choices import record

# Minimum fraction of rows for a key to count as hot, which implies at most 100 hot keys.
_HOT_KEY_SHARE = 0.01
_BYTES_PER_TASK = 32 << 20


def find_hot_keys(rows: DataFrame, key: str, n_tasks: int = 1) -> list:
    """Find all hot values of ``key`` in one pass without a shuffle. May include false positives.

    A value that alone would fill one of ``n_tasks`` tasks also counts as hot, up to 10,000 values.
    """
    return rows.freqItems([key], max(min(_HOT_KEY_SHARE, 1 / n_tasks), 1e-4)).first()[0]


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is very large if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a session config value such as ``64MB`` in bytes."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return parse_bytes(spark.conf.get(name))


def estimate_task_count(*dfs: DataFrame) -> int:
    """Estimate a task count for cases where adaptive execution (AQE) can't or shouldn't choose.

    The count is high enough to use all cores, subject to the session's minimum partition size,
    and is capped at the number of shuffle partitions.
    """
    spark = dfs[0].sparkSession
    total_bytes = sum(map(estimated_bytes, dfs))
    min_task_bytes = get_conf_bytes(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    )
    min_tasks = min(
        spark.sparkContext.defaultParallelism, total_bytes // min_task_bytes
    )
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(math.ceil(total_bytes / _BYTES_PER_TASK), min_tasks, 1), max_tasks)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    *keys: str,
    how: str = "left",
    nulls_match: bool = False,
    hot: Sequence = (),
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with one row per join key.

    Spark broadcasts the lookup if it is small enough. Otherwise AQE splits skewed partitions
    across tasks, but only if both sides read directly from a shuffle, which a lookup just
    aggregated by its key does not. Adding the key's hash to the join condition forces a shuffle
    on each side and lets the sort compare numbers instead of strings.

    AQE detects skew by compressed size, so it can miss heavily duplicated rows. Rows whose first
    join key is in ``hot`` are salted instead: salting by partition ID preserves their
    distribution, and the few matching lookup rows are replicated for every salt value.

    The join keys must have the same types on both sides.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_pairs = [(col(key), col(alias)) for key, alias in key_aliases.items()]
    lookup = lookup.withColumnsRenamed(key_aliases)
    if hot:
        n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_left_salts, n_right_salts = (
            when(x.isNull() | x.isin(*hot), n_salts).otherwise(1) for x in key_pairs[0]
        )
        rows = rows.withColumn("_salt", spark_partition_id() % n_left_salts)
        lookup = lookup.withColumn(
            "_lookup_salt", explode(sequence(lit(0), n_right_salts - 1))
        )
        key_pairs.append((col("_salt"), col("_lookup_salt")))
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    left_hash, right_hash = (xxhash64(*key_cols) for key_cols in zip(*key_pairs))
    return (
        rows.withColumn("_key_hash", left_hash)
        .join(lookup, [col("_key_hash") == right_hash, *conditions], how)
        .drop("_key_hash", "_salt", "_lookup_salt", *key_aliases.values())
    )


def colocated_join(
    rows: DataFrame,
    lookups: Sequence[DataFrame],
    key: str,
    n_buckets: int,
    hot: Sequence[str],
) -> DataFrame:
    """Left join ``rows`` to identically bucketed lookups with one row per string ``key``.

    ``rows`` is shuffled once to match the buckets and the lookups are not shuffled. This rules out
    salting the lookups, and AQE doesn't split buckets. Rows with a null or ``hot`` key are instead
    assigned to buckets by partition ID, where they match nothing. They get their values from a
    broadcast of each lookup filtered to the hot keys, which has at most ``len(hot)`` rows.
    """
    key_col, hot = col(key), [value for value in hot if value is not None]
    is_hot = key_col.isNull() | key_col.isin(hot)
    synthetic_key = _key_of_each_bucket(rows.sparkSession, n_buckets)[
        spark_partition_id() % n_buckets
    ]
    routing_key = when(is_hot, synthetic_key).otherwise(key_col)
    joined = rows.withColumns({"_route": routing_key, "_is_hot": is_hot})
    value_exprs = []
    for i, lookup in enumerate(lookups):
        bucketed_prefix, hot_prefix = (f"_{label}{i}_" for label in ("near", "sent"))
        bucketed_lookup = lookup.toDF(
            *(bucketed_prefix + name for name in lookup.columns)
        )
        hot_lookup = lookup.filter(key_col.isin(hot)).toDF(
            *(hot_prefix + name for name in lookup.columns)
        )
        joined = joined.join(
            bucketed_lookup,
            expr(f"_route = `{bucketed_prefix}{key}` AND NOT _is_hot"),
            "left",
        )
        joined = joined.join(
            broadcast(hot_lookup), key_col == col(hot_prefix + key), "left"
        )
        value_cols = lookup.drop(key).columns
        value_exprs += [
            f"coalesce(`{bucketed_prefix}{name}`, `{hot_prefix}{name}`) AS `{name}`"
            for name in value_cols
        ]
    return joined.selectExpr(*(f"`{name}`" for name in rows.columns), *value_exprs)


def _key_of_each_bucket(spark: SparkSession, n_buckets: int) -> Column:
    """Return an array with one string hashing to each bucket, from 50 candidates per bucket."""
    candidates = spark.range(50 * n_buckets, numPartitions=1)
    bucket = pmod(F.hash(col("id").cast("string")), lit(n_buckets))
    bucket_keys = candidates.groupBy(bucket).agg(F.min("id")).collect()
    return split(lit(" ".join(str(key) for _, key in sorted(bucket_keys))), " ")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate an update-mode stream, emitting each row in the first micro-batch that has it.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an
    aggregation combines them before the shuffle. The aggregation emits a row in every batch that
    contains it, so a row is new only if its minimum and maximum batch timestamps are equal.
    A replayed batch keeps its original timestamp.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan to avoid starting a Python worker."""
    records = array(*(record(**row) for row in rows))
    return spark.range(1, numPartitions=1).select(inline(records))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)

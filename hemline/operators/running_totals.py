"""Running totals over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from hemline.operators.relational import lookup_join
from hemline.sources.workspace import materialize


def with_prior_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    sum_cols: Mapping[str, str],
    min_cols: Mapping[str, str] | None = None,
    spread: bool = True,
) -> DataFrame:
    """Add running totals per group, excluding the current row.

    ``order_by`` must have no ties within a group. ``sum_cols`` and ``min_cols`` map output columns
    to source columns for running sums and running minimums. A minimum is null if there is no
    preceding value. If ``keys`` is empty, all rows form one group.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned so
    that a large group spans many partitions. Each partition is summed independently and offset by
    the total of the preceding ones. Range boundaries come from sampling, so the rows are
    materialized to keep them stable.

    Pass ``spread=False`` if every group is known to fit in one task. This skips sampling and
    materialization, and ties are broken arbitrarily.
    """
    min_cols = min_cols or {}
    if not spread:
        return rows.withColumns(
            _running_aggregates(_preceding_window(keys, order_by), sum_cols, min_cols)
        )
    partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    if not keys:
        partitioned = partitioned.withColumn("_group", lit(0))
        keys = ["_group"]
    materialized = materialize(partitioned)
    offset_window = _preceding_window(keys, [F.col("_range")])
    sources = {**sum_cols, **min_cols}
    offset_cols = {name: f"_carried_{name}" for name in sources}
    agg_funcs = {name: F.sum if name in sum_cols else F.min for name in sources}
    # Only a partition's first group can start in an earlier one, so each has at most one offset row.
    offsets = (
        materialized.groupBy("_range", *keys)
        .agg(
            *(
                agg_funcs[name](source).alias(offset_cols[name])
                for name, source in sources.items()
            )
        )
        .select(
            "_range",
            *keys,
            count("*").over(offset_window).alias("_ranges_before"),
            *(
                agg_funcs[name](col).over(offset_window).alias(col)
                for name, col in offset_cols.items()
            ),
        )
        .filter(F.col("_ranges_before") > 0)
        .drop("_ranges_before")
    )
    local_aggs = _running_aggregates(
        _preceding_window(["_range", *keys], order_by), sum_cols, min_cols
    )
    sums = {name: local_aggs[name] + zeroifnull(offset_cols[name]) for name in sum_cols}
    mins = {name: least(local_aggs[name], offset_cols[name]) for name in min_cols}
    return (
        lookup_join(materialized, broadcast(offsets), "_range", *keys, nulls_match=True)
        .withColumns(sums | mins)
        .drop("_range", "_group", *offset_cols.values())
    )


def _running_aggregates(
    window: WindowSpec, sum_cols: Mapping[str, str], min_cols: Mapping[str, str]
) -> dict[str, Column]:
    sums = {
        name: zeroifnull(F.sum(source).over(window))
        for name, source in sum_cols.items()
    }
    return sums | {
        name: F.min(source).over(window) for name, source in min_cols.items()
    }


def _preceding_window(keys: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

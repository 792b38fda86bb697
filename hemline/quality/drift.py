"""Measure drift in the seasonal feed's numeric columns between consecutive weekly exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    inline,
    lag,
    lead,
    lit,
    try_divide,
    when,
)

from hemline.functions.choices import record
from hemline.functions.numeric import sum_where
from hemline.operators.barriers import filter_without_pushdown
from hemline.operators.relational import union_all
from hemline.operators.running_totals import with_prior_totals
from hemline.rules import DEFAULT_RULES, Rules
from hemline.schemas import SCHEMAS, TEXT
from hemline.sources.exports import STATUS_ACCEPTED, parse_exports
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import materialize

NUMERIC_COLUMNS = tuple(
    field.name for field in SCHEMAS["products"] if field.dataType != TEXT
)

_KEY = ["snapshot_date", "column_name"]


def column_drift(snapshots_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null rate, exact median and ``drift`` per ``snapshot_date`` and column.

    Drift is the Kolmogorov-Smirnov distance from the previous snapshot: the maximum difference
    between the two cumulative distributions. Both come from a single running total over the
    distinct values.
    """
    numeric_cols = [col(name).cast("double").alias(name) for name in columns]
    values_df = snapshots_df.unpivot(
        "snapshot_date", numeric_cols, "column_name", "value"
    )
    counts_df = materialize(
        values_df.groupBy(*_KEY, "value").agg(count("*").alias("n"))
    )
    # At most one row per column and day, so it can be broadcast.
    sizes_df = materialize(_sizes(counts_df))

    # Count each value in its own snapshot and again as the baseline for the next snapshot.
    zero = lit(0).cast("long")
    current_struct = record(
        snapshot_date=col("snapshot_date"), now=col("n"), before=zero
    )
    baseline_struct = record(snapshot_date=col("next_date"), now=zero, before=col("n"))
    paired_counts_df = (
        counts_df.filter(col("value").isNotNull())
        .join(broadcast(sizes_df), _KEY)
        .select("column_name", "value", inline(array(current_struct, baseline_struct)))
        .filter(col("snapshot_date").isNotNull())
        .groupBy(*_KEY, "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    totals = {"below_now": "now", "below_before": "before"}
    current_cdf = try_divide(col("below_now") + col("now"), "n_values")
    previous_cdf = try_divide(col("below_before") + col("before"), "previous_n_values")

    def get_value_at_rank(rank_expr: str) -> Column:
        contains_rank = expr(f"{rank_expr} - below_now BETWEEN 0 AND now - 1")
        return F.max(when(contains_rank, col("value")))

    median = (
        get_value_at_rank("(n_values - 1) div 2") / 2
        + get_value_at_rank("n_values div 2") / 2
    )
    stats_df = (
        with_prior_totals(paired_counts_df, _KEY, [col("value")], totals)
        .join(broadcast(sizes_df), _KEY)
        .groupBy(*_KEY)
        .agg(
            median.alias("median_value"),
            F.max(F.abs(current_cdf - previous_cdf)).alias("drift"),
        )
    )
    return sizes_df.join(stats_df, _KEY, "left").select(
        *_KEY,
        "n_rows",
        "missing_share",
        "median_value",
        "previous_date",
        "previous_missing_share",
        "drift",
    )


def _sizes(counts_df: DataFrame) -> DataFrame:
    """Count rows and non-null values per snapshot and column, and add adjacent-snapshot fields."""
    date_window = Window.partitionBy("column_name").orderBy("snapshot_date")
    null_rate = (col("n_rows") - col("n_values")) / col("n_rows")
    non_null_count = sum_where(col("value").isNotNull(), col("n"))
    return (
        counts_df.groupBy(*_KEY)
        .agg(F.sum("n").alias("n_rows"), non_null_count.alias("n_values"))
        .withColumns(
            {
                "missing_share": null_rate,
                "next_date": lead("snapshot_date").over(date_window),
                "previous_date": lag("snapshot_date").over(date_window),
                "previous_n_values": lag("n_values").over(date_window),
                "previous_missing_share": lag(null_rate).over(date_window),
            }
        )
    )


def feed_drift_report(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each seasonal feed export with the previous one to detect bad exports early.

    Only accepted lines from historical exports are used. The current feed is the latest snapshot.
    """
    tables = Tables(spark, inputs)
    run_date = rules.calendar.run_date
    exports_df = parse_exports(tables["export_lines"]).filter(
        col("export_date") < run_date
    )
    accepted_df = filter_without_pushdown(exports_df, col("status") == STATUS_ACCEPTED)
    snapshot_dfs = [
        accepted_df.withColumnRenamed("export_date", "snapshot_date"),
        tables["products"].withColumn("snapshot_date", lit(run_date)),
    ]
    return column_drift(union_all(snapshot_dfs), NUMERIC_COLUMNS)

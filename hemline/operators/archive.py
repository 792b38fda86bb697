"""Transforms for the archive of channel prices published by previous runs.

Every broadcast table and per-SKU window partition here has at most one row per calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    date_add,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    unix_date,
)

from hemline.operators.barriers import filter_without_pushdown
from hemline.operators.channels import ARCHIVED_PRICES, CHANNELS, IM
from hemline.operators.spreading import aggregate_by, spread_by


def to_archive(catalog: DataFrame) -> DataFrame:
    """Convert catalogue prices to the archive schema, dropping articles excluded from IM."""
    prices = [
        col(channel.new_price).alias(channel.archived_price) for channel in CHANNELS
    ]
    return filter_without_pushdown(catalog, ~col(IM.new_price).eqNullSafe(0.0)).select(
        "sku", *prices
    )


def archived_prices(archive: DataFrame) -> DataFrame:
    """Deduplicate to one row per SKU and run, keeping the maximum price for each channel."""
    max_prices = [F.max(price).alias(price) for price in ARCHIVED_PRICES]
    return aggregate_by(
        archive.filter(col("sku").isNotNull()), ["sku", "calc_date"], *max_prices
    )


def weekly_price_changes(archive: DataFrame) -> DataFrame:
    """Pair each SKU's IM price (``new_price``) with its price a week earlier, if both are positive."""
    epoch_day = unix_date("calc_date")
    week_ago_window = Window.partitionBy("sku").orderBy(epoch_day).rangeBetween(-7, -7)
    price = col(IM.archived_price)
    return (
        archived_prices(archive.filter(price > 0))
        .transform(spread_by, ["sku"], archive)
        .withColumn("old_price", F.max(price).over(week_ago_window))
        .filter(col("old_price").isNotNull())
        .select("sku", "calc_date", "old_price", price.alias("new_price"))
    )


def previous_run(archive: DataFrame, run_date: date) -> DataFrame:
    """Return the archive rows from the latest run before ``run_date``."""
    prior_runs = archive.filter(col("calc_date") < run_date)
    return prior_runs.filter(
        col("calc_date") == prior_runs.agg(F.max("calc_date")).scalar()
    )


def run_sequence(archive: DataFrame) -> DataFrame:
    """Return one row per run with ``calc_date``, ``run_no``, ``next_run`` and ``last_run_no``."""
    runs = col("runs")
    return (
        archive.select("calc_date")
        .distinct()
        .agg(sort_array(collect_list("calc_date")).alias("runs"))
        .select(runs, posexplode(runs).alias("run_no", "calc_date"))
        .select(
            "calc_date",
            "run_no",
            get(runs, col("run_no") + 1).alias("next_run"),
            (size(runs) - 1).alias("last_run_no"),
        )
    )


def join_nearby_runs(
    df: DataFrame, archive: DataFrame, day_offsets: range
) -> DataFrame:
    """Join each row to every run where ``day`` minus the run date is within ``day_offsets``.

    Adds the run's ``calc_date`` and the offset, ``days_after``. This turns a date range join into
    an equi-join, after which rows can be aggregated by SKU and run.
    """
    calendar = (
        archive.select("calc_date")
        .distinct()
        .withColumn(
            "days_after", explode(sequence(lit(day_offsets[0]), lit(day_offsets[-1])))
        )
        .withColumn("day", date_add("calc_date", "days_after"))
    )
    return df.join(broadcast(calendar), "day")

"""Week-on-week margin bridge (price-volume-mix analysis) by brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, lower, when, zeroifnull

from hemline.functions.dates import pricing_week
from hemline.functions.numeric import sum_where
from hemline.operators.ledger import deduplicated_sales, move_value
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import materialize


def compute_weekly_margins(ledger: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute ``units`` and ``earned`` margin per SKU and week for sales with a price and a cost.

    Sales are aggregated before the join to the feeds, so even a skewed SKU has one row per week.
    """
    week = pricing_week(col("moved_at")).alias("week")
    articles = feeds.groupBy("sku").agg(
        F.max(lower("brand")).alias("brand"), F.max("eur_cost_price").alias("cost")
    )
    priced_moves = ledger.filter(col("unit_price").isNotNull())
    return (
        deduplicated_sales(priced_moves, "sku", "qty", "unit_price", week)
        .groupBy("sku", "week")
        .agg(F.sum("qty").alias("units"), F.sum(move_value()).alias("revenue"))
        .join(articles.filter(col("cost").isNotNull()), "sku")
        .selectExpr("brand", "sku", "week", "units", "revenue - units * cost AS earned")
    )


def compute_margin_bridge(weekly_margins: DataFrame) -> DataFrame:
    """Decompose each brand's week-on-week margin change into five additive effects.

    Price, volume and mix effects are measured on the SKUs that sold in both weeks.
    """
    is_current_week = col("week") == col("week_start")
    measures = (
        F.sum(when(in_period, col(name))).alias(f"{name}{suffix}")
        for name in ("units", "earned")
        for in_period, suffix in ((is_current_week, ""), (~is_current_week, "_before"))
    )
    week_pairs = (
        weekly_margins.withColumn(
            "week_start", explode(array("week", date_add("week", 7)))
        )
        .groupBy("brand", "sku", "week_start")
        .agg(*measures)
    )
    units = col("units")
    units_before = col("units_before")
    margin = col("earned")
    margin_before = col("earned_before")
    sold_both_weeks = units.isNotNull() & units_before.isNotNull()
    margin_at_prior_rate = units * margin_before / units_before
    volume_ratio = F.sum(when(sold_both_weeks, units)) / F.sum(
        when(sold_both_weeks, units_before)
    )
    base_margin = sum_where(sold_both_weeks, margin_before)
    bridge_measures = {
        "previous_margin": F.sum(margin_before),
        "margin": F.sum(margin),
        "price_effect": sum_where(sold_both_weeks, margin - margin_at_prior_rate),
        "volume_effect": (volume_ratio - 1) * base_margin,
        "mix_effect": sum_where(sold_both_weeks, margin_at_prior_rate)
        - volume_ratio * base_margin,
        "started_effect": sum_where(units_before.isNull(), margin),
        "stopped_effect": sum_where(units.isNull(), -margin_before),
    }
    agg_exprs = (
        zeroifnull(measure).alias(name) for name, measure in bridge_measures.items()
    )
    return week_pairs.groupBy("brand", "week_start").agg(*agg_exprs)


def weekly_margin_bridge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split each brand's weekly margin change into price, volume, mix and started/stopped SKUs.

    Covers the ledger's first week with a sale (exclusive) through its last (inclusive).
    """
    tables = Tables(spark, inputs)
    bridge = materialize(
        compute_margin_bridge(
            compute_weekly_margins(tables["stock_moves"], tables.feeds())
        )
    )
    week = col("week_start")
    min_week, max_week = (
        bridge.agg(agg_fn(week)).scalar() for agg_fn in (F.min, F.max)
    )
    return bridge.filter((min_week < week) & (week < max_week))

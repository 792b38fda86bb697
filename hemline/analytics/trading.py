"""Trading metrics by week, brand and channel, computed from the stock ledger.

Moves are aggregated per SKU before any join, so best sellers do not cause join skew.
"""

from __future__ import annotations

from datetime import timedelta
from math import ceil, inf

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from hemline.functions.choices import first_match
from hemline.functions.dates import pricing_week, utc_day, utc_midnight
from hemline.functions.numeric import divide_or_null, sum_where
from hemline.operators.channels import net_retail
from hemline.operators.ledger import (
    RETURN_HOURS,
    UNIT_COLUMNS,
    counted_moves,
    deduplicated_sales,
    move_value,
    returns_within_window,
    units_by_kind,
)
from hemline.operators.relational import lookup_join, union_all
from hemline.operators.stock import sku_brands
from hemline.rules import DEFAULT_RULES, Rules
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import materialize

# HLL sketches with 2 ** 15 registers count distinct SKUs with a standard error of about 0.6%.
_SKETCH_BITS = 15
_TRAILING_WEEKS = 4

# Minimum discount per band. Order matters: a sale is assigned to the first matching band.
DISCOUNT_BANDS = {
    "50% or more": 0.5,
    "30% to 50%": 0.3,
    "10% to 30%": 0.1,
    "under 10%": -inf,
}


def compute_sell_through_curves(ledger: DataFrame, brands: DataFrame) -> DataFrame:
    """Compute weekly and cumulative units per brand, from its first week to the ledger's last."""
    unit_columns = list(UNIT_COLUMNS.values())
    week = pricing_week(col("moved_at")).alias("active_week")
    active_weeks = materialize(
        counted_moves(ledger, "sku", "kind", "qty", week)
        .groupBy("sku", "active_week")
        .agg(*units_by_kind())
        .join(brands, "sku", "left")
        .groupBy("brand", "active_week")
        .agg(*(F.sum(name).alias(name) for name in unit_columns))
    )
    # Fill gaps by exploding each active week over the inactive weeks that follow it.
    brand_window = Window.partitionBy("brand").orderBy("active_week")
    last_week = active_weeks.agg(F.max("active_week")).scalar()
    window_columns = {
        "cum_received": F.sum("received").over(brand_window),
        "cum_net_sold": F.sum(col("sold") - col("returned")).over(brand_window),
        "quiet_until": date_sub(lead("active_week").over(brand_window), 7),
    }
    gap_days = datediff(coalesce("quiet_until", last_week), "active_week")
    days_later = col("days_later")
    return (
        active_weeks.withColumns(window_columns)
        .withColumn("quiet_days", gap_days)
        .withColumn("days_later", explode(sequence(lit(0), "quiet_days", lit(7))))
        .select(
            "brand",
            date_add("active_week", days_later).alias("week_start"),
            *(
                when(days_later == 0, col(name)).otherwise(0).alias(name)
                for name in unit_columns
            ),
            "cum_received",
            "cum_net_sold",
            try_divide("cum_net_sold", "cum_received").alias("sell_through"),
        )
    )


def weekly_sell_through(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute weekly sell-through per brand, including weeks with no activity."""
    tables = Tables(spark, inputs)
    return compute_sell_through_curves(
        tables["stock_moves"], sku_brands(tables.feeds())
    )


def summarise_late_bookings(ledger: DataFrame) -> DataFrame:
    """Count the units and SKUs booked after their pricing week ended, by week and move kind."""
    week = pricing_week(col("moved_at"))
    is_late = datediff(utc_day(col("booked_at")), week) >= 7
    columns = ("sku", "kind", "qty", week.alias("week_start"), is_late.alias("late"))
    group_keys = ("week_start", "kind", "sku")
    return (
        counted_moves(ledger, *columns, together=group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("qty").alias("all"), sum_where(col("late"), col("qty")).alias("late")
        )
        .groupBy("week_start", "kind")
        .agg(
            F.sum("all").alias("units"),
            F.sum("late").alias("late_units"),
            (F.sum("late") / F.sum("all")).alias("late_share"),
            count("*").alias("n_skus"),
            count_if(col("late") > 0).alias("n_skus_late"),
        )
    )


def late_move_restatement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the late-arriving moves that each end-of-week pricing run missed."""
    return summarise_late_bookings(Tables(spark, inputs)["stock_moves"])


def summarise_returns_by_discount(
    ledger: DataFrame, feeds: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate sales and in-window returns by channel and the sale's discount on net retail.

    Only sales whose return window closed before the run date are included. Otherwise, return
    rates for recent weeks would be understated.
    """
    cutoff = utc_midnight(rules.calendar.run_date - timedelta(hours=RETURN_HOURS))
    sales = deduplicated_sales(
        ledger.filter(col("moved_at") < cutoff), "sku", "channel", "qty", "unit_price"
    )
    returns = returns_within_window(ledger).filter(col("sold_at") < cutoff)
    is_sale = col("return_id").isNull()
    aggregations = {
        "sold": sum_where(is_sale, col("qty")),
        "returned": sum_where(~is_sale, col("qty")),
        "revenue": sum_where(is_sale, move_value()),
        "refunds": sum_where(~is_sale, move_value()),
    }
    totals_by_price = (
        union_all([sales, returns])
        .groupBy("sku", "channel", "unit_price")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    retail = (
        feeds.filter(col("pb_row1") > 0)
        .groupBy("sku")
        .agg(F.max("pb_row1").alias("pb_row1"))
    )
    discount = 1.0 - divide_or_null(col("unit_price"), net_retail(rules.channels))
    bands = [
        (discount >= min_discount, name)
        for name, min_discount in DISCOUNT_BANDS.items()
    ]
    return (
        lookup_join(totals_by_price, retail, "sku")
        .groupBy("channel", first_match(bands, default="unknown").alias("discount"))
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .withColumn("return_rate", col("returned") / col("sold"))
    )


def return_rates(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute return rates by channel and discount band."""
    tables = Tables(spark, inputs)
    return summarise_returns_by_discount(tables["stock_moves"], tables.feeds(), rules)


def estimate_distinct_skus_sold(ledger: DataFrame) -> DataFrame:
    """Estimate the number of distinct SKUs sold per week and channel.

    Each week's HLL sketch is built once. The trailing count merges sketches to avoid rescanning.
    """
    week = pricing_week(col("moved_at")).alias("sold_in")
    weeks_later = col("weeks_later")
    is_sale_week = weeks_later == 0
    return (
        deduplicated_sales(ledger, xxhash64("sku").alias("sku"), "channel", week)
        .groupBy("sold_in", "channel")
        .agg(count("*").alias("n"), hll_sketch_agg("sku", _SKETCH_BITS).alias("skus"))
        .withColumn("weeks_later", explode(lit(list(range(_TRAILING_WEEKS)))))
        .groupBy(date_add("sold_in", weeks_later * 7).alias("week_start"), "channel")
        .agg(
            sum_where(is_sale_week, col("n")).alias("n_sales"),
            sum_where(is_sale_week, hll_sketch_estimate("skus")).alias("skus_week"),
            hll_sketch_estimate(hll_union_agg("skus")).alias("skus_four_weeks"),
        )
        .filter(col("n_sales") > 0)
    )


def approx_selling_skus(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate distinct SKUs sold per channel, weekly and over a trailing four-week window."""
    return estimate_distinct_skus_sold(Tables(spark, inputs)["stock_moves"])


def find_best_sellers(
    ledger: DataFrame, brands: DataFrame, min_percent: float
) -> DataFrame:
    """Return the SKUs that account for at least ``min_percent`` of their brand's sales.

    The brand join already needs per-SKU counts, so ``est_sales`` is exact at no extra cost. At most
    ``100 / min_percent`` SKUs per brand can qualify, so each task shuffles only its top-k rows.
    """
    sku_sales = materialize(
        deduplicated_sales(ledger, "sku")
        .groupBy("sku")
        .agg(count("*").alias("est_sales"))
        .join(brands, "sku", "left")
    )
    brand_sales = sku_sales.groupBy("brand").agg(
        F.sum("est_sales").alias("brand_sales")
    )
    rank = row_number().over(
        Window.partitionBy("brand").orderBy(desc("est_sales"), "sku")
    )
    top_skus = sku_sales.withColumn("place", rank).filter(
        col("place") <= ceil(100 / min_percent)
    )
    return (
        lookup_join(top_skus, brand_sales, "brand", nulls_match=True)
        .filter(col("est_sales") * 100 >= col("brand_sales") * min_percent)
        .select("brand", "sku", "brand_sales", "est_sales")
    )


def approx_best_sellers(
    spark: SparkSession, inputs: Inputs, min_percent: float = 2
) -> DataFrame:
    """Find SKUs that have a large share of their brand's sales and so need no markdown."""
    tables = Tables(spark, inputs)
    return find_best_sellers(
        tables["stock_moves"], sku_brands(tables.feeds()), min_percent
    )

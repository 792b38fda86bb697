"""Pricing rules that apply only when enabled in ``Rules.optional``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from hemline.functions.choices import holds, is_not_in
from hemline.functions.numeric import at_most, nan_to_null, divide_or_null, round_whole
from hemline.operators.channels import CE, CHANNELS
from hemline.operators.relational import lookup_join
from hemline.operators.stock import gross_margin
from hemline.rules import RESTRICTED_CATEGORIES_GROUP, CarryoverExemption, PriceOverride
from hemline.seasons import AGED_COHORTS

# Default IM price cap for SKUs missing from the previous run's archive.
UNARCHIVED_PRICE = 100_000.0

# Weeks of cover above which an existing carry-over line counts as overstocked.
OVERSTOCK_WEEKS = 56


def ratchet_price(stock: DataFrame, previous_prices: DataFrame) -> DataFrame:
    """Cap the feed's IM price at the previous run's IM price.

    This avoids reverting a markdown that has not reached the feed yet. ``previous_prices`` must
    have one row per SKU. The original feed price is kept as ``feed_pb_im``.
    """
    price = col("pb_im")
    price_cap = coalesce("pb_im_arc", lit(UNARCHIVED_PRICE))
    ratchet_columns = {
        "feed_pb_im": price,
        "ratcheted": holds(price > price_cap),
        "pb_im": at_most(price, price_cap),
    }
    return (
        lookup_join(stock, previous_prices.select("sku", "pb_im_arc"), "sku")
        .withColumns(ratchet_columns)
        .withColumn("actual_gm_im", gross_margin(price))
    )


def is_repriceable(exemption: CarryoverExemption) -> Column:
    """Return whether a carry-over row is repriced under ``exemption``. Expects ``coverage``."""
    if CarryoverExemption(exemption) is CarryoverExemption.DROP_CONTINUING:
        return is_not_in("co_status", ["Existing CO", "New CO"])
    return is_not_in("co_status", ["Existing CO"]) | (col("coverage") > OVERSTOCK_WEEKS)


def reset_nearly_sold_out(margins: DataFrame, sell_through: float) -> DataFrame:
    """Reset the margin to 0 for aged stock below its band target once it reaches ``sell_through``.

    The last few units don't need a loss-making price to sell.
    """
    is_exempt = (col("new_tm") >= col("calculated_tm")) | (
        col("actual_st") < sell_through
    )
    should_reset = (
        col("cohort").isin(*AGED_COHORTS) & (col("pb_im") > 0) & ~holds(is_exempt)
    )
    return margins.withColumn(
        "new_tm", when(should_reset, 0.0).otherwise(col("new_tm"))
    )


def override_restricted_prices(prices: DataFrame, override: PriceOverride) -> DataFrame:
    """Override channel prices in restricted categories whose discount reaches the threshold.

    Prices whose discount off retail can't be computed are also overridden. ``n_replaced`` counts
    the overridden prices in each row.
    """
    retail = col("pb_row1")
    is_restricted = col("season_group").eqNullSafe(RESTRICTED_CATEGORIES_GROUP)
    columns = {"n_replaced": lit(0)}
    for channel in CHANNELS:
        price = col(channel.new_price)
        should_override = is_restricted & ~holds(
            1.0 - divide_or_null(price, retail) < override.threshold
        )
        fee = override.ce_fee if channel is CE else 0.0
        override_price = round_whole(nan_to_null(retail * override.factor + fee))
        columns[channel.new_price] = when(should_override, override_price).otherwise(
            price
        )
        columns["n_replaced"] += should_override.cast("int")
    return prices.withColumns(columns)

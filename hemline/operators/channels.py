"""Definitions and price calculations for the three marketplace channels."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hemline.functions.numeric import (
    at_most,
    nan_to_null,
    divide,
    divide_or_null,
    round_whole,
)
from hemline.rules import ChannelTerms


class Channel(NamedTuple):
    """A sales channel, its tier in the brand exclusions table, and its column names."""

    name: str
    tier: int
    price: str
    new_price: str
    archived_price: str
    excluded: str


IM = Channel("IM", 0, "pb_im", "new_pb_im", "pb_im_arc", "im_exc")
CE = Channel("CE", 3, "pb_ce", "new_pb_ce", "pb_ce_arc", "ce_exc")
XSLN1 = Channel("XSLN1", 2, "pb_xsln1", "new_pb_xsln1", "pb_xsln1_arc", "xs_exc")
CHANNELS = (IM, CE, XSLN1)

NEW_PRICES = tuple(channel.new_price for channel in CHANNELS)
ARCHIVED_PRICES = tuple(channel.archived_price for channel in CHANNELS)

# Shops treat prices that differ by less than half a cent as equal.
PRICE_TOLERANCE = 0.005


def price_at_margin(cost: Column, margin: Column) -> Column:
    """Return the price that yields ``margin`` at the given ``cost``, or null for a 100% margin."""
    return divide_or_null(cost, 1.0 - margin)


def net_retail(terms: ChannelTerms) -> Column:
    """Convert a feed row's full retail price from gross to net."""
    return col("pb_row1") / terms.gross_to_net


def promotion_price(terms: ChannelTerms) -> Column:
    """Return the net retail price after the row's promotion discount."""
    return nan_to_null(net_retail(terms) * (1.0 - col("max_disc_b2b")))


def im_price(base_price: Column, terms: ChannelTerms) -> Column:
    """Return the net retail price, capped at the rounded base price where that is known."""
    return at_most(net_retail(terms), round_whole(base_price))


def ce_price(base_price: Column, terms: ChannelTerms) -> Column:
    """Return the base price plus the CE channel fee, rounded to a whole number."""
    low_tier_price = base_price * terms.low_fee_factor + terms.low_fee
    with_fee = when(base_price < terms.fee_threshold, low_tier_price).otherwise(
        base_price + terms.high_fee
    )
    return round_whole(with_fee)


def with_channel_prices(margins: DataFrame, terms: ChannelTerms) -> DataFrame:
    """Add the three new channel prices to rows that have ``new_tm`` and promotion terms.

    Promoted SKUs are priced at a discount on net retail; all others are priced from their margin.
    """
    margin_price = price_at_margin(col("eur_cost_price"), col("new_tm"))
    base_col = col("_base")
    prices = {
        IM.new_price: im_price(base_col, terms),
        CE.new_price: ce_price(base_col, terms),
        XSLN1.new_price: round_whole(base_col),
    }
    base_price = when(col("in_promo") == "Y", promotion_price(terms)).otherwise(
        margin_price
    )
    return margins.withColumn("_base", base_price).withColumns(prices).drop("_base")


def with_price_change(prices: DataFrame) -> DataFrame:
    """Add ``im_change``, the relative change in the IM price."""
    return prices.withColumn(
        "im_change", divide(col(IM.new_price), col(IM.price)) - 1.0
    )

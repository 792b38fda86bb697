"""Exclude brands from sales channels based on the season rank of their stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat, lower, when

from hemline.functions.choices import first_match, flag
from hemline.operators.channels import CHANNELS
from hemline.operators.relational import lookup_join
from hemline.seasons import SeasonCalendar


def season_rank(calendar: SeasonCalendar) -> Column:
    """Rank by season or last purchase season, from '1' (new season) to '4' (old stock)."""
    codes = list(calendar.season_codes().values())
    season = col("season")
    last_season = col("last_season")
    cases = [
        ((season == code) | (last_season == code), str(rank))
        for rank, code in enumerate(codes, start=1)
    ]
    return first_match(cases, default=str(len(codes) + 1))


def exclusion_key(rank: Column, brand: Column) -> Column:
    """Build the join key between articles and exclusions; null if either input is null."""
    return concat(rank.cast("string"), brand)


def with_exclusion_key(stock: DataFrame, calendar: SeasonCalendar) -> DataFrame:
    """Add an article's season rank (``exc_tier_season``) and its exclusion join ``key``."""
    ranked = stock.withColumn("exc_tier_season", season_rank(calendar))
    return ranked.withColumn(
        "key", exclusion_key(col("exc_tier_season"), lower("brand"))
    )


def with_exclusion_flags(
    stock: DataFrame, brand_exclusions: DataFrame, calendar: SeasonCalendar
) -> DataFrame:
    """Add a flag per channel: 'y' if the article is excluded from it, otherwise 'n'.

    Brands in ``brand_exclusions`` must be lowercase to match.
    """
    join_key = exclusion_key(col("season_rank"), col("brand")).alias("key")
    exclusions_by_key = brand_exclusions.groupBy(join_key).agg(
        *(
            bool_or(col("tier") == channel.tier).alias(channel.excluded)
            for channel in CHANNELS
        )
    )
    flags = {
        channel.excluded: flag(col(channel.excluded), "y", "n") for channel in CHANNELS
    }
    return lookup_join(
        with_exclusion_key(stock, calendar), exclusions_by_key, "key"
    ).withColumns(flags)


def zero_excluded_prices(flagged: DataFrame) -> DataFrame:
    """Set the price on each excluded channel to 0, which delists the article from that channel."""
    prices = {}
    for channel in CHANNELS:
        is_excluded = col(channel.excluded) == "y"
        prices[channel.new_price] = when(is_excluded, 0.0).otherwise(
            col(channel.new_price)
        )
    return flagged.withColumns(prices)

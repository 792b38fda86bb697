"""Price stock from its margins and build the catalogue sent to the shops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hemline.functions.numeric import is_finite
from hemline.operators.barriers import filter_without_pushdown
from hemline.operators.channels import with_channel_prices, with_price_change
from hemline.operators.exclusions import with_exclusion_flags, zero_excluded_prices
from hemline.operators.optional import override_restricted_prices
from hemline.operators.promotions import exclude_promotions
from hemline.rules import CARRYOVER_GROUP, Rules
from hemline.seasons import AGED_COHORTS, SeasonCalendar


def has_usable_margin(rules: Rules) -> Column:
    """Return whether a row gets channel prices. Only aged stock requires a known margin."""
    margin = col("new_tm")
    is_usable = (
        is_finite(margin)
        if rules.optional.drop_infinite_margins
        else margin.isNotNull()
    )
    return is_usable | ~col("cohort").isin(*AGED_COHORTS)


def price_stock(margins: DataFrame, rules: Rules) -> DataFrame:
    """Compute channel prices for rows that already have margins and promotion terms."""
    prices = with_channel_prices(
        filter_without_pushdown(margins, has_usable_margin(rules)), rules.channels
    )
    if rules.optional.restricted_override is not None:
        prices = override_restricted_prices(prices, rules.optional.restricted_override)
    return with_price_change(prices)


def calculation_group(calendar: SeasonCalendar) -> Column:
    """Return an article's reporting group for buyers: its carry-over status, season or 'Old'."""
    season = col("season")
    return (
        when(col("season_group") == CARRYOVER_GROUP, col("co_status"))
        .when(season.isin(*calendar.season_codes().values()), season)
        .otherwise("Old")
    )


def listed_articles(prices: DataFrame) -> DataFrame:
    """Filter priced stock to catalogue articles: currently listed and not in a promotion."""
    return exclude_promotions(prices).filter(col("pb_im") > 0)


def to_catalog(
    prices: DataFrame, brand_exclusions: DataFrame, rules: Rules
) -> DataFrame:
    """Return listed articles with their calculation group and a zero price on excluded channels."""
    return (
        listed_articles(prices)
        .transform(with_exclusion_flags, brand_exclusions, rules.calendar)
        .transform(zero_excluded_prices)
        .withColumn("calculation_group", calculation_group(rules.calendar))
    )

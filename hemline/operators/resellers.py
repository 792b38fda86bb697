"""Reseller pricing: per-market target prices, bounded by a margin floor and a share of retail."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, struct, when

from hemline.functions.choices import holds
from hemline.functions.numeric import divide_or_null, round_cents, round_whole
from hemline.operators.barriers import with_many_columns
from hemline.operators.channels import price_at_margin
from hemline.operators.pricebooks import book_columns, market_record
from hemline.rules import Market, ResellerTerms

# An article is on sale if any of these columns contains SALE_MARK (matches "Added" and "added").
SALE_TAGS = ("private_high", "private_medium", "public_high")
SALE_MARK = "dded"


def is_offered(terms: ResellerTerms) -> Column:
    """Check reseller eligibility: in an offered cohort, not on sale and without a B2B discount.

    Rows must already be joined to their promotion terms.
    """
    is_eligible = col("cohort").isin(*terms.cohorts) & ~holds(col("max_disc_b2b") > 0)
    for tag in SALE_TAGS:
        is_eligible &= ~holds(col(tag).contains(SALE_MARK))
    return is_eligible


def select_candidates(
    margins: DataFrame, terms: ResellerTerms, *extra_cols: str
) -> DataFrame:
    """Select the articles eligible for resellers.

    Includes the absolute ``max_reduction``, the target contribution margin and ``extra_cols``.
    """
    return margins.filter(is_offered(terms)).select(
        "cohort",
        "sku",
        "season",
        "season_group",
        "eur_cost_price",
        "new_tm",
        F.abs("max_reduction").alias("max_reduction"),
        (col("new_tm") - terms.margin_gap).alias("target_cm"),
        *extra_cols,
    )


def market_inputs(
    margins: DataFrame,
    variable_costs: DataFrame,
    terms: ResellerTerms,
    markets: Sequence[Market],
) -> DataFrame:
    """Return candidates with their pricebook amounts and the maximum ``cost_rates`` per market.

    ``margins`` must already include the amounts, which are joined along with the promotion terms.
    """
    key, total = col("price_column"), col("total")
    rates = [
        F.max(when(key == market.cost_key, total)).alias(market.name)
        for market in markets
    ]
    cost_rates = variable_costs.agg(struct(*rates)).scalar()
    candidates = select_candidates(margins, terms, *book_columns(markets))
    return candidates.withColumn("cost_rates", cost_rates)


def explode_markets(inputs: DataFrame, markets: Sequence[Market]) -> DataFrame:
    """Explode each row of ``market_inputs`` into one row per market."""
    rates = col("cost_rates")
    records = [market_record(market, total=rates[market.name]) for market in markets]
    return inputs.select(
        "sku", "eur_cost_price", "target_cm", "max_reduction", inline(array(*records))
    )


@dataclass(frozen=True, eq=False)
class Quote:
    """Pricing expressions for a candidate in one market. Amounts are in the market's currency."""

    cost: Column
    price: Column
    retail: Column
    cost_rate: Column
    retail_share: float

    @classmethod
    def of_market_row(cls, terms: ResellerTerms) -> Quote:
        """Build a quote from the columns of ``explode_markets``."""
        return cls(
            cost=col("eur_cost_price") * col("fx"),
            price=col("ab_price"),
            retail=col("retail_price"),
            cost_rate=col("total"),
            retail_share=terms.retail_share,
        )

    @classmethod
    def of_wide_row(cls, market: Market, terms: ResellerTerms) -> Quote:
        """Build a quote for ``market`` from the columns of ``market_inputs``."""
        return cls(
            cost=col("eur_cost_price") * market.fx,
            price=col(market.reseller_column),
            retail=col(market.retail_column),
            cost_rate=col("cost_rates")[market.name],
            retail_share=terms.retail_share,
        )

    def margin_floor(self) -> Column:
        """Return the minimum margin for this run: the current margin minus ``max_reduction``."""
        return (1.0 - divide_or_null(self.cost, self.price)) - col("max_reduction")

    def wanted(self) -> Column:
        """Return the price at the target contribution margin, adjusted for variable costs."""
        return price_at_margin(self.cost, col("target_cm") - self.cost_rate)

    def lowest(self, margin_floor: Column) -> Column:
        """Return the price floor implied by ``margin_floor``."""
        return price_at_margin(self.cost, margin_floor)

    def ceiling(self) -> Column:
        """Return the maximum price that still leaves the reseller a margin."""
        return self.retail * self.retail_share

    def bounded(self, target_price: Column, min_price: Column) -> Column:
        """Clamp the target price between the floor and the ceiling, without rounding.

        Articles with a current price require both bounds, and the ceiling takes precedence.
        Articles not yet priced in the market use the target price as is.
        """
        has_inputs = (
            target_price.isNotNull() & min_price.isNotNull() & self.retail.isNotNull()
        )
        clamped = when(
            has_inputs, least(self.ceiling(), greatest(target_price, min_price))
        )
        return when(self.price > 0, clamped).otherwise(target_price)


def with_market_price(market_rows: DataFrame, terms: ResellerTerms) -> DataFrame:
    """Add ``ab_new``, ``ab_diff``, ``ab_disc`` and intermediates to ``explode_markets`` rows."""
    for step in _quote_steps("ab", Quote.of_market_row(terms)):
        market_rows = market_rows.withColumns(step)
    return market_rows


def with_wide_prices(inputs: DataFrame, terms: ResellerTerms) -> DataFrame:
    """Add the ``with_market_price`` columns for each market, prefixed with the market name."""
    steps_by_market = [
        _quote_steps(market.reseller_column, Quote.of_wide_row(market, terms))
        for market in terms.markets
    ]
    prices = inputs
    for step_columns in zip(*steps_by_market):
        prices = with_many_columns(prices, ChainMap(*step_columns))
    return prices.withColumn("lnbx_new", col(f"{terms.lnbx_market}_ab_new"))


def _quote_steps(prefix: str, quote: Quote) -> list[dict[str, Column]]:
    margin_floor, target_price, min_price, clamped_price, new_price, diff, discount = (
        f"{prefix}_{suffix}"
        for suffix in ("tgm_cap", "wanted", "lowest", "bounded", "new", "diff", "disc")
    )
    return [
        {margin_floor: quote.margin_floor(), target_price: quote.wanted()},
        {min_price: quote.lowest(col(margin_floor))},
        {clamped_price: quote.bounded(col(target_price), col(min_price))},
        {new_price: round_whole(col(clamped_price))},
        {
            diff: 1.0 - divide_or_null(col(new_price), quote.price),
            discount: 1.0 - divide_or_null(col(new_price), quote.retail),
        },
        {diff: round_cents(diff), discount: round_cents(discount)},
    ]

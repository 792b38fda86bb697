"""Impact of a run's new prices on stock value, markdown budgets and reseller markets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    inline,
    least,
    lit,
    percentile_approx,
    when,
)

from hemline.functions.choices import map_column_values, record
from hemline.functions.numeric import nan_to_null, divide_or_null, is_finite, sum_where
from hemline.operators.barriers import filter_without_pushdown
from hemline.operators.relational import lookup_join
from hemline.operators.running_totals import with_prior_totals
from hemline.plans import repricing
from hemline.rules import DEFAULT_RULES, Market, Rules
from hemline.sources.tables import Inputs, Tables

# Rollup level names, keyed by grouping id.
_GROUPING_LEVELS = {0: "brand_group", 1: "brand", 2: "group", 3: "total"}

# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _filter_offered_on_im(catalog: DataFrame) -> DataFrame:
    return catalog.filter(col("im_exc") == "n")


def compute_impact_rollup(catalog: DataFrame) -> DataFrame:
    """Sum stock value at old and new IM prices by brand and calculation group, with subtotals."""
    units = col("available_qty")
    old_price = col("pb_im")
    new_price = col("new_pb_im")
    measures = {
        "n_rows": count("*"),
        "n_cut": count_if(new_price < old_price),
        "n_raised": count_if(new_price > old_price),
        "units": F.sum(units),
        "value_before": F.sum(units * old_price),
        "value_after": F.sum(units * new_price),
        "markdown_spend": sum_where(
            new_price < old_price, units * (old_price - new_price)
        ),
    }
    # Pre-aggregate to the finest grain, because cube replicates its input for each grouping set.
    return (
        filter_without_pushdown(
            _filter_offered_on_im(catalog).filter(units > 0), new_price.isNotNull()
        )
        .groupBy("brand", "calculation_group")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .cube("brand", "calculation_group")
        .agg(
            grouping_id().alias("level"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select(
            map_column_values("level", _GROUPING_LEVELS).alias("level"),
            "brand",
            "calculation_group",
            *measures,
        )
    )


def markdown_impact_rollup(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the run's impact on stock value at IM prices, by brand and calculation group."""
    return compute_impact_rollup(repricing.catalog(Tables(spark, inputs), rules))


def compute_markdown_caps(catalog: DataFrame, budget_share: float) -> DataFrame:
    """Compute each brand's price cut cap that retains ``budget_share`` of its markdown spend.

    Each k gives a candidate cap: the common depth for the brand's k deepest cuts that achieves the
    required saving. Too small a k reduces those cuts too far, and too large a k counts savings that
    aren't realised. Every wrong candidate is too low, so the cap is the maximum and needs no search.
    """
    units = col("available_qty")
    old_price = col("pb_im")
    new_price = col("new_pb_im")
    spend_by_depth = (
        filter_without_pushdown(
            _filter_offered_on_im(catalog).filter(units > 0),
            (new_price > 0) & (new_price < old_price),
        )
        .groupBy("brand", (1.0 - new_price / old_price).alias("cut"))
        .agg(count("*").alias("n"), F.sum(units * old_price).alias("weight"))
        .withColumn("spend", col("weight") * col("cut"))
    )
    prior_totals = {"deeper_weight": "weight", "deeper_spend": "spend"}
    ranked = with_prior_totals(spend_by_depth, ["brand"], [desc("cut")], prior_totals)
    brand_totals = (
        ranked.groupBy("brand")
        .agg(F.sum("n").alias("n_rows"), F.sum("spend").alias("markdown_spend"))
        .withColumn("budget", budget_share * col("markdown_spend"))
    )
    required_saving = col("markdown_spend") - col("budget")
    candidate_cap = divide_or_null(
        col("deeper_spend") + col("spend") - required_saving,
        col("deeper_weight") + col("weight"),
    )
    return (
        lookup_join(ranked, brand_totals, "brand", nulls_match=True)
        .groupBy(*brand_totals.columns)
        .agg(F.max(candidate_cap).alias("cut_cap"))
    )


def markdown_budget_caps(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    budget_share: float = 0.5,
) -> DataFrame:
    """Report the price cut cap that reduces each brand's markdown spend to its budget."""
    return compute_markdown_caps(
        repricing.catalog(Tables(spark, inputs), rules), budget_share
    )


def compute_price_change_quantiles(
    catalog: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of ``im_change`` per calculation group using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("im_change", fractions, _QUANTILE_ACCURACY)
    return (
        filter_without_pushdown(
            _filter_offered_on_im(catalog), is_finite(col("im_change"))
        )
        .groupBy("calculation_group")
        .agg(count("*").alias("n_rows"), quantiles.alias("im_change"))
        .withColumn("pct", lit(list(percentiles)))
        .select("calculation_group", "n_rows", inline(arrays_zip("pct", "im_change")))
        .select("calculation_group", "pct", "n_rows", "im_change")
    )


def approx_price_change_quantiles(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Report the distribution of IM price changes per calculation group, as a run health check."""
    return compute_price_change_quantiles(
        repricing.catalog(Tables(spark, inputs), rules), percentiles
    )


def compute_market_price_spread(
    reseller_prices: DataFrame, markets: Sequence[Market]
) -> DataFrame:
    """Find the lowest- and highest-priced market, in euros, for SKUs priced in multiple markets."""
    euro_prices, offers, negated_offers = [], [], []
    for market in markets:
        max_price = F.max(f"{market.reseller_column}_new")
        euro_price = col(market.reseller_column)
        euro_prices.append(
            when(max_price > 0, max_price / market.fx).alias(market.reseller_column)
        )
        # Taking the minimum of these structs breaks ties alphabetically by market name.
        offers.append(
            when(euro_price.isNotNull(), record(eur=euro_price, market=market.name))
        )
        negated_offers.append(
            when(euro_price.isNotNull(), record(eur=-euro_price, market=market.name))
        )
    n_markets = sum(
        col(market.reseller_column).isNotNull().cast("long") for market in markets
    )
    min_price = col("cheapest.eur")
    max_price = -col("dearest.eur")
    return (
        reseller_prices.filter(col("sku").isNotNull())
        .groupBy("sku")
        .agg(*euro_prices)
        .withColumns(
            {
                "n_markets": n_markets,
                "cheapest": least(*offers),
                "dearest": least(*negated_offers),
            }
        )
        .filter(col("n_markets") > 1)
        .select(
            "sku",
            "n_markets",
            col("cheapest.market").alias("cheapest_market"),
            min_price.alias("min_eur"),
            col("dearest.market").alias("dearest_market"),
            max_price.alias("max_eur"),
            nan_to_null(max_price / min_price).alias("spread"),
        )
    )


def cross_market_price_spread(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the cross-market spread of new reseller prices; wide spreads risk grey imports."""
    prices = repricing.reseller_prices(Tables(spark, inputs), rules)
    return compute_market_price_spread(prices, rules.resellers.markets)

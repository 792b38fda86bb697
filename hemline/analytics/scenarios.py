"""What-if analysis. Rows are replicated per scenario, so the inputs are read only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, greatest, lit

from hemline.functions.numeric import nan_to_null
from hemline.operators.barriers import filter_without_pushdown
from hemline.operators.catalog import listed_articles
from hemline.operators.relational import literal_rows, union_all
from hemline.operators.resellers import Quote, with_market_price
from hemline.plans import repricing
from hemline.rules import DEFAULT_RULES, Rules
from hemline.sources.tables import Inputs, Tables


def markdown_cap_scenarios(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    step_percents: Sequence[int] = (50, 100, 150, 200),
) -> DataFrame:
    """Report each cohort's stock value at IM prices with weekly step limits scaled down or up."""
    prices = repricing.prices(Tables(spark, inputs), rules, step_percents)
    units = col("available_qty")
    old_price = col("pb_im")
    new_price = col("new_pb_im")
    return (
        filter_without_pushdown(
            listed_articles(prices).filter(units > 0), new_price.isNotNull()
        )
        .groupBy("step_percent", "cohort")
        .agg(
            count("*").alias("n_rows"),
            count_if(new_price < old_price).alias("n_cut"),
            count_if(new_price < col("eur_cost_price")).alias("n_below_cost"),
            F.sum(units * old_price).alias("value_before"),
            F.sum(units * new_price).alias("value_after"),
        )
    )


def reseller_fx_scenarios(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    fx_percents: Sequence[int] = (90, 95, 100, 105, 110),
) -> DataFrame:
    """Report the exchange rate sensitivity of reseller prices in foreign-currency markets."""
    terms = rules.resellers
    foreign_markets = [market for market in terms.markets if market.fx != 1]
    old_price = col("ab_price")
    new_price = col("ab_new")
    is_repriced = (old_price > 0) & new_price.isNotNull()
    is_capped = Quote.of_market_row(terms).ceiling() < greatest(
        "ab_wanted", "ab_lowest"
    )
    prices = (
        repricing.market_rows(Tables(spark, inputs), rules, foreign_markets)
        .withColumn("fx_percent", explode(lit(list(fx_percents))))
        .withColumn("fx", col("fx") * (col("fx_percent") / 100.0))
        .transform(with_market_price, terms)
    )
    # Add a null-price placeholder row per scenario, so each is reported even if nothing is priced.
    placeholder_rows = [
        {"market": market.name, "fx_percent": percent}
        for market in foreign_markets
        for percent in fx_percents
    ]
    return (
        union_all([prices, literal_rows(spark, placeholder_rows)])
        .groupBy("market", "fx_percent")
        .agg(
            count(new_price).alias("n_priced"),
            count_if(is_repriced & (new_price < old_price)).alias("n_cut"),
            count_if(is_repriced & (new_price > old_price)).alias("n_raised"),
            count_if(is_repriced & is_capped).alias("n_capped"),
            nan_to_null(avg(new_price)).alias("mean_price"),
        )
    )

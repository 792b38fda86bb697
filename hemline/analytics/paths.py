"""Price projections from repeatedly applying the weekly rules with all other inputs held constant.

Articles are independent, so runs are iterated within each row using the production formulas. This
takes a single pass over the data regardless of the number of runs. Optional rules are not applied
within a projection.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from hemline.functions.iteration import pipe, iterate_until_converged, scan_left
from hemline.functions.numeric import divide, round_whole
from hemline.operators import pacing
from hemline.operators.bands import banded_margin, with_band
from hemline.operators.barriers import filter_without_pushdown
from hemline.operators.channels import im_price, price_at_margin
from hemline.operators.resellers import Quote, with_market_price
from hemline.operators.stock import gross_margin, seasonal_stock
from hemline.plans import repricing
from hemline.rules import DEFAULT_RULES, ResellerTerms, Rules
from hemline.seasons import AGED_COHORTS, IN_SEASON_COHORTS
from hemline.sources.tables import Inputs, Tables

# A price that is still changing after a year of weekly runs is reported as not converged.
MAX_RUNS = 52


def _filter_fully_priced(stock: DataFrame) -> DataFrame:
    return stock.filter("pb_im > 0 AND pb_row1 > 0 AND eur_cost_price > 0")


def _im_price_at_margin(margin: Column, rules: Rules) -> Column:
    base_price = price_at_margin(col("eur_cost_price"), margin)
    return pipe(base_price, lambda price: im_price(price, rules.channels))


def _convergence_columns(start_price_col: str) -> list[Column]:
    return [
        col(start_price_col).alias("start_price"),
        col("path.value").alias("final_price"),
        col("path.n_changes"),
        col("path.converged"),
    ]


def converge_aged_prices(
    stock: DataFrame, rules: Rules, max_runs: int = MAX_RUNS
) -> DataFrame:
    """Iterate each aged stock row's IM price to convergence and count the price changes."""

    def compute_next_price(price: Column) -> Column:
        return pipe(
            gross_margin(price),
            lambda margin: _im_price_at_margin(
                banded_margin(price, margin, col("band.step")), rules
            ),
        )

    return (
        with_band(_filter_fully_priced(stock), rules.ladders)
        .withColumn(
            "path", iterate_until_converged(col("pb_im"), compute_next_price, max_runs)
        )
        .select("cohort", "sku", *_convergence_columns("pb_im"))
        .withColumn(
            "total_change", divide(col("final_price"), col("start_price")) - 1.0
        )
    )


def aged_markdown_path(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Project final prices for last season's and older stock, and the weeks to reach them."""
    stock = seasonal_stock(Tables(spark, inputs)["products"], rules, AGED_COHORTS)
    return converge_aged_prices(stock, rules)


def project_in_season_prices(stock: DataFrame, rules: Rules) -> DataFrame:
    """Project prices to the current season's end, one row per in-season article and weekly run."""
    start_date = rules.calendar.run_date
    end_date = rules.calendar.current.ends
    run_dates = [
        start_date + timedelta(days)
        for days in range(0, max((end_date - start_date).days, 1), 7)
    ]

    def compute_next_price(price: Column, run_date: Column) -> Column:
        weeks_behind = pipe(
            pacing.planned_sell_through(pacing.weeks_online(run_date)),
            pacing.weeks_behind,
        )

        def adjust_margin(margin: Column) -> Column:
            allowance = pacing.weekly_allowance(
                pacing.margin_headroom(margin), run_date
            )
            return pacing.paced_margin(
                margin, pacing.margin_cut(weeks_behind, allowance)
            )

        return _im_price_at_margin(pipe(gross_margin(price), adjust_margin), rules)

    # The scan tracks only each run's opening price; intermediate columns are recomputed below.
    prices = scan_left(col("pb_im"), lit(run_dates), compute_next_price)
    return (
        pacing.with_pacing(_filter_fully_priced(stock), rules)
        .select(
            "*", posexplode(F.slice(prices, 1, len(run_dates))).alias("week", "price")
        )
        .withColumns({"calc_date": lit(run_dates)[col("week")], "pb_im": col("price")})
        .withColumn("actual_gm_im", gross_margin(col("pb_im")))
        .transform(pacing.with_paced_margin, rules, step_scale=1.0)
        .withColumn("base", price_at_margin(col("eur_cost_price"), col("new_tm")))
        .withColumn("new_pb_im", im_price(col("base"), rules.channels))
        .select(
            "cohort",
            "sku",
            "calc_date",
            "pb_im",
            "weeks_behind_st",
            "new_tm",
            "new_pb_im",
        )
    )


def in_season_markdown_path(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Project weekly IM prices of new and current stock to season end, assuming no more sales."""
    stock = seasonal_stock(Tables(spark, inputs)["products"], rules, IN_SEASON_COHORTS)
    return project_in_season_prices(stock, rules)


def converge_reseller_prices(
    market_rows: DataFrame, terms: ResellerTerms, max_runs: int = MAX_RUNS
) -> DataFrame:
    """Iterate each listed article's price in each market until convergence or ``max_runs``."""
    quote = Quote.of_market_row(terms)

    def compute_next_price(price: Column) -> Column:
        current_quote = replace(quote, price=price)
        return pipe(
            current_quote.lowest(current_quote.margin_floor()),
            lambda min_price: current_quote.bounded(col("ab_wanted"), min_price),
            round_whole,
        )

    first_run = with_market_price(market_rows.filter(col("ab_price") > 0), terms)
    return (
        filter_without_pushdown(first_run, col("ab_new").isNotNull())
        .withColumn(
            "path",
            iterate_until_converged(col("ab_price"), compute_next_price, max_runs),
        )
        .select("sku", "market", *_convergence_columns("ab_price"))
    )


def reseller_price_convergence(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the final step-limited reseller prices and flag those that do not converge."""
    market_rows = repricing.market_rows(
        Tables(spark, inputs), rules, rules.resellers.markets
    )
    return converge_reseller_prices(market_rows, rules.resellers)

"""Optimize each SKU's weekly IM prices through season end for profit under estimated demand.

Weekly demand is the SKU's recent sales rate times its relative price raised to its category's
elasticity. A plan's profit is the margin on units sold, minus a write-down for each unit short of
the sell-through goal. Plans respect the step limit and margin floor of the SKU's pricing rule, and
only raise a price at the start, when that rule raises it to the floor.

The demand curve is constant over time, so a unit of stock has the same value every week and a
single price is optimal throughout. The optimal plan therefore moves to a target price as fast as
the step limit allows and holds it. Since prices are integers, it may first spend some weeks one
unit above the target. Profit is unimodal in the target price, so binary search finds the best
feasible one. An uneven mix of prices can only do better when the stock or the goal is just met,
and then by a few parts in 10,000.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    element_at,
    greatest,
    least,
    lit,
    log2,
    posexplode_outer,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from hemline.functions.choices import record
from hemline.functions.dates import utc_midnight, weeks_between
from hemline.functions.iteration import pipe, scan_left
from hemline.functions.numeric import is_finite_positive
from hemline.models import markdown_effect
from hemline.operators.barriers import compile_apart
from hemline.operators.channels import net_retail, price_at_margin
from hemline.operators.ledger import deduplicated_sales
from hemline.operators.promotions import exclude_promotions
from hemline.operators.relational import lookup_join
from hemline.operators.stock import gross_margin
from hemline.plans import repricing
from hemline.rules import DEFAULT_RULES, Rules
from hemline.seasons import AGED_COHORTS
from hemline.sources.tables import Inputs, Tables

# Fraction of cost written down per unsold unit, matching the deepest old-season band.
WRITE_DOWN = 0.35

# Prior weight of the overall elasticity, in expected units of a category's own price cuts.
_PRIOR_UNITS = 500.0

_RATE_DAYS = 28


def select_plannable_articles(margins: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per in-stock, priced SKU not on promotion, with its planning constraints.

    Duplicate feed rows are resolved by keeping the one with the most stock. A missing season end
    date defaults to the current season's. The goal is full clearance for aged stock and for
    carry-over stock that its rule marks down.
    """
    calendar = rules.calendar
    cost = col("eur_cost_price")
    stock = col("available_qty")
    sell_through = col("actual_st")
    season_end = coalesce("eos_date", lit(calendar.current.ends))
    weeks_left = ceil(weeks_between(col("calc_date"), season_end)).cast("int")
    retail_cap = when(col("pb_row1") > 0, net_retail(rules.channels))
    units_to_goal = try_divide(
        stock * (col("eos_st_goal") - sell_through), 1.0 - sell_through
    )
    is_clearance = col("cohort").isin(*AGED_COHORTS) | (col("max_reduction") < 0)
    target_units = when(is_clearance, stock).when(
        sell_through.between(0, 1), units_to_goal
    )
    floor_price = price_at_margin(cost, coalesce("eos_tm", "calculated_tm"))
    raised_price = when(col("new_tm") > col("actual_gm_im"), ceil(floor_price))
    constraints = struct(
        stock,
        cost,
        "cohort",
        "pb_im",
        markdown_effect.category().alias("category"),
        datediff("calc_date", "publishing_date").alias("days_online"),
        greatest(weeks_left, lit(1)).alias("n_weeks"),
        least(greatest("pb_im", raised_price), retail_cap).alias("top_price"),
        floor_price.alias("floor_price"),
        F.abs("max_reduction").alias("step"),
        greatest(target_units, lit(0.0)).alias("units_to_goal"),
    )
    return (
        exclude_promotions(margins)
        .filter(col("sku").isNotNull() & (stock > 0))
        .filter(is_finite_positive(cost) & is_finite_positive(col("pb_im")))
        .groupBy("sku")
        .agg(F.max(constraints).alias("limits"))
        .select("sku", "limits.*")
    )


def with_demand(
    articles: DataFrame, cuts: DataFrame, ledger: DataFrame, run_date: date
) -> DataFrame:
    """Add each SKU's ``weekly_units`` at its current price and the ``elasticity`` from ``cuts``.

    Without evidence that price cuts increase sales, the elasticity is 0 and prices are held.
    """
    moved_at = col("moved_at")
    window_start = utc_midnight(run_date - timedelta(days=_RATE_DAYS))
    recent_moves = ledger.filter(
        (moved_at >= window_start) & (moved_at < utc_midnight(run_date))
    )
    sales = (
        deduplicated_sales(recent_moves, "sku", "qty")
        .groupBy("sku")
        .agg(F.sum("qty").alias("recent"))
    )
    # Smooth by half a unit, since four weeks without a sale doesn't imply zero demand.
    weekly_rate = (
        (zeroifnull("recent") + 0.5) * 7.0 / least("days_online", lit(_RATE_DAYS))
    )

    aggregates = markdown_effect.response_aggregates()
    implied_elasticity = markdown_effect.implied_elasticity()
    overall_elasticity = zeroifnull(
        cuts.agg(*aggregates).select(implied_elasticity).scalar()
    )
    weight = col("expected_units") / (col("expected_units") + _PRIOR_UNITS)
    category_elasticities = (
        cuts.groupBy("category")
        .agg(*aggregates)
        .select(
            "category",
            (weight * implied_elasticity + (1.0 - weight) * overall_elasticity).alias(
                "elasticity"
            ),
        )
    )
    elasticity = least(coalesce("elasticity", overall_elasticity), lit(0.0))
    return (
        lookup_join(
            articles.join(sales, "sku", "left"), category_elasticities, "category"
        )
        .withColumns({"weekly_units": weekly_rate, "elasticity": elasticity})
        .drop("recent", "category", "days_online")
    )


def optimize_markdown_plans(
    articles: DataFrame, run_date: date, write_down: float = WRITE_DOWN
) -> DataFrame:
    """Return one row per SKU and week with the optimal plan's price and expected sales.

    Candidate plans are evaluated within each row, using the same weekly simulation as the output.
    """
    cost = col("eur_cost_price")
    max_price = col("top_price")

    def apply_max_reduction(price: Column, _: Column) -> Column:
        return least(price, ceil(cost / (cost / price + col("step"))))

    min_weekly_prices = F.slice(
        scan_left(max_price, sequence(lit(1), "n_weeks"), apply_max_reduction),
        2,
        "n_weeks",
    )
    steps = {
        "reachable": min_weekly_prices,
        "target": _best_target_price(write_down),
        "plan": _best_plan_near(col("target"), write_down),
    }
    for name, expr in steps.items():
        articles = compile_apart(articles.withColumn(name, expr))

    outcomes = posexplode_outer(_weekly_outcomes(col("plan.target"), col("plan.delay")))
    price = col("outcome.price")
    units = col("outcome.units")
    return articles.select("*", outcomes.alias("week", "outcome")).select(
        "cohort",
        "sku",
        date_add(lit(run_date), col("week") * 7).alias("calc_date"),
        "pb_im",
        "elasticity",
        price.alias("planned_price"),
        gross_margin(price).alias("planned_tm"),
        units.alias("expected_units"),
        (units * (price - cost)).alias("expected_margin"),
        col("outcome.stock").alias("expected_stock"),
    )


def _weekly_outcomes(target_price: Column, delay: Column | int) -> Column:
    """Simulate weekly price, units and closing stock, deferring ``target_price`` by ``delay`` weeks."""

    def get_weekly_price(min_price: Column, week: Column) -> Column:
        return least(
            "top_price", greatest(min_price, target_price + (week < delay).cast("int"))
        )

    def simulate_week(previous: Column, price: Column) -> Column:
        demand = col("weekly_units") * F.pow(price / col("pb_im"), col("elasticity"))
        return pipe(
            least(demand, previous["stock"]),
            lambda units: record(
                price=price, units=units, stock=previous["stock"] - units
            ),
        )

    initial_state = record(
        price=0.0, units=0.0, stock=col("available_qty").cast("double")
    )
    return F.slice(
        scan_left(
            initial_state, transform("reachable", get_weekly_price), simulate_week
        ),
        2,
        "n_weeks",
    )


def _plan_profit(
    target_price: Column, delay: Column | int, write_down: float
) -> Column:
    cost = col("eur_cost_price")

    def accumulate(acc: Column, outcome: Column) -> Column:
        margin = acc["margin"] + outcome["units"] * (outcome["price"] - cost)
        return record(margin=margin, sold=acc["sold"] + outcome["units"])

    def subtract_write_down(acc: Column) -> Column:
        shortfall = greatest(col("units_to_goal") - acc["sold"], lit(0.0))
        return acc["margin"] - write_down * cost * shortfall

    return aggregate(
        _weekly_outcomes(target_price, delay),
        record(margin=0.0, sold=0.0),
        accumulate,
        subtract_write_down,
    )


def _min_target_price() -> Column:
    """Return the lowest feasible target price, rounded up so it never falls below the floor."""
    floor_price = least("floor_price", "top_price")
    return ceil(greatest(floor_price, element_at("reachable", -1))).cast("double")


def _best_target_price(write_down: float) -> Column:
    """Binary search for the highest integer price where a further one-unit cut adds no profit."""
    low = _min_target_price()
    high = ceil("top_price").cast("double")

    def bisect_bounds(bounds: Column, _: Column) -> Column:
        mid = ceil((bounds["low"] + bounds["high"]) / 2).cast("double")
        lower_is_better = _plan_profit(mid - 1, 0, write_down) > _plan_profit(
            mid, 0, write_down
        )
        return (
            when(bounds["low"] >= bounds["high"], bounds)
            .when(lower_is_better, bounds.withField("high", mid - 1))
            .otherwise(bounds.withField("low", mid))
        )

    iterations = array_repeat(lit(0), ceil(log2(high - low + 1)).cast("int"))
    return aggregate(iterations, record(low=low, high=high), bisect_bounds)["high"]


def _best_plan_near(best_price: Column, write_down: float) -> Column:
    """Return the best plan mixing ``best_price`` with an adjacent price; ties go to higher prices."""
    last_week = col("n_weeks") - 1

    def build_candidates(target_price: Column, max_delay: Column) -> Column:
        def evaluate_plan(delay: Column) -> Column:
            return record(
                earnings=_plan_profit(target_price, delay, write_down),
                target=target_price,
                delay=delay,
            )

        return transform(sequence(lit(0), max_delay), evaluate_plan)

    # The lower price can only increase profit over several weeks if it does in the last week alone.
    final_cut_is_better = _plan_profit(
        best_price - 1, last_week, write_down
    ) > _plan_profit(best_price, 0, write_down)
    upper_candidates = build_candidates(
        best_price, when(best_price < col("top_price"), last_week).otherwise(0)
    )
    use_lower_price = (best_price > _min_target_price()) & final_cut_is_better
    return array_max(
        when(use_lower_price, build_candidates(best_price - 1, last_week)).otherwise(
            upper_candidates
        )
    )


def optimal_markdown_plan(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    write_down: float = WRITE_DOWN,
) -> DataFrame:
    """Return the weekly IM prices through season end that maximize each SKU's expected margin."""
    tables = Tables(spark, inputs)
    run_date = rules.calendar.run_date
    ledger = tables["stock_moves"].filter(col("moved_at") < utc_midnight(run_date))
    completed_weeks = tables["price_archive"].filter(
        col("calc_date") <= run_date - timedelta(weeks=1)
    )
    panel = markdown_effect.build_weekly_panel(completed_weeks, ledger, tables.feeds())
    cuts = markdown_effect.match_cuts_to_controls(panel).filter("is_matched")
    articles = select_plannable_articles(
        repricing.margins_with_promotions(tables, rules), rules
    )
    return optimize_markdown_plans(
        with_demand(articles, cuts, ledger, run_date), run_date, write_down
    )

"""Estimate the causal effect of past markdowns against control SKUs with unchanged prices.

A simple before/after comparison would be confounded by seasonality and regression to the mean.
SKUs with similar sales in the same weeks and category, but no price change, are subject to both
effects too, so their subsequent sales serve as the counterfactual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    log2,
    sqrt,
    stddev,
    try_divide,
    when,
    zeroifnull,
)

from hemline.functions.choices import first_match
from hemline.functions.dates import utc_day
from hemline.functions.numeric import divide_or_null, is_finite_positive, sum_where
from hemline.functions.text import loose
from hemline.operators.archive import join_nearby_runs, weekly_price_changes
from hemline.operators.ledger import deduplicated_sales
from hemline.operators.relational import lookup_join
from hemline.operators.spreading import spread_by
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import materialize

# SKUs are matched on their sales over this many days before a run.
BASELINE_DAYS = 28

# Control strata, from coarsest to finest. Each stratum's rate is shrunk towards the previous
# estimate, which acts as a prior with the weight of ``_PRIOR_CONTROLS`` control SKUs.
_STRATA = {
    "run": ("calc_date",),
    "band": ("calc_date", "sales_band"),
    "category": ("calc_date", "sales_band", "category"),
}
_PRIOR_CONTROLS = 2.0

# Exclusive upper bounds on markdown depth. A cut is reported under the first matching band.
DEPTH_BANDS = {"under 10%": 0.10, "10% to 20%": 0.20}
DEEPEST_BAND = "20% or more"

UNKNOWN_CATEGORY = "unknown"


def category() -> Column:
    """Return a feed row's category for matching: its subcategory, or else its carry-over status."""
    return coalesce(loose(coalesce("subcat", "co_status")), lit(UNKNOWN_CATEGORY))


def build_weekly_panel(
    archive: DataFrame, ledger: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Return sales before and after each run, per SKU whose IM price was cut or unchanged.

    Includes sales from all channels, since all three channel prices derive from one base price.
    """
    day = utc_day(col("moved_at")).alias("day")
    is_baseline = col("days_after") < 0
    sales = (
        join_nearby_runs(
            deduplicated_sales(ledger, "sku", "qty", day),
            archive,
            range(-BASELINE_DAYS, 7),
        )
        .groupBy("sku", "calc_date")
        .agg(
            sum_where(is_baseline, col("qty")).alias("baseline_units"),
            sum_where(~is_baseline, col("qty")).alias("units"),
        )
    )
    cost = col("eur_cost_price")
    articles = feeds.groupBy("sku").agg(
        F.min(category()).alias("category"),
        F.max(when(is_finite_positive(cost), cost)).alias("cost"),
    )
    return (
        weekly_price_changes(archive.filter(is_finite_positive(col("pb_im_arc"))))
        .filter(col("new_price") <= col("old_price"))
        .join(articles, "sku", "left")
        .transform(spread_by, ["sku", "calc_date"], archive)
        .join(sales, ["sku", "calc_date"], "left")
        .fillna({"baseline_units": 0, "units": 0, "category": UNKNOWN_CATEGORY})
    )


def match_cuts_to_controls(panel: DataFrame) -> DataFrame:
    """Return the price cuts from ``build_weekly_panel`` with counterfactual ``expected_units``.

    Controls are aggregated per stratum rather than paired with cuts. Every cut gets an estimate,
    falling back to its own baseline sales rate. ``is_matched`` is true if there is a control in the
    same run and sales band; otherwise the estimate is an extrapolation.
    """
    # Add-one smoothing gives SKUs with no sales a nonzero baseline and their own band.
    smoothed_baseline = col("baseline_units") + 1.0
    banded_panel = materialize(
        panel.withColumn("sales_band", floor(2.0 * log2(smoothed_baseline)))
    )
    is_cut = col("new_price") < col("old_price")
    cuts = banded_panel.filter(is_cut)
    controls = banded_panel.filter(~is_cut)
    cuts = cuts.withColumn("rate", lit(7 / BASELINE_DAYS))
    for stratum, join_keys in _STRATA.items():
        control_rates = controls.groupBy(*join_keys).agg(
            count("*").alias(f"n_in_{stratum}"),
            (F.sum("units") / F.sum(smoothed_baseline)).alias("held_rate"),
        )
        weight = col(f"n_in_{stratum}") / (col(f"n_in_{stratum}") + _PRIOR_CONTROLS)
        shrunk_rate = col("rate") + zeroifnull(
            weight * (col("held_rate") - col("rate"))
        )
        cuts = (
            lookup_join(cuts, control_rates, *join_keys)
            .withColumn("rate", shrunk_rate)
            .drop("held_rate")
        )
    return cuts.select(
        *panel.columns,
        col("n_in_band").isNotNull().alias("is_matched"),
        (smoothed_baseline * col("rate")).alias("expected_units"),
    )


def response_aggregates() -> list[Column]:
    """Return the aggregates over ``match_cuts_to_controls`` output used by ``implied_elasticity``."""
    expected = col("expected_units")
    return [
        F.sum("units").alias("units"),
        F.sum(expected).alias("expected_units"),
        F.sum(expected * log(col("new_price") / col("old_price"))).alias(
            "weighted_log_cut"
        ),
    ]


def implied_elasticity() -> Column:
    """Return the log sales lift divided by the mean log price ratio, weighted by expected units."""
    expected = col("expected_units")
    log_lift = log(try_divide("units", expected))
    return divide_or_null(log_lift, try_divide("weighted_log_cut", expected))


def summarize_effects(cuts: DataFrame) -> DataFrame:
    """Aggregate first-week effects from ``match_cuts_to_controls`` by category and markdown depth.

    Revenue and margin use listed IM prices, and margin excludes SKUs with unknown cost. The standard
    error comes from the variance between cuts and treats the far more numerous controls as fixed.
    Totals include all cuts; the ``unmatched`` columns show how much comes from cuts with no close
    control.
    """
    old_price = col("old_price")
    new_price = col("new_price")
    cost = col("cost")
    units = col("units")
    expected = col("expected_units")
    bands = (
        (1.0 - new_price / old_price < max_depth, name)
        for name, max_depth in DEPTH_BANDS.items()
    )
    return (
        cuts.groupBy(
            "category", first_match(bands, default=DEEPEST_BAND).alias("depth_band")
        )
        .agg(
            count("*").alias("n_cuts"),
            count_if("is_matched").alias("n_matched"),
            *response_aggregates(),
            F.sum(units - expected).alias("extra_units"),
            sum_where(~col("is_matched"), units).alias("unmatched_units"),
            sum_where(~col("is_matched"), units - expected).alias(
                "unmatched_extra_units"
            ),
            (stddev(units - expected) * sqrt(count(expected))).alias(
                "extra_units_error"
            ),
            F.sum(units * new_price - expected * old_price).alias("extra_revenue"),
            F.sum(units * (new_price - cost) - expected * (old_price - cost)).alias(
                "extra_margin"
            ),
        )
        .withColumn("lift", try_divide(units, expected) - 1.0)
        .withColumn("elasticity", implied_elasticity())
        .drop("weighted_log_cut")
    )


def markdown_causal_effect(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate incremental units, revenue and margin from past markdowns, by category and depth."""
    tables = Tables(spark, inputs)
    panel = build_weekly_panel(
        tables["price_archive"], tables["stock_moves"], tables.feeds()
    )
    return summarize_effects(match_cuts_to_controls(panel))

"""Compute each article's new target margin using its cohort's policy.

``step_scale`` multiplies every step limit. It can be a column, so that several scenarios can be
priced in a single pass.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hemline.functions.numeric import nan_to_null
from hemline.operators.bands import with_banded_margin
from hemline.operators.barriers import compile_apart
from hemline.operators.cover import with_cover_margin, with_coverage
from hemline.operators.optional import reset_nearly_sold_out, is_repriceable
from hemline.operators.pacing import with_paced_margin
from hemline.operators.stock import gross_margin
from hemline.rules import RESTRICTED_GROUP, Rules
from hemline.seasons import AGED_COHORTS, IN_SEASON_COHORTS, SEASONAL_COHORTS


def revise_seasonal_margins(
    stock: DataFrame,
    rules: Rules,
    cohorts: Collection[str] = SEASONAL_COHORTS,
    step_scale: Column | float = 1.0,
) -> DataFrame:
    """Add ``new_tm`` and its intermediate columns to seasonal stock.

    All cohorts are revised in one pass over the feed. Pass the ``cohorts`` present in ``stock`` to
    keep unused policies out of the query plan.
    """
    ladders = {
        cohort: rules.ladders[cohort] for cohort in AGED_COHORTS if cohort in cohorts
    }
    stock = compile_apart(stock)
    if not ladders:
        revised = with_paced_margin(stock, rules, step_scale)
    elif not any(cohort in cohorts for cohort in IN_SEASON_COHORTS):
        revised = with_banded_margin(stock, ladders, step_scale)
    else:
        pacing_aliases = {"max_reduction": "_paced_step", "new_tm": "_paced_tm"}
        is_in_season = col("cohort").isin(*IN_SEASON_COHORTS)
        policy_columns = {
            name: when(is_in_season, col(alias)).otherwise(col(name))
            for name, alias in pacing_aliases.items()
        }
        revised = (
            with_paced_margin(stock, rules, step_scale)
            .withColumnsRenamed(pacing_aliases)
            .transform(compile_apart)
            .transform(with_banded_margin, ladders, step_scale)
            .withColumns(policy_columns)
            .drop(*pacing_aliases.values())
        )
    if ladders and rules.optional.reset_from_sell_through is not None:
        revised = reset_nearly_sold_out(revised, rules.optional.reset_from_sell_through)
    return with_margin_change(override_restricted_margins(revised, rules))


def revise_carryover(
    stock: DataFrame, rules: Rules, step_scale: Column | float = 1.0
) -> DataFrame:
    """Add ``new_tm`` and its intermediate columns to carry-over stock."""
    coverage_df = with_coverage(compile_apart(stock))
    if rules.optional.carryover_shield is not None:
        coverage_df = coverage_df.filter(
            is_repriceable(rules.optional.carryover_shield)
        )
    return with_margin_change(
        override_restricted_margins(
            with_cover_margin(coverage_df, rules, step_scale), rules
        )
    )


def override_restricted_margins(margins: DataFrame, rules: Rules) -> DataFrame:
    """Override the policy margin of restricted goods with the margin at a fixed share of retail.

    Only takes effect when restricted goods are in scope. Other rows get a ``min_price`` of 0.
    """
    is_restricted = col("season_group") == RESTRICTED_GROUP
    min_price = col("min_price")
    fixed_price = col("pb_row1") * rules.restricted_retail_share
    return (
        margins.withColumn("min_price", when(is_restricted, fixed_price).otherwise(0.0))
        .withColumn(
            "min_tm", when(is_restricted, gross_margin(min_price)).otherwise(0.0)
        )
        .withColumn(
            "new_tm", when(min_price == 0, col("new_tm")).otherwise(col("min_tm"))
        )
    )


def with_margin_change(margins: DataFrame) -> DataFrame:
    """Add ``tm_diff``, the new margin minus the current margin."""
    return margins.withColumn(
        "tm_diff", nan_to_null(col("new_tm") - col("actual_gm_im"))
    )

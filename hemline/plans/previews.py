"""Jobs that preview the effect of an optional rule, alternative inputs or the next calendar."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode

from hemline.functions.choices import matching_condition_names
from hemline.operators.channels import NEW_PRICES
from hemline.operators.cover import with_coverage
from hemline.operators.ledger import recent_movements
from hemline.operators.margins import revise_carryover
from hemline.operators.optional import reset_nearly_sold_out, is_repriceable
from hemline.operators.promotions import exclude_promotions, promotion_terms
from hemline.operators.relational import lookup_join
from hemline.operators.stock import carryover_stock
from hemline.plans import repricing
from hemline.rules import (
    DEFAULT_RULES,
    RESTRICTED_CATEGORIES_GROUP,
    CarryoverExemption,
    PriceOverride,
    Rules,
)
from hemline.seasons import AGED_COHORTS, AUTUMN_2026, CARRYOVER, SeasonCalendar
from hemline.sources.tables import Inputs, Tables


def _with_optional_rules(rules: Rules, **overrides: object) -> Rules:
    return replace(rules, optional=replace(rules.optional, **overrides))


def carryover_price_ratchet(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Revise carry-over margins using the lower of the feed price and the previous run's price."""
    ratchet_rules = _with_optional_rules(rules, price_ratchet=True)
    return repricing.compute_margins(
        Tables(spark, inputs), ratchet_rules, [CARRYOVER]
    ).select(
        "sku",
        col("feed_pb_im").alias("pb_im"),
        "pb_im_arc",
        col("pb_im").alias("used_pb_im"),
        "ratcheted",
        "actual_gm_im",
        "new_tm",
        "tm_diff",
    )


def carryover_status_filter(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the carry-over rows that remain repriceable under each ``CarryoverExemption``."""
    coverage_df = with_coverage(
        carryover_stock(Tables(spark, inputs)["carryover"], rules)
    )
    variants = matching_condition_names(
        {exemption.value: is_repriceable(exemption) for exemption in CarryoverExemption}
    )
    return coverage_df.select(
        explode(variants).alias("variant"), "sku", "co_status", "coverage"
    )


def high_sell_through_reset(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    sell_through: float = 0.95,
) -> DataFrame:
    """Compare aged-stock margins before (``usual_tm``) and after resetting nearly sold-out SKUs."""
    baseline_rules = _with_optional_rules(rules, reset_from_sell_through=None)
    return (
        repricing.compute_margins(Tables(spark, inputs), baseline_rules, AGED_COHORTS)
        .withColumn("usual_tm", col("new_tm"))
        .transform(reset_nearly_sold_out, sell_through)
        .select("cohort", "sku", "actual_st", "calculated_tm", "usual_tm", "new_tm")
    )


def restricted_price_override(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    threshold: float = 0.2,
    factor: float = 0.2,
) -> DataFrame:
    """Price restricted categories, overriding prices that are too far below retail."""
    override_rules = _with_optional_rules(
        rules, restricted_override=PriceOverride(threshold, factor)
    )
    return (
        exclude_promotions(repricing.prices(Tables(spark, inputs), override_rules))
        .filter(col("season_group") == RESTRICTED_CATEGORIES_GROUP)
        .select("cohort", "sku", "pb_row1", *NEW_PRICES, "n_replaced")
    )


def ledger_carryover_margins(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare carry-over margins from the ledger's 30-day figures with those from the feed.

    A difference means that a discrepancy in the feed is affecting a price.
    """
    tables = Tables(spark, inputs)
    movements = recent_movements(tables["stock_moves"], rules.calendar.run_date)
    ledger_columns = {
        "feed_coverage": col("coverage"),
        "feed_tm": col("new_tm"),
        "received_lm": col("received"),
        "returned_lm": col("returned"),
        "sold_lm": col("sold"),
        # With no receipts the date has zero weight, but a null date would make coverage null.
        "avg_ops_date": coalesce("mean_receipt_date", "calc_date").cast("string"),
    }
    return (
        lookup_join(
            repricing.compute_margins(tables, rules, [CARRYOVER]), movements, "sku"
        )
        .withColumns(ledger_columns)
        .transform(revise_carryover, rules)
        .select("sku", "co_status", "feed_coverage", "coverage", "feed_tm", "new_tm")
    )


def season_rollover_reprice(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    calendar: SeasonCalendar = AUTUMN_2026,
) -> DataFrame:
    """Price the seasonal feed under a later ``calendar`` that ages each season by one cohort."""
    tables = Tables(spark, inputs)
    prices = repricing.price_products(
        tables["products"],
        promotion_terms(tables["promos"]),
        replace(rules, calendar=calendar),
    )
    return prices.select(
        "cohort", "sku", "season", "in_promo", "new_tm", *NEW_PRICES, "im_change"
    )

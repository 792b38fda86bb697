"""Jobs that expose each step from the raw feeds to the new target margins."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hemline.operators.cover import with_coverage
from hemline.operators.pacing import with_pacing, with_start_date
from hemline.operators.stock import (
    carryover_stock,
    seasonal_stock,
    with_brand_cluster,
    with_protection,
)
from hemline.plans import repricing
from hemline.rules import DEFAULT_RULES, RESTRICTED_GROUP, Rules
from hemline.seasons import CARRYOVER, IN_SEASON_COHORTS, LAST, OLD
from hemline.sources.tables import Inputs, Tables

# Brands that ``brand_clusters`` labels as reduced by default.
REDUCED_BRANDS = (
    "quenlow",
    "maison orvalde",
    "tessuvia",
    "brakkö",
    "élisorne",
    "zevrani",
)

_AGED_COLUMNS = (
    "sku",
    "season",
    "season_group",
    "pb_im",
    "actual_st",
    "actual_gm_im",
    "calculated_tm",
    "max_reduction",
    "new_tm",
    "tm_diff",
)


def seasonal_start_dates(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the expected sales start date of each in-season article."""
    stock = seasonal_stock(Tables(spark, inputs)["products"], rules, IN_SEASON_COHORTS)
    return with_start_date(stock, rules.calendar).select(
        "cohort", "sku", "subcat", "publishing_date", "adjusted_date"
    )


def sell_through_pacing(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute how many weeks each in-season article is behind its sell-through plan."""
    stock = seasonal_stock(Tables(spark, inputs)["products"], rules, IN_SEASON_COHORTS)
    return with_pacing(stock, rules).select(
        "cohort",
        "sku",
        "season_group",
        "adjusted_date",
        "actual_st",
        "eos_st_goal",
        "possible_weeks",
        "goal_perc_st_weekly",
        "online_weeks",
        "target",
        "weeks_behind_st",
    )


def in_season_margins(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute new- and current-season margins, with a capped reduction per week behind plan."""
    return repricing.compute_margins(
        Tables(spark, inputs), rules, IN_SEASON_COHORTS
    ).select(
        "cohort",
        "sku",
        "season_group",
        "actual_gm_im",
        "weeks_behind_st",
        "eos_tm",
        "max_reduction",
        "tm_margin",
        "tm_margin_week",
        "tm_reduction",
        "new_tm",
        "tm_diff",
    )


def last_season_margins(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute last-season margins, reduced by one step towards the sell-through band's target."""
    return repricing.compute_margins(Tables(spark, inputs), rules, [LAST]).select(
        *_AGED_COLUMNS
    )


def old_season_margins(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute margins for older stock using deeper markdown bands, raising any below their band."""
    return repricing.compute_margins(Tables(spark, inputs), rules, [OLD]).select(
        *_AGED_COLUMNS
    )


def stock_coverage(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute weeks of cover for carry-over stock, based on the last 30 days."""
    stock = carryover_stock(Tables(spark, inputs)["carryover"], rules)
    return with_coverage(stock).select(
        "sku",
        "co_status",
        "available_qty",
        "stock_qty_lm",
        "availability",
        "sales_velocity",
        "coverage",
    )


def carryover_margins(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute new margins for carry-over stock from status, quantity and weeks of cover."""
    return repricing.compute_margins(Tables(spark, inputs), rules, [CARRYOVER]).select(
        "sku",
        "co_status",
        "available_qty",
        "coverage",
        "actual_gm_im",
        "calculated_tm",
        "max_reduction",
        "new_tm",
        "tm_diff",
    )


def restricted_margins(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute margins for restricted goods with the scope's group exclusions disabled."""
    unrestricted_rules = replace(rules, scope=replace(rules.scope, excluded_groups=()))
    return (
        repricing.compute_margins(Tables(spark, inputs), unrestricted_rules)
        .filter(col("season_group") == RESTRICTED_GROUP)
        .select("cohort", "sku", "min_price", "min_tm", "new_tm", "tm_diff")
    )


def protected_margin_targets(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each seasonal article's brand and subcategory protection flag and ideal margin."""
    tables = Tables(spark, inputs)
    stock = seasonal_stock(tables["products"], rules)
    return with_protection(stock, tables["protected_subcats"], rules).select(
        "sku", "brand", "subcat_merch", "protected", "ideal_tm"
    )


def brand_clusters(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    brands: Collection[str] = REDUCED_BRANDS,
) -> DataFrame:
    """Label each article with its brand cluster, ``reduced`` or ``normal``."""
    tables = Tables(spark, inputs)
    feed = when(col("cohort") == CARRYOVER, "carryover").otherwise("products")
    return with_brand_cluster(repricing.stock(tables, rules), brands).select(
        feed.alias("feed"), "sku", "brand", "ff_brand_cluster"
    )

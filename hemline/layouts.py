"""Column layouts of the published datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, spark_partition_id, when

from hemline.functions.numeric import round_cents
from hemline.operators.barriers import with_many_columns
from hemline.operators.channels import NEW_PRICES
from hemline.operators.pricebooks import book_columns
from hemline.rules import Market
from hemline.schemas import DOUBLE, SCHEMAS
from hemline.seasons import CARRYOVER, COHORTS, CURRENT, LAST, NEW, OLD

_ARTICLE_COLUMNS = ("sku", "brand", "ff_brand_cluster", "season")
_ONLINE_COLUMNS = ("online_com", "online_im")
_CURRENT_STATE_COLUMNS = (
    "pb_im",
    "pb_ce",
    "pb_xsln1",
    "pb_row1",
    "pb_gb",
    "actual_gm_im",
    "available_qty",
    "stock_on_hand",
)
_RESULT_COLUMNS = (
    "new_tm",
    "tm_diff",
    "in_promo",
    "promo_exc",
    *NEW_PRICES,
    "im_change",
)

_IN_SEASON_SUMMARY = (
    *_ARTICLE_COLUMNS,
    "season_group",
    "protected",
    *_ONLINE_COLUMNS,
    *_CURRENT_STATE_COLUMNS,
    "actual_st",
    "eur_cost_price",
    "online_weeks",
    "target",
    "eos_tm",
    "goal_perc_st_weekly",
    "weeks_behind_st",
    "tm_reduction",
    *_RESULT_COLUMNS,
)
_AGED_SUMMARY = (
    *_ARTICLE_COLUMNS,
    "season_group",
    "private_high",
    *_ONLINE_COLUMNS,
    "actual_st",
    "eur_cost_price",
    *_CURRENT_STATE_COLUMNS,
    "calculated_tm",
    "max_reduction",
    *_RESULT_COLUMNS,
)
_CARRYOVER_SUMMARY = (
    *_ARTICLE_COLUMNS,
    "last_season",
    "season_group",
    "co_status",
    "private_high",
    *_ONLINE_COLUMNS,
    "actual_st",
    "eur_cost_price",
    *_CURRENT_STATE_COLUMNS,
    "coverage",
    "calculated_tm",
    "max_reduction",
    *_RESULT_COLUMNS,
)
SUMMARY_COLUMNS = {
    NEW: _IN_SEASON_SUMMARY,
    CURRENT: _IN_SEASON_SUMMARY,
    LAST: _AGED_SUMMARY,
    OLD: _AGED_SUMMARY,
    CARRYOVER: _CARRYOVER_SUMMARY,
}

_MEASURE_COLUMNS = ("ff_brand_cluster", "stock_on_hand", "actual_st", "actual_gm_im")
_MARGIN_COLUMNS = ("max_reduction", "min_price", "min_tm", "new_tm", "tm_diff")
_SEASONAL_DETAIL = (
    "cohort",
    *SCHEMAS["products"].names,
    *_MEASURE_COLUMNS,
    "protected",
)

_IN_SEASON_DETAIL = (
    *_SEASONAL_DETAIL,
    "ideal_tm",
    "eos_date",
    "eos_st_goal",
    "eos_tm",
    "adjusted_date",
    "possible_weeks",
    "goal_perc_st_weekly",
    "online_weeks",
    "target",
    "weeks_behind_st",
    "horizon_date",
    "tm_margin",
    "tm_margin_week",
    "tm_reduction",
    *_MARGIN_COLUMNS,
)
_AGED_DETAIL = (*_SEASONAL_DETAIL, "calculated_tm", *_MARGIN_COLUMNS)
_CARRYOVER_DETAIL = (
    "cohort",
    *SCHEMAS["carryover"].names,
    *_MEASURE_COLUMNS,
    "stock_qty_lm",
    "availability",
    "sales_velocity",
    "coverage",
    "calculated_tm",
    *_MARGIN_COLUMNS,
)
DETAIL_COLUMNS = {
    NEW: _IN_SEASON_DETAIL,
    CURRENT: _IN_SEASON_DETAIL,
    LAST: _AGED_DETAIL,
    OLD: _AGED_DETAIL,
    CARRYOVER: _CARRYOVER_DETAIL,
}

CATALOG_COLUMNS = (
    "sku",
    "brand",
    "season",
    "last_season",
    "season_group",
    "co_status",
    "private_high",
    "pb_row1",
    "pb_im",
    "pb_ce",
    "pb_xsln1",
    "actual_gm_im",
    "available_qty",
    "eur_cost_price",
    "stock_on_hand",
    "actual_st",
    "coverage",
    "max_reduction",
    "new_tm",
    "tm_diff",
    *NEW_PRICES,
    "im_change",
    "protected",
    *_ONLINE_COLUMNS,
    "max_disc_b2b",
    "exc_tier_season",
    "key",
    "im_exc",
    "ce_exc",
    "xs_exc",
    "calculation_group",
)


def build_cohort_summary(prices: DataFrame, cohort: str) -> DataFrame:
    """Build a cohort's price summary for buyers, sorted by stock value in descending order."""
    # Rows with equal sort keys go to one task, so break ties by partition ID to avoid skew.
    sort_keys = [desc_nulls_last("stock_on_hand"), col("sku"), spark_partition_id()]
    return prices.selectExpr(*SUMMARY_COLUMNS[cohort]).orderBy(*sort_keys)


def select_catalog_columns(catalog: DataFrame) -> DataFrame:
    """Select the catalogue columns, setting cohort-specific ones to null for other cohorts."""
    masked_columns = {}
    for name in CATALOG_COLUMNS:
        applicable_cohorts = [
            cohort for cohort in COHORTS if name in SUMMARY_COLUMNS[cohort]
        ]
        if 0 < len(applicable_cohorts) < len(COHORTS):
            masked_columns[name] = when(
                col("cohort").isin(applicable_cohorts), col(name)
            )
    return catalog.withColumns(masked_columns).selectExpr(*CATALOG_COLUMNS)


def reseller_summary_columns(markets: Sequence[Market]) -> list[str]:
    """Return the article columns plus each market's new price, price change and discount."""

    def market_columns(suffix: str) -> list[str]:
        return [f"{market.reseller_column}_{suffix}" for market in markets]

    article_columns = [
        "sku",
        "season",
        "season_group",
        "eur_cost_price",
        "new_tm",
        "max_reduction",
    ]
    return [
        *article_columns,
        "target_cm",
        *market_columns("new"),
        "lnbx_new",
        *market_columns("diff"),
        *market_columns("disc"),
    ]


def reseller_detail_columns(markets: Sequence[Market]) -> list[str]:
    """Return the reseller summary columns plus the pricebook amount and margin floor columns."""
    floor_columns = [f"{market.reseller_column}_tgm_cap" for market in markets]
    return [*reseller_summary_columns(markets), *book_columns(markets), *floor_columns]


def round_double_columns(df: DataFrame) -> DataFrame:
    """Round all double columns to two decimals. For publishing only, not further calculation."""
    double_columns = [field.name for field in df.schema if field.dataType == DOUBLE]
    return with_many_columns(df, {name: round_cents(name) for name in double_columns})

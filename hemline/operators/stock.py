"""Prepare raw feeds for pricing: filter by scope and age, assign cohorts and add shared metrics."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    datediff,
    lit,
    lower,
    when,
)

from hemline.functions.choices import map_column_values, flag, is_not_in
from hemline.functions.dates import leading_date
from hemline.functions.numeric import nan_to_null, divide
from hemline.operators.relational import lookup_join
from hemline.rules import Rules, Scope
from hemline.seasons import (
    CARRYOVER,
    CARRYOVER_SEASON,
    OLD,
    SEASONAL_COHORTS,
    SeasonCalendar,
)


def seasonal_stock(
    products: DataFrame,
    rules: Rules,
    cohorts: Collection[str] = SEASONAL_COHORTS,
    run_date: Column | None = None,
) -> DataFrame:
    """Return the in-scope rows of the seasonal feed that belong to ``cohorts``.

    If given, ``run_date`` overrides the calendar's run date with a per-row value.
    """
    calendar = rules.calendar
    cohort_by_season = {
        code: cohort for cohort, code in calendar.season_codes().items()
    }
    calc_date = lit(calendar.run_date) if run_date is None else run_date
    return (
        products.filter(_in_cohorts(calendar, cohorts))
        .withColumn(
            "cohort", map_column_values("season", cohort_by_season, default=OLD)
        )
        .transform(in_scope, rules.scope, calc_date)
        .transform(with_measures)
    )


def carryover_stock(carryover: DataFrame, rules: Rules) -> DataFrame:
    """Return the in-scope rows of the carry-over feed as one cohort, regardless of season."""
    return (
        carryover.withColumn("cohort", lit(CARRYOVER))
        .transform(in_scope, rules.scope, lit(rules.calendar.run_date))
        .transform(with_measures)
    )


def _in_cohorts(calendar: SeasonCalendar, cohorts: Collection[str]) -> Column:
    """Express cohort membership as a filter on ``season`` to allow predicate pushdown."""
    codes = calendar.season_codes()
    if OLD not in cohorts:
        return col("season").isin(
            [code for cohort, code in codes.items() if cohort in cohorts]
        )
    excluded_codes = [code for cohort, code in codes.items() if cohort not in cohorts]
    return is_not_in("season", [calendar.future, CARRYOVER_SEASON, *excluded_codes])


def in_scope(feed: DataFrame, scope: Scope, run_date: Column) -> DataFrame:
    """Filter ``feed`` to ``scope``, parse ``publishing_date`` and add ``calc_date``.

    A filter on the parsed date can't be pushed down. Valid dates start with ``yyyy-MM-dd`` and so
    sort lexicographically, which lets a string comparison drop recent articles at the scan.
    """
    publishing_date = col("publishing_date")
    cutoff_date = date_sub(run_date, scope.min_age_days).cast("string")
    return (
        feed.filter(is_not_in("season_group", scope.excluded_groups))
        .filter(is_not_in("brand", scope.excluded_brands))
        .filter(publishing_date < cutoff_date)
        .withColumns(
            {"publishing_date": leading_date(publishing_date), "calc_date": run_date}
        )
        .filter(meets_min_age(publishing_date, col("calc_date"), scope))
    )


def meets_min_age(publishing_date: Column, run_date: Column, scope: Scope) -> Column:
    """Check whether an article has been online long enough to have meaningful sales data."""
    return datediff(run_date, publishing_date) > scope.min_age_days


def stock_value() -> Column:
    """Return the value of a feed row's stock at cost."""
    return nan_to_null(col("available_qty") * col("eur_cost_price"))


def gross_margin(price: Column) -> Column:
    """Return a feed row's gross margin as a fraction of ``price``."""
    return 1.0 - divide(col("eur_cost_price"), price)


def with_measures(feed: DataFrame) -> DataFrame:
    """Add stock value, sell-through (``actual_st``) and the margin at the current IM price.

    Sell-through is the fraction of an article's value that has been sold. The feed records the
    value sold as a negative warehouse movement.
    """
    movement = col("net_whs_value")
    return feed.withColumns(
        {
            "net_whs_value": coalesce(movement, lit(0.0)),
            "stock_on_hand": stock_value(),
            "actual_gm_im": gross_margin(col("pb_im")),
        }
    ).withColumn("actual_st", divide(-movement, col("stock_on_hand") - movement))


def with_brand_cluster(stock: DataFrame, reduced_brands: Collection[str]) -> DataFrame:
    """Label ``reduced_brands`` (case-insensitive) as ``reduced`` and all others as ``normal``."""
    is_reduced = lower("brand").isin([brand.lower() for brand in reduced_brands])
    return stock.withColumn("ff_brand_cluster", flag(is_reduced, "reduced", "normal"))


def with_protection(
    stock: DataFrame, protected_subcats: DataFrame, rules: Rules
) -> DataFrame:
    """Add the ``protected`` flag for each article's brand and subcategory, and its ideal margin.

    If lookup entries conflict, the protected one takes precedence. Both columns are informational
    for buyers and don't affect prices.
    """
    lookup = protected_subcats.groupBy("brand_subcat").agg(
        F.max("protected").alias("protected")
    )
    keyed = stock.withColumn(
        "brand_subcat", concat(lower("brand"), lower("subcat_merch"))
    )
    ideal_margin = when(col("protected"), rules.protected_ideal_margin).otherwise(
        rules.ideal_margin
    )
    joined = lookup_join(keyed, lookup, "brand_subcat").drop("brand_subcat")
    return joined.withColumn("ideal_tm", ideal_margin)


def sku_brands(feeds: DataFrame) -> DataFrame:
    """Return one lowercase ``brand`` per SKU, taking the maximum if feed rows conflict."""
    valid_rows = feeds.filter(col("sku").isNotNull())
    return valid_rows.groupBy("sku").agg(F.max(lower("brand")).alias("brand"))

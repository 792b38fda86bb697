"""Pipelines that turn input tables into margins, channel prices and reseller prices.

Each pipeline returns a lazy plan with all intermediate columns. Spark prunes the unused ones.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from hemline.operators.archive import archived_prices, previous_run
from hemline.operators.catalog import price_stock, to_catalog
from hemline.operators.margins import revise_carryover, revise_seasonal_margins
from hemline.operators.optional import ratchet_price
from hemline.operators.pricebooks import amounts_by_book
from hemline.operators.promotions import (
    promotion_terms,
    make_prefiltered_promotion_join,
    with_promotion_flags,
    with_promotions,
)
from hemline.operators.relational import colocated_join, union_all
from hemline.operators.resellers import (
    market_inputs,
    explode_markets,
    select_candidates,
    with_wide_prices,
)
from hemline.operators.screens import exceeds_broadcast_threshold
from hemline.operators.stock import (
    carryover_stock,
    seasonal_stock,
    with_brand_cluster,
    with_protection,
)
from hemline.rules import Market, Rules
from hemline.schemas import FEEDS
from hemline.seasons import CARRYOVER, COHORTS, IN_SEASON_COHORTS
from hemline.sources.tables import Tables
from hemline.sources.workspace import materialize


def feeds_for_cohorts(cohorts: Collection[str]) -> set[str]:
    """Return the names of the feeds that contain ``cohorts``."""
    return {"carryover" if cohort == CARRYOVER else "products" for cohort in cohorts}


def stock(tables: Tables, rules: Rules) -> DataFrame:
    """Return the priceable rows of both feeds."""
    tables.check(*FEEDS)
    return union_all(
        [
            seasonal_stock(tables["products"], rules),
            carryover_stock(tables["carryover"], rules),
        ]
    )


def compute_margins(
    tables: Tables,
    rules: Rules,
    cohorts: Collection[str] = COHORTS,
    step_percents: Sequence[int] = (),
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute new margins for the stock in ``cohorts``, scanning each required feed once.

    If ``step_percents`` is given, each row is revised once per ``step_percent``, with its step
    limit scaled to that percentage. ``preprocess`` is applied to each feed's stock before revision.
    """
    scenario_columns, step_scale = {}, 1.0
    if step_percents:
        scenario_columns = {"step_percent": explode(lit(list(step_percents)))}
        step_scale = col("step_percent") / 100.0
    margin_dfs = []
    if "products" in feeds_for_cohorts(cohorts):
        seasonal_df = preprocess(seasonal_stock(tables["products"], rules, cohorts))
        margin_dfs.append(
            revise_seasonal_margins(
                seasonal_df.withColumns(scenario_columns), rules, cohorts, step_scale
            )
        )
    if CARRYOVER in cohorts:
        carryover_df = preprocess(carryover_stock(tables["carryover"], rules))
        if rules.optional.price_ratchet:
            previous_prices = previous_run(
                tables["price_archive"], rules.calendar.run_date
            )
            carryover_df = ratchet_price(carryover_df, archived_prices(previous_prices))
        margin_dfs.append(
            revise_carryover(
                carryover_df.withColumns(scenario_columns), rules, step_scale
            )
        )
    return union_all(margin_dfs)


def margins_with_promotions(
    tables: Tables,
    rules: Rules,
    cohorts: Collection[str] = COHORTS,
    step_percents: Sequence[int] = (),
    promo_exclusions: DataFrame | None = None,
) -> DataFrame:
    """Compute margins and join each SKU's promotion terms, giving all the inputs for pricing.

    Terms that are too large to broadcast use a prefiltered join right after each feed is scanned.
    """
    tables.check(*feeds_for_cohorts(cohorts), "promos")
    terms = promotion_terms(tables["promos"], promo_exclusions)
    # If the size estimate is large, as it always is for a database source, materialize the terms
    # to get their actual size.
    if exceeds_broadcast_threshold(terms) and exceeds_broadcast_threshold(
        terms := materialize(terms)
    ):
        return compute_margins(
            tables,
            rules,
            cohorts,
            step_percents,
            make_prefiltered_promotion_join(terms),
        )
    return with_promotions(
        compute_margins(tables, rules, cohorts, step_percents), terms
    )


def margins_with_brand_labels(
    tables: Tables, rules: Rules, cohorts: Collection[str] = COHORTS
) -> DataFrame:
    """Compute margins and add their brand labels."""
    return with_brand_labels(
        compute_margins(tables, rules, cohorts), tables, rules, cohorts
    )


def with_brand_labels(
    df: DataFrame, tables: Tables, rules: Rules, cohorts: Collection[str]
) -> DataFrame:
    """Add the brand labels shown in the reports for ``cohorts``. They do not affect prices."""
    labelled_df = with_brand_cluster(df, rules.reduced_brands)
    if any(cohort in cohorts for cohort in IN_SEASON_COHORTS):
        labelled_df = with_protection(labelled_df, tables["protected_subcats"], rules)
    return labelled_df


def with_pricebook_snapshot(
    df: DataFrame,
    terms: DataFrame,
    pricebook: DataFrame,
    n_buckets: int,
    hot_skus: Sequence[str],
) -> DataFrame:
    """Join promotion ``terms`` and the amounts from a bucketed, wide-format ``pricebook``."""
    lookups = [pricebook, terms.repartition(n_buckets, "sku")]
    return with_promotion_flags(colocated_join(df, lookups, "sku", n_buckets, hot_skus))


def with_promotion_lists(df: DataFrame, tables: Tables) -> DataFrame:
    """Add each SKU's promotion terms and promotion-exclusion flag."""
    return with_promotions(
        df, promotion_terms(tables["promos"], tables["promo_exclusions"])
    )


def prices(
    tables: Tables, rules: Rules, step_percents: Sequence[int] = ()
) -> DataFrame:
    """Compute channel prices for all cohorts, including promotion SKUs."""
    return price_stock(
        margins_with_promotions(tables, rules, COHORTS, step_percents), rules
    )


def catalog(tables: Tables, rules: Rules) -> DataFrame:
    """Return the catalogue rows without annotation columns."""
    tables.check(*FEEDS, "promos", "brand_exclusions")
    return to_catalog(prices(tables, rules), tables["brand_exclusions"], rules)


def price_products(
    products: DataFrame,
    terms: DataFrame,
    rules: Rules,
    run_date: Column | None = None,
    hot_skus: Sequence = (),
) -> DataFrame:
    """Compute channel prices for rows with the seasonal feed's schema, keeping any extra columns.

    ``terms`` is the output of ``promotion_terms``. ``run_date`` optionally sets a per-row run date.
    """
    margins = revise_seasonal_margins(
        seasonal_stock(products, rules, run_date=run_date), rules
    )
    return price_stock(with_promotions(margins, terms, hot_skus), rules)


def get_reseller_candidates(tables: Tables, rules: Rules) -> DataFrame:
    """Return the articles that are offered to resellers."""
    reseller_terms = rules.resellers
    return select_candidates(
        margins_with_promotions(tables, rules, reseller_terms.cohorts), reseller_terms
    )


def reseller_inputs(
    tables: Tables, rules: Rules, markets: Sequence[Market]
) -> DataFrame:
    """Return the reseller candidates with the pricebook amounts and cost rates for ``markets``."""
    tables.check(
        *feeds_for_cohorts(rules.resellers.cohorts),
        "promos",
        "pricebooks",
        "variable_costs",
    )
    amounts = amounts_by_book(tables["pricebooks"], markets)
    margins = compute_margins(tables, rules, rules.resellers.cohorts)
    enriched_margins = with_promotions(
        margins, promotion_terms(tables["promos"], amounts=amounts)
    )
    return market_inputs(
        enriched_margins, tables["variable_costs"], rules.resellers, markets
    )


def reseller_prices(tables: Tables, rules: Rules) -> DataFrame:
    """Price the reseller candidates in every market, returning one wide row per candidate."""
    reseller_terms = rules.resellers
    return with_wide_prices(
        reseller_inputs(tables, rules, reseller_terms.markets), reseller_terms
    )


def market_rows(tables: Tables, rules: Rules, markets: Sequence[Market]) -> DataFrame:
    """Explode ``reseller_inputs`` into one row per candidate and market."""
    return explode_markets(reseller_inputs(tables, rules, markets), markets)

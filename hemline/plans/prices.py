"""Jobs that price the stock for the marketplace channels and for resellers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, when

from hemline.layouts import (
    select_catalog_columns,
    build_cohort_summary,
    reseller_summary_columns,
)
from hemline.operators.catalog import has_usable_margin, price_stock
from hemline.operators.channels import NEW_PRICES
from hemline.operators.exclusions import with_exclusion_flags
from hemline.operators.pricebooks import wide_pricebook
from hemline.operators.promotions import (
    exclude_promotions,
    promotion_terms,
    make_prefiltered_promotion_join,
)
from hemline.operators.relational import find_hot_keys
from hemline.operators.resellers import (
    is_offered,
    market_inputs,
    with_market_price,
    with_wide_prices,
)
from hemline.operators.stock import with_protection
from hemline.plans import repricing
from hemline.plans.intake import pricebook_snapshot
from hemline.plans.outputs import Outputs
from hemline.rules import DEFAULT_RULES, Rules
from hemline.schemas import FEEDS
from hemline.seasons import CARRYOVER, COHORTS, CURRENT, LAST, NEW, OLD
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import materialize


def price_catalog(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute new prices on all three channels for the whole catalogue.

    Promotion SKUs and articles without a current IM price are omitted. The price is 0 on any
    channel from which the brand is excluded.
    """
    tables = Tables(spark, inputs)
    tables.check(*FEEDS, "promos", "brand_exclusions", "protected_subcats")
    catalog = repricing.catalog(tables, rules)
    return select_catalog_columns(
        with_protection(catalog, tables["protected_subcats"], rules)
    )


def price_cohort(tables: Tables, rules: Rules, cohort: str) -> DataFrame:
    """Return one cohort's price summary, without promotion SKUs and before brand exclusions."""
    tables.check(*repricing.feeds_for_cohorts([cohort]), "promos", "promo_exclusions")
    exclusions = tables["promo_exclusions"]
    margins = repricing.margins_with_promotions(
        tables, rules, [cohort], promo_exclusions=exclusions
    )
    prices = price_stock(
        repricing.with_brand_labels(margins, tables, rules, [cohort]), rules
    )
    return build_cohort_summary(exclude_promotions(prices), cohort)


def price_new_season(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute new-season channel prices, with small markdowns where sell-through is behind plan."""
    return price_cohort(Tables(spark, inputs), rules, NEW)


def price_current_season(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute current-season channel prices, with markdowns where sell-through is behind plan."""
    return price_cohort(Tables(spark, inputs), rules, CURRENT)


def price_last_season(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute channel prices for last season's stock from its sell-through band."""
    return price_cohort(Tables(spark, inputs), rules, LAST)


def price_old_seasons(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute channel prices for older and unknown seasons from the deeper sell-through bands."""
    return price_cohort(Tables(spark, inputs), rules, OLD)


def price_carryover(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute channel prices for carry-over stock from its status and weeks of cover."""
    return price_cohort(Tables(spark, inputs), rules, CARRYOVER)


def channel_prices(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute channel prices for all in-scope articles, using the discount for promotion SKUs."""
    tables = Tables(spark, inputs)
    margins = repricing.margins_with_promotions(
        tables, rules, promo_exclusions=tables["promo_exclusions"]
    )
    return price_stock(margins, rules).select(
        "cohort",
        "sku",
        "in_promo",
        "promo_exc",
        "max_disc_b2b",
        "eur_cost_price",
        "pb_row1",
        "pb_im",
        "new_tm",
        *NEW_PRICES,
        "im_change",
    )


def promo_flags(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """All priceable stock with its value, flagged where it is in a promotion or barred from one.

    Stock that neither list can hold is recognised by a screen, and never meets the lists.
    """
    tables = Tables(spark, inputs)
    terms = materialize(promotion_terms(tables["promos"], tables["promo_exclusions"]))
    stock = repricing.stock(tables, rules).select(
        "cohort", "sku", "brand", "stock_on_hand"
    )
    flagged_stock = stock.transform(make_prefiltered_promotion_join(terms))
    return flagged_stock.select(*stock.columns, "in_promo", "promo_exc", "max_disc_b2b")


def promo_match_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each feed SKU's promotion and promotion-exclusion match counts and its discount."""
    tables = Tables(spark, inputs)
    skus = tables.feeds().filter(col("sku").isNotNull()).select("sku").distinct()
    return repricing.with_promotion_lists(skus, tables).select(
        "sku", "n_promo", "n_promo_exc", "in_promo", "promo_exc", "max_disc_b2b"
    )


def brand_exclusion_flags(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag the channels each article is excluded from, based on its brand and season rank."""
    tables = Tables(spark, inputs)
    stock = repricing.stock(tables, rules)
    return with_exclusion_flags(
        stock, tables["brand_exclusions"], rules.calendar
    ).select(
        "sku",
        "brand",
        "season",
        "last_season",
        "exc_tier_season",
        "key",
        "im_exc",
        "ce_exc",
        "xs_exc",
    )


def reseller_candidates(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the articles eligible for resellers, with their target contribution margin."""
    return repricing.get_reseller_candidates(Tables(spark, inputs), rules)


def reseller_market_prices(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the new reseller price and its inputs for each article and market."""
    market_df = repricing.market_rows(
        Tables(spark, inputs), rules, rules.resellers.markets
    )
    return with_market_price(market_df, rules.resellers).select(
        "sku",
        "market",
        "eur_cost_price",
        "target_cm",
        "max_reduction",
        "total",
        "ab_price",
        "retail_price",
        col("ab_tgm_cap").alias("tgm_cap"),
        "ab_new",
        "ab_diff",
        "ab_disc",
    )


def price_resellers(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute new reseller prices in wide format, one row per article.

    Each market has columns for the new price (``_new``), the reduction from the current price
    (``_diff``) and the discount on retail (``_disc``).
    """
    prices = repricing.reseller_prices(Tables(spark, inputs), rules)
    return prices.select(*reseller_summary_columns(rules.resellers.markets))


def price_resellers_from_snapshot(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Like ``price_resellers``, but use the run date's pricebook snapshot, creating it if missing.

    Once a run's prices are loaded into the pricebooks, a rerun against them would apply the
    markdown twice. The snapshot makes reruns idempotent and needs no aggregation or shuffle.
    """
    tables = Tables(spark, inputs)
    reseller_terms = rules.resellers
    tables.check(*FEEDS, "promos", "pricebooks", "variable_costs")
    snapshot = pricebook_snapshot(tables, Outputs.at(spark, output_dir), rules)
    pricebook = wide_pricebook(tables["pricebooks"], reseller_terms.markets)
    pricebook = (
        snapshot.read(pricebook.schema)
        if snapshot.stored_buckets()
        else snapshot.replace(pricebook)
    )
    n_buckets = snapshot.stored_buckets()
    margins = repricing.with_pricebook_snapshot(
        repricing.compute_margins(tables, rules, reseller_terms.cohorts),
        promotion_terms(tables["promos"]),
        pricebook,
        n_buckets,
        find_hot_keys(tables.feeds(), "sku", n_buckets),
    )
    candidates = market_inputs(
        margins, tables["variable_costs"], reseller_terms, reseller_terms.markets
    )
    return with_wide_prices(candidates, reseller_terms).select(
        *reseller_summary_columns(reseller_terms.markets)
    )


def sku_counts(rules: Rules) -> dict[str, Column]:
    """Build aggregate expressions that count the SKUs priced per cohort and for resellers.

    The expressions apply to margins joined with promotion terms.
    """
    is_priced = has_usable_margin(rules) & (col("in_promo") == "N")
    conditions = {cohort: is_priced & (col("cohort") == cohort) for cohort in COHORTS}
    conditions["resellers"] = is_offered(rules.resellers)
    return {
        name: count(when(condition, col("sku"))).alias(name)
        for name, condition in conditions.items()
    }


def write_with_counts(
    margins: DataFrame, rules: Rules, write: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, dict[str, int]]:
    """Call ``write`` on ``margins`` and return its result with the observed ``sku_counts``.

    ``write`` must run exactly one action with no shuffle. The metrics then come from the write
    tasks, which Spark counts once each regardless of retries.
    """
    count_exprs = sku_counts(rules)
    observation = Observation()
    written_df = write(margins.observe(observation, *count_exprs.values()))
    return written_df, {name: observation.get.get(name, 0) for name in count_exprs}


def cohort_sku_counts(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the SKU prices a run calculates for each cohort and for resellers."""
    margins = repricing.margins_with_promotions(Tables(spark, inputs), rules)
    counts = margins.agg(*sku_counts(rules).values())
    return counts.unpivot([], counts.columns, "cohort", "n_skus")

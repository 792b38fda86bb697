"""Jobs that publish a run: the price archive and the two report bundles."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hemline import layouts
from hemline.operators.archive import to_archive
from hemline.operators.catalog import price_stock, to_catalog
from hemline.operators.channels import NEW_PRICES
from hemline.operators.pricebooks import amounts_by_book
from hemline.operators.promotions import (
    exclude_promotions,
    promotion_terms,
    with_promotions,
)
from hemline.operators.relational import union_all
from hemline.operators.resellers import market_inputs, with_wide_prices
from hemline.plans import repricing
from hemline.plans.outputs import DETAIL, SUMMARY, Outputs
from hemline.rules import DEFAULT_RULES, Rules
from hemline.schemas import FEEDS, SCHEMAS
from hemline.seasons import COHORTS
from hemline.sources.datasets import Dataset, DatedDataset
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import run_concurrently, materialize

CATALOG = "all"
RESELLERS = "resellers"


def reseller_detail(
    margins: DataFrame, variable_costs: DataFrame, rules: Rules
) -> DataFrame:
    """Compute reseller prices, keeping the intermediate columns.

    ``margins`` must include promotion terms and pricebook amounts.
    """
    reseller_terms = rules.resellers
    candidates = market_inputs(
        margins, variable_costs, reseller_terms, reseller_terms.markets
    )
    columns = layouts.reseller_detail_columns(reseller_terms.markets)
    return with_wide_prices(candidates, reseller_terms).selectExpr(*columns)


def detail_bundle(margins: DataFrame, resellers: DataFrame) -> dict[str, DataFrame]:
    """Build the audit datasets with all input and intermediate columns, keeping promotion SKUs."""
    cohort_details = {
        name: _filter_cohort(margins, name).selectExpr(*layouts.DETAIL_COLUMNS[name])
        for name in COHORTS
    }
    return {**cohort_details, RESELLERS: resellers}


def upload_bundle(
    catalog: DataFrame, resellers: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    """Build the datasets the shops upload: the formatted catalogue and the reseller summary."""
    summary = resellers.selectExpr(
        *layouts.reseller_summary_columns(rules.resellers.markets)
    )
    return {CATALOG: catalog, RESELLERS: summary}


def cohort_summaries(prices: DataFrame) -> dict[str, DataFrame]:
    """Build each cohort's summary. These and the upload datasets form the summary bundle."""
    non_promo_prices = exclude_promotions(prices)
    return {
        name: layouts.build_cohort_summary(_filter_cohort(non_promo_prices, name), name)
        for name in COHORTS
    }


def _filter_cohort(df: DataFrame, cohort: str) -> DataFrame:
    return df.filter(col("cohort") == cohort)


def seed_archive(archive: DatedDataset, tables: Tables) -> None:
    """Copy missing runs, unmodified, from the input archive into the stored archive."""
    if "price_archive" in tables:
        input_archive = tables.verbatim("price_archive")
        archive.replace_dates(
            input_archive, archive.missing_dates(input_archive.select("calc_date"))
        )


def publish_price_archive(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write this run's channel prices to the stored archive and return the whole archive."""
    tables = Tables(spark, inputs)
    archive = Outputs.at(spark, output_dir).archive
    # Materialize so that range partitioning by SKU does not price the catalogue a second time.
    prices = materialize(to_archive(repricing.catalog(tables, rules)))
    seed_archive(archive, tables)
    archive.on(rules.calendar.run_date).replace(prices)
    return archive.read(SCHEMAS["price_archive"]).select("calc_date", *prices.columns)


def sku_history(outputs: Outputs, skus: Collection[str]) -> DataFrame:
    """Return the archived prices of a few SKUs, reading only the matching row groups per run."""
    return outputs.archive.read(SCHEMAS["price_archive"]).filter(col("sku").isin(*skus))


def publish_detail_report(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the audit bundle for the run date and return the cohorts' main calculation columns."""
    tables = Tables(spark, inputs)
    outputs = Outputs.at(spark, output_dir)
    run_date = rules.calendar.run_date
    margins, resellers = compute_margins_and_reseller_detail(tables, rules)
    bundle = detail_bundle(margins, resellers)
    written_bundle = write_bundle(
        spark, bundle, partial(outputs.report, DETAIL, run_date)
    )
    return union_all(written_bundle[cohort] for cohort in COHORTS).select(
        lit(run_date).alias("calc_date"),
        "cohort",
        "sku",
        "adjusted_date",
        "stock_on_hand",
        "actual_st",
        "actual_gm_im",
        "weeks_behind_st",
        "ideal_tm",
        "tm_reduction",
        "coverage",
        "calculated_tm",
        "max_reduction",
        "new_tm",
        "tm_diff",
    )


def publish_summary_report(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the summary bundle for the run date and return the main columns of its datasets."""
    tables = Tables(spark, inputs)
    outputs = Outputs.at(spark, output_dir)
    run_date = rules.calendar.run_date
    margins, resellers = compute_margins_and_reseller_detail(
        tables, rules, tables["promo_exclusions"]
    )
    prices = price_stock(margins, rules)
    catalog = layouts.select_catalog_columns(
        to_catalog(prices, tables["brand_exclusions"], rules)
    )
    bundle = upload_bundle(catalog, resellers, rules) | cohort_summaries(prices)
    written_bundle = write_bundle(
        spark, bundle, partial(outputs.report, SUMMARY, run_date)
    )
    labelled_dfs = (
        df.withColumn("dataset", lit(name)) for name, df in written_bundle.items()
    )
    return union_all(labelled_dfs).select(
        lit(run_date).alias("calc_date"),
        "dataset",
        "sku",
        "season",
        "eur_cost_price",
        "stock_on_hand",
        "new_tm",
        *NEW_PRICES,
        "im_change",
        "row1_ab_new",
    )


def compute_margins_and_reseller_detail(
    tables: Tables, rules: Rules, promo_exclusions: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the margins, materialized for reuse across a bundle, and the reseller detail."""
    tables.check(*FEEDS, "protected_subcats", "pricebooks", "variable_costs")
    amounts = amounts_by_book(tables["pricebooks"], rules.resellers.markets)
    terms = promotion_terms(tables["promos"], promo_exclusions, amounts)
    enriched_margins = with_promotions(
        repricing.margins_with_brand_labels(tables, rules), terms
    )
    margins = materialize(enriched_margins, "cohort")
    return margins, reseller_detail(margins, tables["variable_costs"], rules)


def write_bundle(
    spark: SparkSession,
    bundle: Mapping[str, DataFrame],
    get_target: Callable[[str], Dataset],
) -> dict[str, DataFrame]:
    """Write the datasets concurrently, each to ``get_target(name)``, and read them back."""
    writes = {
        name: partial(get_target(name).replace, df) for name, df in bundle.items()
    }
    return run_concurrently(spark, writes)

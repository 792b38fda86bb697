"""Jobs that update stored feeds and prices incrementally, without a full rerun."""

from __future__ import annotations

import operator
from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline_outer, lit

from hemline.functions.choices import first_match, record
from hemline.functions.numeric import nan_to_null, is_finite_positive
from hemline.operators.archive import previous_run, to_archive
from hemline.operators.barriers import filter_without_pushdown
from hemline.operators.changes import (
    VERSION_COLUMNS,
    apply_versions,
    as_versions,
    latest_per_sku,
    live,
    as_initial_versions,
)
from hemline.operators.channels import (
    ARCHIVED_PRICES,
    CHANNELS,
    NEW_PRICES,
    PRICE_TOLERANCE,
)
from hemline.operators.promotions import promotion_terms
from hemline.operators.relational import find_hot_keys, union_all
from hemline.plans import repricing
from hemline.rules import DEFAULT_RULES, Rules
from hemline.schemas import SCHEMAS
from hemline.sources.datasets import DatedDataset
from hemline.sources.exports import STATUS_ACCEPTED, parse_exports
from hemline.sources.merged import MergedTable
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import materialize, resolve_output_folder

PRICE_COLUMNS = ("cohort", "sku", "in_promo", "new_tm", *NEW_PRICES)


def merge_product_changes(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Merge changes into the stored ``product_feed``, seeded from ``products``, and return it.

    Changes may be late, duplicated or split across batches. ``change_id`` identifies the change
    that produced a row, if any. Each merge writes only its own batch; see ``MergedTable``.
    """
    tables = Tables(spark, inputs)
    changes = latest_per_sku(as_versions(tables["product_changes"]))
    location = resolve_output_folder(spark, output_dir) / "product_feed"
    feed = MergedTable(location, changes.schema, apply_versions)
    if not feed.exists():
        feed.add(as_initial_versions(tables["products"]))
    feed.add(changes)
    return live(feed.read()).select(*SCHEMAS["products"].names, "change_id")


def price_changes(changes: DataFrame, terms: DataFrame, rules: Rules) -> DataFrame:
    """Return one versioned price row for each SKU in ``changes``.

    A SKU gets a new price if its latest change is an upsert that is in scope, and a tombstone
    otherwise. An article that goes out of scope thus yields a ``deleted`` row, just like a delete.
    """
    latest_changes = latest_per_sku(as_versions(changes))
    prices = repricing.price_products(
        latest_changes.filter(~col("deleted")), terms, rules
    )
    tombstones = latest_changes.withColumn("deleted", lit(True)).select(
        "sku", *VERSION_COLUMNS
    )
    return latest_per_sku(
        union_all([prices.select(*PRICE_COLUMNS, *VERSION_COLUMNS), tombstones])
    )


def incremental_reprice(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reprice only the changed SKUs, merge them into the stored ``prices`` table and return it.

    The full seasonal feed is priced only if no prices are stored yet.
    """
    tables = Tables(spark, inputs)
    terms = promotion_terms(tables["promos"])
    price_updates = price_changes(tables["product_changes"], terms, rules)
    location = resolve_output_folder(spark, output_dir) / "prices"
    price_table = MergedTable(location, price_updates.schema, apply_versions)
    if not price_table.exists():
        hot_skus = find_hot_keys(tables["products"], "sku")
        initial_prices = repricing.price_products(
            tables["products"], terms, rules, hot_skus=hot_skus
        )
        price_table.add(as_initial_versions(initial_prices.select(*PRICE_COLUMNS)))
    price_table.add(price_updates)
    is_repriced = col("change_id").isNotNull()
    return live(price_table.read()).select(
        *PRICE_COLUMNS, is_repriced.alias("repriced")
    )


def backfill_pricing_runs(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Price past exports of the seasonal feed in one pass, each as of its export date.

    By default, only dates missing from ``backfill`` are priced, so an interrupted job can resume.
    Pass ``dates`` to price those instead, even if already stored. Returns all stored dates' rows.
    """
    tables = Tables(spark, inputs)
    lines = tables["export_lines"]
    backfill = DatedDataset(resolve_output_folder(spark, output_dir) / "backfill")
    target_dates = (
        backfill.missing_dates(lines.select("export_date")) if dates is None else dates
    )
    should_parse = (col("line_no") == 1) | col("export_date").isin(list(target_dates))
    parsed_df = parse_exports(lines.filter(should_parse)).drop("line")
    # Materialize so that the optimizer does not re-parse each line per filter on a feed column.
    products = materialize(
        filter_without_pushdown(parsed_df, col("status") == STATUS_ACCEPTED)
    )
    terms = promotion_terms(tables["promos"])
    prices = repricing.price_products(
        products, terms, rules, col("export_date")
    ).select("file_id", "line_no", "calc_date", *PRICE_COLUMNS)
    backfill.replace_dates(prices, target_dates)
    return backfill.read(prices.schema)


def price_delta(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two runs' archived prices and return the SKUs to add, update or withdraw.

    A single aggregation deduplicates and matches both sides, so there is only one shuffle.
    """
    renamed_df = new_df.withColumnsRenamed(dict(zip(ARCHIVED_PRICES, NEW_PRICES)))
    labelled_dfs = [
        old_df.withColumn("was", lit(True)),
        renamed_df.withColumn("is", lit(True)),
    ]
    columns = ("was", "is", *ARCHIVED_PRICES, *NEW_PRICES)
    price_pairs = [
        (col(channel.archived_price), col(channel.new_price)) for channel in CHANNELS
    ]
    change_conditions = [
        (old.isNull() != new.isNull())
        | (nan_to_null(F.abs(new - old)) > PRICE_TOLERANCE)
        for old, new in price_pairs
    ]
    actions = [
        (col("was").isNull(), "add"),
        (col("is").isNull(), "withdraw"),
        (reduce(operator.or_, change_conditions), "update"),
    ]
    return (
        union_all(labelled_dfs)
        .filter(col("sku").isNotNull())
        .groupBy("sku")
        .agg(*(F.max(name).alias(name) for name in columns))
        .select(
            "sku", first_match(actions).alias("action"), *ARCHIVED_PRICES, *NEW_PRICES
        )
        .filter(col("action").isNotNull())
    )


def price_upload_delta(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the prices that the shops must add, update or withdraw since the previous run."""
    tables = Tables(spark, inputs)
    previous_prices = previous_run(tables["price_archive"], rules.calendar.run_date)
    return price_delta(previous_prices, to_archive(repricing.catalog(tables, rules)))


def reseller_pricebook_updates(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the new or changed prices to load into the reseller pricebooks.

    Duplicate SKUs in the feeds use their maximum price. Only finite, positive prices are kept.
    """
    books = {
        market.reseller_column: market.reseller_book
        for market in rules.resellers.markets
    }
    entries = [
        record(book=book, amount=F.max(column), new_amount=F.max(f"{column}_new"))
        for column, book in books.items()
    ]
    new_amount = col("new_amount")
    return (
        repricing.reseller_prices(Tables(spark, inputs), rules)
        .filter(col("sku").isNotNull())
        .groupBy("sku")
        .agg(array(*entries).alias("entries"))
        .select("sku", inline_outer("entries"))
        .filter(is_finite_positive(new_amount) & ~new_amount.eqNullSafe(col("amount")))
        .select("book", "sku", "amount", "new_amount")
    )

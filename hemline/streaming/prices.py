"""Streaming jobs that update prices from product change events and pricebook rows.

The streams are stateless. Each micro-batch is aggregated independently and merged into a stored
table, so the result doesn't depend on batch order or batch boundaries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hemline.operators.changes import latest_per_sku, live
from hemline.operators.channels import NEW_PRICES
from hemline.operators.pricebooks import market_entries
from hemline.operators.promotions import promotion_terms
from hemline.plans.updates import price_changes
from hemline.rules import DEFAULT_RULES, Rules
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import materialize, resolve_output_folder
from hemline.streaming.runner import AVAILABLE_NOW, Pace, merge_stream_into_table


def stream_reprice_changes(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Reprice articles as change events arrive, keeping the latest prices in ``live_prices``.

    Promotions are snapshotted when the stream starts.
    """
    tables = Tables(spark, inputs)
    promo_terms = materialize(promotion_terms(tables["promos"]))
    reprice_fn = partial(price_changes, terms=promo_terms, rules=rules)
    changes = tables.stream("product_changes", pace.max_files)
    folder = resolve_output_folder(spark, output_dir) / "live_prices"
    return live(
        merge_stream_into_table(changes, reprice_fn, latest_per_sku, folder, pace)
    ).select(
        "sku", "change_id", "changed_at", "cohort", "in_promo", "new_tm", *NEW_PRICES
    )


def highest_amounts(entries: DataFrame) -> DataFrame:
    """Return the maximum amount per book and SKU, summing the source row counts in ``n_rows``."""
    return entries.groupBy("book", "sku").agg(
        F.max("amount").alias("amount"), F.sum("n_rows").alias("n_rows")
    )


def stream_pricebook_upsert(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the maximum amount seen per book and SKU into ``live_pricebooks``."""
    pricebooks = Tables(spark, inputs).stream("pricebooks", pace.max_files)
    entries = market_entries(pricebooks, rules.resellers.markets).withColumn(
        "n_rows", lit(1)
    )
    folder = resolve_output_folder(spark, output_dir) / "live_pricebooks"
    return merge_stream_into_table(
        entries, highest_amounts, highest_amounts, folder, pace
    )

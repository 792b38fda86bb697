"""Quality checks for both feeds: invalid rows, unpriced rows and ledger reconciliation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    size,
    when,
    zeroifnull,
)

from hemline.functions.choices import (
    first_match,
    flag,
    holds,
    matching_condition_names,
    is_not_in,
)
from hemline.functions.dates import leading_date
from hemline.operators.ledger import recent_movements
from hemline.operators.promotions import promotion_terms, with_promotions
from hemline.operators.relational import lookup_join, union_all
from hemline.operators.stock import gross_margin, meets_min_age, stock_value
from hemline.rules import DEFAULT_RULES, SEASON_GROUPS, Rules
from hemline.schemas import FEEDS, SCHEMAS
from hemline.seasons import CARRYOVER_SEASON
from hemline.sources.datasets import Dataset
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
)

CLEAN = "clean"
QUARANTINED = "quarantined"


def with_rule_violations(feeds_df: DataFrame) -> DataFrame:
    """Validate the rows of both feeds, adding ``broken_rules`` and ``verdict`` columns."""
    counts = [count_if(col("feed") == feed).alias(f"_in_{feed}") for feed in FEEDS]
    n_products = col("_in_products")
    n_carryover = col("_in_carryover")
    # Join back only the duplicate SKUs, which are usually few enough to broadcast.
    duplicates_df = materialize(
        feeds_df.groupBy("sku").agg(*counts).filter(n_products + n_carryover > 1)
    )
    n_same_feed = when(col("feed") == "products", n_products).otherwise(n_carryover)
    receipt_date = col("avg_ops_date")
    checks = {
        "null_sku": col("sku").isNull(),
        "repeated_sku": n_same_feed > 1,
        "in_both_feeds": (n_products > 0) & (n_carryover > 0),
        "bad_publishing_date": leading_date(col("publishing_date")).isNull(),
        "bad_quantity": ~holds(col("available_qty") >= 0),
        "bad_cost": ~holds(col("eur_cost_price") > 0),
        "bad_current_price": ~holds(col("pb_im") > 0),
        "bad_retail_price": ~holds(col("pb_row1") > 0),
        "unknown_group": is_not_in("season_group", SEASON_GROUPS),
        "bad_ops_date": receipt_date.isNotNull() & leading_date(receipt_date).isNull(),
    }
    return (
        lookup_join(feeds_df, duplicates_df, "sku")
        .withColumn("broken_rules", matching_condition_names(checks))
        .withColumn("verdict", flag(size("broken_rules") > 0, QUARANTINED, CLEAN))
        .drop("_in_products", "_in_carryover")
    )


def validate_feeds(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Split both feeds into clean and quarantined rows, and count violations by SKU and rule.

    Each full row is written exactly once to ``validated/<feed>/verdict=<clean|quarantined>``.
    """
    tables = Tables(spark, inputs)
    tables.check(*FEEDS)
    validated_df = with_rule_violations(tables.feeds())
    folder = resolve_output_folder(spark, output_dir)

    def write_feed(feed: str) -> DataFrame:
        feed_df = validated_df.filter(col("feed") == feed)
        written_df = Dataset(folder / "validated" / feed).replace(
            feed_df.select(*SCHEMAS[feed].names, "broken_rules", "verdict"),
            partitions=["verdict"],
        )
        return written_df.filter(col("verdict") == QUARANTINED).select(
            lit(feed).alias("feed"), "sku", explode("broken_rules").alias("rule")
        )

    violations_df = union_all(
        run_concurrently(
            spark, {feed: partial(write_feed, feed) for feed in FEEDS}
        ).values()
    )
    return violations_df.groupBy("feed", "sku", "rule").agg(count("*").alias("n_rows"))


def with_outcome(feeds_df: DataFrame, promos_df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``outcome``: 'priced', or the first reason the row is excluded from the catalogue."""
    calendar, scope = rules.calendar, rules.scope
    is_seasonal = col("feed") == "products"
    season = col("season")
    is_aged = is_seasonal & is_not_in(
        "season", [calendar.new.code, calendar.current.code]
    )
    publishing_date = col("_published")
    price = col("pb_im")
    reasons = [
        (is_seasonal & (season == calendar.future), "future_season"),
        (col("season_group").isin(*scope.excluded_groups), "restricted"),
        (col("brand").isin(*scope.excluded_brands), "excluded_brand"),
        (publishing_date.isNull(), "no_date"),
        (~meets_min_age(publishing_date, lit(calendar.run_date), scope), "too_new"),
        (is_seasonal & (season == CARRYOVER_SEASON), "carryover_season"),
        (col("in_promo") == "Y", "in_promo"),
        (~holds(price > 0), "no_current_price"),
        (is_aged & gross_margin(price).isNull(), "no_margin"),
    ]
    return (
        with_promotions(feeds_df, promotion_terms(promos_df))
        .withColumn("_published", leading_date(col("publishing_date")))
        .withColumn("outcome", first_match(reasons, default="priced"))
        .drop("_published")
    )


def unpriced_sku_reasons(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each feed row's stock value and outcome: 'priced' or the reason it was excluded."""
    tables = Tables(spark, inputs)
    return with_outcome(tables.feeds(), tables["promos"], rules).select(
        "feed", "sku", "brand", "outcome", stock_value().alias("stock_on_hand")
    )


def reconcile_carryover_movements(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute the carry-over feed's 30-day totals from the ledger and report the differences."""
    tables = Tables(spark, inputs)
    metrics = ("received", "returned", "sold")
    feed_totals_df = (
        tables["carryover"]
        .filter(col("sku").isNotNull())
        .groupBy("sku")
        .agg(*(F.max(zeroifnull(f"{name}_lm")).alias(f"{name}_lm") for name in metrics))
    )
    ledger_totals_df = recent_movements(tables["stock_moves"], rules.calendar.run_date)
    gaps = {f"{name}_gap": col(f"{name}_lm") - col(name) for name in metrics}
    totals_match = greatest(*(F.abs(gap) for gap in gaps)) == 0
    return (
        feed_totals_df.join(ledger_totals_df, "sku", "left")
        .fillna(0, subset=metrics)
        .withColumns(gaps)
        .select(
            "sku", *metrics, "mean_receipt_date", *gaps, totals_match.alias("agrees")
        )
    )

"""Quality checks for lookup tables: conflicting keys, orphan SKUs and unmatched exclusions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, lower

from hemline.functions.choices import map_column_values, first_match
from hemline.functions.text import loose
from hemline.operators.channels import CHANNELS
from hemline.operators.exclusions import exclusion_key, with_exclusion_key
from hemline.operators.relational import lookup_join, union_all
from hemline.operators.spreading import aggregate_by
from hemline.plans import repricing
from hemline.rules import DEFAULT_RULES, Rules
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import materialize

# (key column, value column) for each table where a duplicate key could affect the results.
KEYED_VALUES = {
    "promos": ("sku", "max_disc_b2b"),
    "variable_costs": ("price_column", "total"),
    "protected_subcats": ("brand_subcat", "protected"),
    "pricebooks": ("sku", "amount"),
}

# Tables that reference feed SKUs.
SKU_SOURCES = (
    "promos",
    "promo_exclusions",
    "pricebooks",
    "price_archive",
    "stock_moves",
)


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the duplicate keys in ``df``, flagging those with a conflicting ``value``."""
    value = col("value")
    n_values = col("n_values")
    return (
        aggregate_by(
            df.select(*keys, value),
            keys,
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_missing"),
            count_distinct(value).alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .filter(col("n_rows") > 1)
        .withColumn(
            "conflicting", (n_values > 1) | ((n_values == 1) & (col("n_missing") > 0))
        )
    )


def lookup_key_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report duplicate lookup keys. Pricing runs resolve conflicts by taking the maximum value."""
    tables = Tables(spark, inputs)
    entries_df = union_all(
        tables[name].withColumns(
            {
                "lookup": lit(name),
                "lookup_key": col(key),
                "value": col(value).cast("double"),
            }
        )
        for name, (key, value) in KEYED_VALUES.items()
    )
    keyed_df = entries_df.filter(col("lookup_key").isNotNull())
    return find_duplicate_keys(keyed_df, "lookup", "book", "lookup_key")


def find_unknown_skus(
    sources: Mapping[str, DataFrame], feeds_df: DataFrame
) -> DataFrame:
    """Return each source's SKUs that are missing from the feeds, with a likely match if any."""
    references_df = union_all(
        df.select(lit(name).alias("source"), "sku") for name, df in sources.items()
    )
    has_sku = col("sku").isNotNull()
    counts_df = (
        references_df.filter(has_sku)
        .groupBy("source", "sku")
        .agg(count("*").alias("n_rows"))
    )
    feed_skus_df = feeds_df.filter(has_sku).select("sku").distinct()
    normalized_sku = loose(col("sku"))
    candidates_df = feed_skus_df.groupBy(normalized_sku.alias("spelling")).agg(
        F.min("sku").alias("likely_sku")
    )
    orphans_df = counts_df.join(feed_skus_df, "sku", "left_anti").withColumn(
        "spelling", normalized_sku
    )
    return lookup_join(orphans_df, candidates_df, "spelling").select(
        "source", "sku", "n_rows", "likely_sku"
    )


def orphan_skus(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report SKUs in promotions, pricebooks, the archive or the ledger that are in neither feed."""
    tables = Tables(spark, inputs)
    return find_unknown_skus(
        {name: tables[name] for name in SKU_SOURCES}, tables.feeds()
    )


def count_exclusion_matches(
    exclusions_df: DataFrame, keyed_stock_df: DataFrame
) -> DataFrame:
    """Count the articles each exclusion matches, both as written and ignoring case and spaces."""
    brand, rank = col("brand"), col("season_rank")
    group_keys = [
        col("exc_tier_season").alias("season_rank"),
        lower(brand).alias("brand"),
    ]
    article_counts_df = materialize(keyed_stock_df.groupBy(*group_keys).count())

    def with_match_count(df: DataFrame, name: str, brand_expr: Column) -> DataFrame:
        join_key = exclusion_key(rank, brand_expr)
        counts_df = article_counts_df.groupBy(join_key.alias("key")).agg(
            F.sum("count").alias(name)
        )
        return lookup_join(df.withColumn("key", join_key), counts_df, "key").fillna(
            0, subset=[name]
        )

    statuses = [
        (brand.isNull() | rank.isNull() | col("tier").isNull(), "incomplete"),
        (col("channel").isNull(), "no_channel"),
        (col("n_matched") > 0, "active"),
        (col("n_loose") > 0, "misspelt"),
    ]
    return (
        exclusions_df.groupBy("brand", "season_rank", "tier")
        .agg(count("*").alias("n_copies"))
        .withColumn(
            "channel", map_column_values("tier", {ch.tier: ch.name for ch in CHANNELS})
        )
        .transform(with_match_count, "n_matched", brand)
        .transform(with_match_count, "n_loose", loose(brand))
        .withColumn("status", first_match(statuses, default="unused"))
        .select(
            "brand",
            "season_rank",
            "tier",
            "channel",
            "n_copies",
            "n_matched",
            "n_loose",
            "status",
        )
    )


def exclusion_rule_reach(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report how many articles each brand exclusion matches, and why some match none."""
    tables = Tables(spark, inputs)
    keyed_stock_df = with_exclusion_key(repricing.stock(tables, rules), rules.calendar)
    return count_exclusion_matches(tables["brand_exclusions"], keyed_stock_df)

"""Data quality checks for missing and outlier prices in the pricebooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    get,
    inline,
    size,
    sort_array,
    when,
)

from hemline.functions.choices import holds, record
from hemline.functions.numeric import divide_or_null
from hemline.operators.pricebooks import market_record, wide_pricebook
from hemline.operators.stock import sku_brands
from hemline.rules import DEFAULT_RULES, Market, Rules
from hemline.sources.tables import Inputs, Tables

# Minimum number of amounts needed to identify which one is the outlier.
MIN_AMOUNTS = 3


def count_listing_gaps(
    brands: DataFrame, wide_df: DataFrame, markets: Sequence[Market]
) -> DataFrame:
    """Count SKUs per brand and market by price coverage: reseller, retail, both or neither."""
    has_reseller = holds(col("ab_price") > 0)
    has_retail = holds(col("retail_price") > 0)
    return (
        brands.join(wide_df, "sku", "left")
        .select("brand", inline(array(*map(market_record, markets))))
        .groupBy("brand", "market")
        .agg(
            F.count("*").alias("n_skus"),
            count_if(has_reseller & has_retail).alias("n_both"),
            count_if(has_reseller & ~has_retail).alias("n_reseller_only"),
            count_if(~has_reseller & has_retail).alias("n_retail_only"),
            count_if(~has_reseller & ~has_retail).alias("n_neither"),
        )
    )


def pricebook_gaps(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report pricebook coverage gaps by brand. Gaps leave new reseller prices uncapped or null."""
    tables = Tables(spark, inputs)
    markets = rules.resellers.markets
    wide_df = wide_pricebook(tables["pricebooks"], markets)
    return count_listing_gaps(sku_brands(tables.feeds()), wide_df, markets)


def find_outlier_amounts(
    wide_df: DataFrame, markets: Sequence[Market], factor: float
) -> DataFrame:
    """Return amounts more than ``factor`` times above or below the SKU's median across markets.

    Amounts are compared in euros, separately for reseller and retail pricebooks. ``wide_df`` has
    one row per SKU, so computing the median needs no additional shuffle.
    """

    def build_price_struct(pricebook: str, col_name: str, fx_rate: float) -> Column:
        amount = when(col(col_name) > 0, col(col_name))
        return record(book=pricebook, amount=amount, eur_amount=amount / fx_rate)

    reseller_prices = [
        build_price_struct(m.reseller_book, m.reseller_column, m.fx) for m in markets
    ]
    retail_prices = [
        build_price_struct(m.retail_book, m.retail_column, m.fx) for m in markets
    ]
    count, ratio = size("euros"), col("ratio")
    median_low, median_high = (
        get("euros", (n / 2).cast("int")) for n in (count - 1, count)
    )
    return (
        wide_df.select(
            "sku",
            explode(array(array(*reseller_prices), array(*retail_prices))).alias(
                "books"
            ),
        )
        .withColumn("euros", sort_array(array_compact("books.eur_amount")))
        .withColumn(
            "median_eur", when(count >= MIN_AMOUNTS, (median_low + median_high) / 2.0)
        )
        .select("sku", inline("books"), "median_eur")
        .withColumn("ratio", divide_or_null(col("eur_amount"), col("median_eur")))
        .filter((ratio > factor) | (ratio < 1.0 / factor))
    )


def pricebook_outliers(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    factor: float = 4.0,
) -> DataFrame:
    """Report cross-market price outliers per SKU to catch decimal and currency errors."""
    markets = rules.resellers.markets
    wide_df = wide_pricebook(Tables(spark, inputs)["pricebooks"], markets)
    return find_outlier_amounts(wide_df, markets, factor)

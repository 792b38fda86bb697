"""Aggregate each market's reseller and retail pricebooks to one price per book and SKU."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from hemline.functions.choices import record
from hemline.rules import Market


def book_columns(markets: Sequence[Market]) -> dict[str, str]:
    """Map each wide pricebook column to its book name, reseller books first."""
    reseller_books = {
        market.reseller_column: market.reseller_book for market in markets
    }
    return reseller_books | {
        market.retail_column: market.retail_book for market in markets
    }


def market_entries(pricebooks: DataFrame, markets: Sequence[Market]) -> DataFrame:
    """Filter to rows with a non-null SKU in the given markets' books. Other books are not read."""
    books = book_columns(markets).values()
    return pricebooks.filter(col("book").isin(*books) & col("sku").isNotNull())


def amounts_by_book(pricebooks: DataFrame, markets: Sequence[Market]) -> DataFrame:
    """Return ``market_entries`` with each row's amount in the column for its book."""
    book, amount = col("book"), col("amount")
    amounts = (
        when(book == name, amount).alias(column)
        for column, name in book_columns(markets).items()
    )
    return market_entries(pricebooks, markets).select("sku", *amounts)


def wide_pricebook(pricebooks: DataFrame, markets: Sequence[Market]) -> DataFrame:
    """Pivot to one row per SKU with its maximum amount in each book, in a single aggregation."""
    max_amounts = (
        expr(f"max({column}) AS {column}") for column in book_columns(markets)
    )
    return amounts_by_book(pricebooks, markets).groupBy("sku").agg(*max_amounts)


def market_record(market: Market, **more: Column) -> Column:
    """Build a struct of one market's fields from a wide row, for unpivoting with ``F.inline``."""
    return record(
        market=market.name,
        fx=float(market.fx),
        ab_price=col(market.reseller_column),
        retail_price=col(market.retail_column),
        **more,
    )

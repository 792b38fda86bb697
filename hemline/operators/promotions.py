"""Which SKUs are in a promotion, at what discount, and which are barred from promotions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from hemline.functions.choices import flag
from hemline.operators.relational import lookup_join, union_all
from hemline.operators.screens import KeyBloomFilter

_FLAGS = {"n_promo": "in_promo", "n_promo_exc": "promo_exc"}


def promotion_terms(
    promos: DataFrame,
    promo_exclusions: DataFrame | None = None,
    amounts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per SKU with its promotion count and maximum B2B discount.

    If given, ``promo_exclusions`` adds an exclusion count and ``amounts`` adds the maximum of each
    pricebook amount. A single aggregation covers all inputs, so the stock is joined only once.
    """
    source_dfs = [promos.select("sku", "max_disc_b2b", lit(True).alias("promoted"))]
    count_exprs = [count("promoted").alias("n_promo")]
    if promo_exclusions is not None:
        source_dfs.append(promo_exclusions.select("sku", lit(True).alias("barred")))
        count_exprs.append(count("barred").alias("n_promo_exc"))
    numeric_cols = ["max_disc_b2b"]
    if amounts is not None:
        source_dfs.append(amounts)
        numeric_cols += [name for name in amounts.columns if name != "sku"]
    max_exprs = (expr(f"max({name}) AS {name}") for name in numeric_cols)
    return (
        union_all(source_dfs)
        .filter(col("sku").isNotNull())
        .groupBy("sku")
        .agg(*count_exprs, *max_exprs)
    )


def with_promotions(
    rows: DataFrame, terms: DataFrame, hot_skus: Sequence = ()
) -> DataFrame:
    """Join ``promotion_terms`` on SKU and add the ``in_promo`` and ``promo_exc`` flags."""
    return with_promotion_flags(lookup_join(rows, terms, "sku", hot=hot_skus))


def make_prefiltered_promotion_join(
    terms: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``with_promotions`` transform that shuffles only rows passing a SKU Bloom filter.

    Use this when ``terms`` is too large to broadcast but covers a small fraction of all SKUs.
    """
    bloom_filter = KeyBloomFilter.of(terms, "sku")
    if bloom_filter is None:
        return partial(with_promotions, terms=terms)
    return lambda rows: with_promotion_flags(bloom_filter.left_join(rows, terms))


def with_promotion_flags(rows: DataFrame) -> DataFrame:
    """Add flags to rows already joined to ``promotion_terms``. Unmatched SKUs get zero counts."""
    columns = {}
    for count_col in (name for name in rows.columns if name in _FLAGS):
        columns[count_col] = coalesce(count_col, lit(0))
        columns[_FLAGS[count_col]] = flag(col(count_col) > 0)
    return rows.withColumns(columns)


def exclude_promotions(rows: DataFrame) -> DataFrame:
    """Drop rows flagged ``in_promo``, which are priced by their promotion rather than this run."""
    return rows.filter(col("in_promo") == "N")

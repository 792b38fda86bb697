"""Elasticity of weekly sales with respect to the IM price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_pop, log, lower, var_pop, zeroifnull

from hemline.functions.dates import utc_day
from hemline.functions.numeric import divide_or_null
from hemline.operators.archive import archived_prices, join_nearby_runs
from hemline.operators.ledger import deduplicated_sales
from hemline.sources.tables import Inputs, Tables


def estimate_subcategory_elasticities(
    archive: DataFrame, ledger: DataFrame, products: DataFrame
) -> DataFrame:
    """Regress log weekly units on log price for each subcategory, with SKU fixed effects.

    Only within-SKU variation is used, since expensive and cheap products sell differently for
    reasons other than price. The slope needs only each SKU's variance and covariance, so it can be
    computed with plain aggregations.
    """
    day = utc_day(col("moved_at")).alias("day")
    weekly_units = (
        join_nearby_runs(
            deduplicated_sales(ledger, "sku", "qty", day), archive, range(7)
        )
        .groupBy("sku", "calc_date")
        .agg(F.sum("qty").alias("units"))
    )
    price = col("pb_im_arc")
    log_price = log(price)
    log_units = log(1.0 + zeroifnull("units"))
    n_obs = count("*")
    moments = (
        archived_prices(archive.filter(price > 0))
        .join(weekly_units, ["sku", "calc_date"], "left")
        .groupBy("sku")
        .agg(
            n_obs.alias("n_obs"),
            (covar_pop(log_price, log_units) * n_obs).alias("xy"),
            (var_pop(log_price) * n_obs).alias("xx"),
            (F.min(price) < F.max(price)).alias("price_varied"),
        )
        .filter("price_varied")
    )
    subcats = (
        products.groupBy("sku").agg(F.max(lower("subcat")).alias("subcat")).dropna()
    )
    return (
        moments.join(subcats, "sku")
        .groupBy("subcat")
        .agg(
            count("*").alias("n_skus"),
            F.sum("n_obs").alias("n_obs"),
            divide_or_null(F.sum("xy"), F.sum("xx")).alias("elasticity"),
        )
    )


def price_elasticity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the IM price elasticity of weekly sales for each subcategory."""
    tables = Tables(spark, inputs)
    return estimate_subcategory_elasticities(
        tables["price_archive"], tables["stock_moves"], tables["products"]
    )

"""Impute missing retail prices in the product feed from cost and brand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    percentile_approx,
    pmod,
    zeroifnull,
)

from hemline.functions.numeric import is_finite_positive
from hemline.functions.text import loose
from hemline.models.scores import ScoredPredictions
from hemline.operators.relational import lookup_join
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import materialize

_FOLDS = 10

# Smoothing weight: the global markup counts as this many rows for each brand.
_PRIOR_ROWS = 0.2


def estimate_retail(feeds: DataFrame) -> ScoredPredictions:
    """Estimate each row's retail price as its cost times its brand's typical markup.

    SKUs are hashed into folds and predicted out-of-fold, so a SKU's own price never leaks into its
    estimate and the reported error is a held-out error. Markups are per-fold medians, robust to
    outliers such as a misplaced decimal point, and shrink towards the global markup for small brands.
    """
    cost = col("eur_cost_price")
    retail = col("pb_row1")
    valid_rows = feeds.filter(col("sku").isNotNull() & (cost > 0)).withColumns(
        {"label": loose(col("brand")), "fold": pmod(F.hash("sku"), lit(_FOLDS))}
    )
    training_rows = valid_rows.filter(
        is_finite_positive(retail) & is_finite_positive(cost)
    )
    log_markup = log(retail) - log(cost)
    fold_stats = training_rows.groupBy("label", "fold").agg(
        count("*").alias("n"), percentile_approx(log_markup, 0.5).alias("markup")
    )
    other_folds = array_remove(lit(list(range(_FOLDS))), col("fold"))
    brand_stats = materialize(
        fold_stats.withColumn("fold", explode(other_folds))
        .groupBy("label", "fold")
        .agg(F.sum("n").alias("n"), F.sum(col("n") * col("markup")).alias("markups"))
    )
    # One row per fold, so safe to broadcast.
    priors = brand_stats.groupBy("fold").agg(
        (F.sum("markups") / F.sum("n")).alias("prior")
    )
    smoothed_sum = zeroifnull("markups") + _PRIOR_ROWS * zeroifnull("prior")
    estimate = cost * exp(smoothed_sum / (zeroifnull("n") + _PRIOR_ROWS))
    estimates = (
        lookup_join(valid_rows, brand_stats, "label", "fold")
        .join(broadcast(priors), "fold", "left")
        .select(
            "feed",
            "sku",
            "brand",
            "eur_cost_price",
            "pb_row1",
            estimate.alias("est_retail"),
        )
    )

    def median_relative_error(price: Column) -> Column:
        return percentile_approx(F.abs(price / retail - 1.0), 0.5)

    baseline_markup = exp(
        training_rows.agg(percentile_approx(log_markup, 0.5)).scalar()
    )
    scores = (
        estimates.filter(is_finite_positive(retail) & is_finite_positive(cost))
        .withColumn("baseline", cost * baseline_markup)
        .agg(
            count("*").alias("n_rows"),
            median_relative_error(col("est_retail")).alias("model_error"),
            median_relative_error(col("baseline")).alias("baseline_error"),
        )
    )
    return ScoredPredictions(estimates, scores.first().asDict())


def retail_price_imputation(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Estimate a retail price for each feed row, since a missing one makes its IM price null."""
    scored = estimate_retail(Tables(spark, inputs).feeds())
    return scored.report("retail_price_imputation", output_dir)

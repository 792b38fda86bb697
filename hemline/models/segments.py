"""Stock segmentation by sell-through, margin and value."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop

from hemline.functions.numeric import is_finite_positive
from hemline.plans import repricing
from hemline.rules import DEFAULT_RULES, Rules
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import materialize


def with_segment(stock: DataFrame, n_segments: int, seed: int = 1) -> DataFrame:
    """Drop rows with invalid features and cluster the rest by k-means on standardized features."""
    valid_stock = materialize(
        stock.filter(
            col("actual_st").between(0, 1) & col("actual_gm_im").between(-1, 1)
        )
        .filter(is_finite_positive(col("stock_on_hand")))
        .select("cohort", "sku", "actual_st", "actual_gm_im", "stock_on_hand")
    )
    features = [col("actual_st"), col("actual_gm_im"), log("stock_on_hand")]
    stats = valid_stock.agg(*(array(avg(c), stddev_pop(c)) for c in features)).first()
    z_scores = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    if not z_scores:
        return valid_stock.withColumn("segment", lit(0))
    features_df = valid_stock.withColumn("features", array_to_vector(array(*z_scores)))
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=50, tol=1e-2, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def sku_segments(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    n_segments: int = 6,
) -> DataFrame:
    """Segment stock by sell-through, margin and value, as a basis for defining new bands."""
    return with_segment(repricing.stock(Tables(spark, inputs), rules), n_segments)

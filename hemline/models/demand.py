"""Per-SKU demand forecasts for the coming weeks, evaluated on a holdout period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    sqrt,
    var_pop,
    zip_with,
)

from hemline.models.features import build_training_and_scoring_features
from hemline.models.scores import ScoredPredictions
from hemline.rules import DEFAULT_RULES, Rules
from hemline.sources.tables import Inputs, Tables

FORECAST_DAYS = 14
SLOW_SELLER_DAYS = 28

# The ``estimator`` reported in the metrics when there isn't enough training data to fit a model.
UNFITTED = "rate so far; no model could be fitted"

# Round predictions so they don't depend on the floating-point summation order across tasks.
_DECIMALS = 6


def forecast_units(
    ledger: DataFrame, archive: DataFrame, cutoff: date
) -> ScoredPredictions:
    """Forecast unit sales in the two weeks from ``cutoff`` for every SKU with prior sales.

    Fits a single ridge regression on log units across all SKUs and compares its error with a naive
    baseline that repeats the previous two weeks. If no SKU had sales as of two weeks before the
    cutoff, falls back to the historical sales rate and reports this in the metrics.
    """
    snapshots = build_training_and_scoring_features(
        ledger, archive, cutoff, FORECAST_DAYS
    )
    training_df, scoring_df = (snapshot.filter("has_sold") for snapshot in snapshots)
    if training_df.isEmpty():
        estimator = UNFITTED
        predictions = scoring_df.withColumn("prediction", col("unit_rate"))
    else:
        labelled_df = training_df.withColumn("label", log1p("actual_units"))
        model = LinearRegression(solver="normal", regParam=1e-3).fit(labelled_df)
        estimator = "ridge regression"
        predictions = model.transform(scoring_df)
    forecast = F.round(expm1(greatest("prediction", lit(0.0))), _DECIMALS)
    forecasts = predictions.select(
        "sku", "previous_units", "actual_units", forecast.alias("forecast_units")
    )

    def rmsle(prediction_col: str) -> Column:
        return sqrt(avg((log1p(prediction_col) - log1p("actual_units")) ** 2))

    metrics = forecasts.agg(
        count("*").alias("n_skus"),
        rmsle("forecast_units").alias("model_error"),
        rmsle("previous_units").alias("baseline_error"),
    )
    return ScoredPredictions(
        forecasts, {"estimator": estimator, **metrics.first().asDict()}
    )


def demand_forecast(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    cutoff: date | None = None,
) -> DataFrame:
    """Return each SKU's forecast and actual unit sales for the two weeks from ``cutoff``.

    ``cutoff`` defaults to two weeks before the run date, so the forecast can be backtested.
    """
    tables = Tables(spark, inputs)
    cutoff = cutoff or rules.calendar.run_date - timedelta(days=FORECAST_DAYS)
    scored = forecast_units(tables["stock_moves"], tables["price_archive"], cutoff)
    return scored.report("demand_forecast", output_dir)


def predict_no_sale_risk(
    ledger: DataFrame, archive: DataFrame, cutoff: date
) -> ScoredPredictions:
    """Predict the probability of no sales in the next four weeks for SKUs received before ``cutoff``.

    Fits a logistic regression, evaluated by ROC AUC and by mean squared error against the best
    constant baseline. If the training data doesn't contain both classes, falls back to a risk
    derived from the historical sales rate and reports this in the metrics.
    """
    snapshots = build_training_and_scoring_features(
        ledger, archive, cutoff, SLOW_SELLER_DAYS
    )
    is_unsold = col("actual_units") == 0
    label = col("label")
    training_df, scoring_df = (
        snapshot.filter("was_received").withColumn("label", is_unsold.cast("double"))
        for snapshot in snapshots
    )
    n_rows, n_unsold = training_df.agg(count("*"), count_if(is_unsold)).first()
    if n_unsold in (0, n_rows):
        # Probability of zero sales, assuming geometric demand at the SKU's historical rate.
        estimator = UNFITTED
        predictions = scoring_df.withColumn("risk", exp(-col("sale_rate")))
    else:
        model = LogisticRegression(regParam=1e-2, maxIter=25).fit(training_df)
        estimator = "logistic regression"
        predictions = scoring_df.withColumn("risk", _probability(model))
    predictions = predictions.withColumn("risk", F.round("risk", _DECIMALS))

    metrics = predictions.agg(
        count("*").alias("n_skus"),
        avg((col("risk") - label) ** 2).alias("squared_error"),
        var_pop(label).alias("constant_squared_error"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(predictions) if metrics["constant_squared_error"] else None
    risks = predictions.select("sku", is_unsold.alias("unsold"), "risk")
    return ScoredPredictions(
        risks, {"estimator": estimator, **metrics.asDict(), "area_under_roc": auc}
    )


def _probability(model: LogisticRegressionModel) -> Column:
    """Compute the positive-class probability directly from the model's coefficients.

    Avoids ``transform``, which sends the training summary to the executors. The summary references
    the SparkSession, which can't be serialized once any job has observed metrics in it.
    """
    weights = lit(model.coefficients.toArray().tolist())
    terms = zip_with(
        vector_to_array("features"), weights, lambda value, weight: value * weight
    )
    logit = aggregate(terms, lit(0.0), lambda acc, term: acc + term) + model.intercept
    return 1.0 / (1.0 + exp(-logit))


def slow_seller_risk(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    cutoff: date | None = None,
) -> DataFrame:
    """Return each stocked SKU's probability of no sales in the four weeks from ``cutoff``.

    ``cutoff`` defaults to four weeks before the run date, so the predictions can be backtested.
    """
    tables = Tables(spark, inputs)
    cutoff = cutoff or rules.calendar.run_date - timedelta(days=SLOW_SELLER_DAYS)
    scored = predict_no_sale_risk(
        tables["stock_moves"], tables["price_archive"], cutoff
    )
    return scored.report("slow_seller_risk", output_dir)

"""Test that models outperform their baselines on held-out data without data leakage."""

import json
import math
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from hemline.models.demand import UNFITTED, demand_forecast, slow_seller_risk
from hemline.models.retail_prices import retail_price_imputation
from hemline.models.segments import sku_segments
from hemline.statements import build_statement
from tests.support import (
    assert_same_rows,
    at,
    move,
    only,
    make_product,
    collect_rows,
    read_table_rows,
)

MOVES_SQL = f"({build_statement('move_units')})"

FORECAST_FACTS_SQL = f"""
    SELECT
        sku,
        sum(if(moved_on BETWEEN '2026-01-06' AND '2026-01-19', qty, 0))::BIGINT AS previous_units,
        sum(if(moved_on BETWEEN '2026-01-20' AND '2026-02-02', qty, 0))::BIGINT AS actual_units
    FROM {MOVES_SQL} WHERE kind = 'sale' GROUP BY sku HAVING min(moved_on) < '2026-01-20'
"""
RISK_FACTS_SQL = f"""
    SELECT sku, NOT bool_or(kind = 'sale' AND moved_on BETWEEN '2026-01-06' AND '2026-02-02') unsold
    FROM {MOVES_SQL} GROUP BY sku HAVING bool_or(kind = 'receipt' AND moved_on < '2026-01-06')
"""
RETAIL_FACTS_SQL = f"""
    SELECT feed, sku, brand, eur_cost_price, pb_row1 FROM ({build_statement("feed_rows")})
    WHERE sku IS NOT NULL AND eur_cost_price > 0
"""


def read_scores(output_dir, name):
    return json.loads(Path(output_dir, "scores", f"{name}.json").read_text())


def test_forecast_outperforms_previous_two_weeks_baseline(
    spark, typical_dir, output_dir
):
    result = demand_forecast(spark, typical_dir, output_dir).toPandas()

    def compute_rmsle(units):
        return math.sqrt(
            np.mean((np.log1p(units) - np.log1p(result.actual_units)) ** 2)
        )

    model_error = compute_rmsle(result.forecast_units)
    baseline_error = compute_rmsle(result.previous_units)
    assert model_error <= 0.92 * baseline_error
    expected = {
        "n_skus": len(result),
        "model_error": model_error,
        "baseline_error": baseline_error,
    }
    expected["estimator"] = "ridge regression"
    assert read_scores(output_dir, "demand_forecast") == pytest.approx(expected)


def test_slow_seller_risk_meets_auc_and_brier_score_thresholds(
    spark, typical_dir, output_dir
):
    result = slow_seller_risk(spark, typical_dir, output_dir).toPandas()
    n_unsold = result.unsold.sum()
    n_sold = (~result.unsold).sum()
    auc = (result.risk.rank()[result.unsold].mean() - (n_unsold + 1) / 2) / n_sold
    brier_score = np.mean((result.risk - result.unsold) ** 2)
    assert auc >= 0.75
    assert brier_score <= 0.9 * np.var(result.unsold)
    scores = read_scores(output_dir, "slow_seller_risk")
    assert scores["area_under_roc"] == pytest.approx(auc, abs=1e-3)
    assert scores["squared_error"] == pytest.approx(brier_score)


@pytest.mark.parametrize(
    ("job", "cutoff", "estimate"),
    [
        (demand_forecast, "2026-01-20", "forecast_units"),
        (slow_seller_risk, "2026-01-06", "risk"),
    ],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, small_dir, inputs, job, cutoff, estimate
):
    moves = [
        row for row in read_table_rows(small_dir, "stock_moves") if row["moved_at"]
    ]
    pre_cutoff_moves = [row for row in moves if row["moved_at"] < at(cutoff)]
    synthetic_sales = [
        move(-n, "sale", cutoff, sku=row["sku"], qty=9)
        for n, row in enumerate(moves, 1)
    ]
    archive = read_table_rows(small_dir, "price_archive")
    archive_at_cutoff = [
        row for row in archive if row["calc_date"] <= date.fromisoformat(cutoff)
    ]
    modified_dir = inputs(
        stock_moves=pre_cutoff_moves + synthetic_sales, price_archive=archive_at_cutoff
    )
    expected, actual = (
        collect_rows(job(spark, d).select("sku", estimate))
        for d in (small_dir, modified_dir)
    )
    assert_same_rows(actual, expected)


def test_models_without_history_fall_back_to_observed_rate_and_report_unfitted(
    spark, inputs, output_dir
):
    moves = [
        move(1, "receipt", "2026-01-01", qty=9),
        move(2, "sale", "2026-01-07", qty=2),
    ]
    data_dir = inputs(stock_moves=moves)
    forecast = only(demand_forecast(spark, data_dir, output_dir))
    assert forecast["forecast_units"] == pytest.approx(2 * 14 / 20)
    assert only(slow_seller_risk(spark, data_dir, output_dir))["risk"] == 1
    for name in ("demand_forecast", "slow_seller_risk"):
        assert read_scores(output_dir, name)["estimator"] == UNFITTED


@pytest.mark.parametrize("n_skus", [2, 49, 50])
def test_models_fit_regardless_of_training_set_size(spark, inputs, output_dir, n_skus):
    # Every second SKU stops selling after November.
    days = ["2025-11-20", "2025-12-05", "2025-12-20", "2026-01-10", "2026-01-25"]
    events = [(n, "receipt", "2025-11-04", 99) for n in range(n_skus)]
    events += [
        (n, "sale", day, 3) for n in range(n_skus) for day in days[: 5 if n % 2 else 1]
    ]
    moves = [
        move(i, kind, day, sku=str(n), qty=q)
        for i, (n, kind, day, q) in enumerate(events)
    ]
    data_dir = inputs(stock_moves=moves)
    risks = collect_rows(slow_seller_risk(spark, data_dir, output_dir).orderBy("risk"))
    assert [row["unsold"] for row in risks] == sorted(row["unsold"] for row in risks)
    assert len(collect_rows(demand_forecast(spark, data_dir, output_dir))) == n_skus
    assert (
        read_scores(output_dir, "slow_seller_risk")["estimator"]
        == "logistic regression"
    )
    assert read_scores(output_dir, "demand_forecast")["estimator"] == "ridge regression"


def test_slow_seller_risk_runs_in_session_with_observed_metrics(spark, small_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    risks = collect_rows(slow_seller_risk(session, small_dir))
    assert risks and all(0 <= row["risk"] <= 1 for row in risks)


@pytest.mark.parametrize("tables", ["small_dir", "typical_dir", "awkward_dir"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, request, tables):
    result = sku_segments(spark, request.getfixturevalue(tables)).toPandas()
    features = np.column_stack(
        [result.actual_st, result.actual_gm_im, np.log(result.stock_on_hand)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(6))
    centroids = np.array([features[result.segment == n].mean(axis=0) for n in range(6)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[result.index, result.segment].sum()
        <= 0.40 * (features**2).sum()
    )
    assert np.mean(squared_distances.argmin(axis=1) == result.segment) >= 0.95
    grouped_by_features = result.groupby(["actual_st", "actual_gm_im", "stock_on_hand"])
    assert grouped_by_features.segment.nunique().max() == 1


def test_skus_with_identical_features_share_a_segment(spark, inputs):
    rows = collect_rows(
        sku_segments(spark, inputs(products=[make_product(), make_product(sku="b")]))
    )
    assert [row["segment"] for row in rows] == [0, 0]


def test_brand_markups_outperform_global_markup_baseline(
    spark, typical_dir, output_dir
):
    labelled = (
        retail_price_imputation(spark, typical_dir, output_dir)
        .where("pb_row1 > 0")
        .toPandas()
    )

    def compute_median_relative_error(estimate):
        return np.median(np.abs(estimate / labelled.pb_row1 - 1))

    baseline_error = compute_median_relative_error(
        labelled.eur_cost_price * np.median(labelled.pb_row1 / labelled.eur_cost_price)
    )
    model_error = compute_median_relative_error(labelled.est_retail)
    assert model_error <= 0.6 * baseline_error
    expected = {
        "n_rows": len(labelled),
        "model_error": model_error,
        "baseline_error": baseline_error,
    }
    assert read_scores(output_dir, "retail_price_imputation") == pytest.approx(
        expected, rel=0.01
    )


def test_retail_price_imputation_has_no_target_leakage(spark, inputs):
    other_rows = [make_product(sku=f"other {n}", pb_row1=250.0) for n in range(30)]

    def get_estimates(target_price):
        target_rows = [
            make_product(pb_row1=target_price),
            make_product(pb_row1=target_price, brand="Unseen"),
        ]
        imputed_df = retail_price_imputation(
            spark, inputs(products=other_rows + target_rows)
        ).where("sku = 'a'")
        return [row["est_retail"] for row in collect_rows(imputed_df)]

    assert get_estimates(9000.0) == get_estimates(None) == pytest.approx([250, 250])

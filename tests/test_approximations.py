"""Tests that sketches and samples stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from math import isfinite
from statistics import mean

import pytest
from pyspark.sql.functions import desc

from hemline.analytics.impact import approx_price_change_quantiles
from hemline.analytics.trading import (
    approx_best_sellers,
    approx_selling_skus,
    estimate_distinct_skus_sold,
)
from hemline.quality.prices import price_review_sample, sample_skus
from tests.support import assert_same_rows, only, collect_rows, run_statement


@pytest.fixture(params=["typical_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_sales(data_dir):
    return [
        move
        for move in run_statement(data_dir, "counted_moves")
        if move["kind"] == "sale"
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    changes = defaultdict(list)
    for row in run_statement(data_dir, "price_catalog"):
        if (
            row["im_exc"] == "n"
            and row["im_change"] is not None
            and isfinite(row["im_change"])
        ):
            changes[row["calculation_group"]].append(row["im_change"])
    quantiles = collect_rows(approx_price_change_quantiles(spark, data_dir))
    assert Counter(row["calculation_group"] for row in quantiles) == dict.fromkeys(
        changes, 5
    )
    for row in quantiles:
        values = sorted(changes[row["calculation_group"]])
        assert row["n_rows"] == len(values)
        ranks = range(
            bisect_left(values, row["im_change"]),
            bisect_right(values, row["im_change"]),
        )
        rank_error = min(
            abs(rank + 1 - len(values) * row["pct"] / 100) for rank in ranks
        )
        assert rank_error <= 0.01 * len(values) + 1


def test_distinct_sku_estimates_are_within_five_percent(spark, data_dir):
    sold_skus = defaultdict(list)
    for sale in load_sales(data_dir):
        sold_skus[sale["week_start"], sale["channel"]].append(sale["sku"])
    estimates = collect_rows(approx_selling_skus(spark, data_dir))
    assert Counter((row["week_start"], row["channel"]) for row in estimates) == Counter(
        list(sold_skus)
    )
    for row in estimates:
        weekly_skus = [
            sold_skus[row["week_start"] - timedelta(weeks=n), row["channel"]]
            for n in range(4)
        ]
        assert row["n_sales"] == len(weekly_skus[0])
        assert row["skus_week"] == pytest.approx(
            len(set(weekly_skus[0])), rel=0.05, abs=2
        )
        assert row["skus_four_weeks"] == pytest.approx(
            len(set().union(*weekly_skus)), rel=0.05, abs=2
        )


def test_distinct_count_sketch_is_accurate_at_high_cardinality(spark):
    ledger_df = spark.range(500_000).selectExpr(
        "id AS move_id",
        "string(id) AS sku",
        "'sale' AS kind",
        "'IM' AS channel",
        "1 AS qty",
        "timestamp_seconds(0) AS moved_at",
    )
    assert only(estimate_distinct_skus_sold(ledger_df))[
        "skus_four_weeks"
    ] == pytest.approx(500_000, rel=0.02)


def test_best_sellers_have_at_least_two_percent_of_brand_sales(spark, data_dir):
    brand_by_sku = {
        row["sku"]: row["brand"] for row in run_statement(data_dir, "sku_brands")
    }
    sales = load_sales(data_dir)
    sales_by_brand = Counter(brand_by_sku.get(sale["sku"]) for sale in sales)
    sales_by_sku = Counter(
        (brand_by_sku.get(sale["sku"]), sale["sku"]) for sale in sales
    )
    expected = [
        {
            "brand": brand,
            "sku": sku,
            "brand_sales": sales_by_brand[brand],
            "est_sales": n,
        }
        for (brand, sku), n in sales_by_sku.items()
        if n * 50 >= sales_by_brand[brand]
    ]
    assert_same_rows(collect_rows(approx_best_sellers(spark, data_dir)), expected)


def test_review_sample_covers_all_strata_and_is_uniform(spark, data_dir):
    population = defaultdict(set)
    samples = defaultdict(list)
    relative_ranks = []
    for row in run_statement(data_dir, "price_catalog"):
        if row["sku"] is not None:
            population[row["calculation_group"]].add(row["sku"])
    for row in collect_rows(price_review_sample(spark, data_dir)):
        samples[row["calculation_group"]].append(row)
    assert samples.keys() == population.keys()
    for group, rows in samples.items():
        skus = sorted(population[group])
        sample_size = min(50, len(skus))
        assert sorted(row["draw"] for row in rows) == list(range(1, sample_size + 1))
        assert len({row["sku"] for row in rows}) == sample_size
        assert {(row["n_skus"], row["weight"]) for row in rows} == {
            (len(skus), len(skus) / sample_size)
        }
        relative_ranks += [(skus.index(row["sku"]) + 0.5) / len(skus) for row in rows]
    assert 0.4 < mean(relative_ranks) < 0.6


def test_sample_depends_on_seed_not_on_partitioning_or_order(spark):
    skus_df = spark.range(1000).selectExpr(
        "string(id % 2) AS heading", "string(id) AS sku"
    )
    repartitioned_df = (
        skus_df.union(skus_df).repartition(5).sortWithinPartitions(desc("sku"))
    )

    def collect_sample(df, seed):
        return sorted(map(tuple, sample_skus(df, "heading", 10, seed).collect()))

    assert (
        collect_sample(skus_df, seed=1)
        == collect_sample(repartitioned_df, seed=1)
        != collect_sample(skus_df, seed=2)
    )

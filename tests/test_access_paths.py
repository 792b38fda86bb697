"""Tests that scan and join optimizations reduce I/O and shuffle without changing results."""

import random
import re
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from hemline import DEFAULT_RULES, Tables
from hemline.cli import main
from hemline.operators.relational import colocated_join, find_hot_keys
from hemline.operators.screens import KeyBloomFilter
from hemline.plans import prices, repricing
from hemline.plans.outputs import Outputs
from hemline.plans.publishing import sku_history
from hemline.settings import apply_settings
from hemline.sources.bucketed import BucketedDataset
from hemline.sources.datasets import POINT_LOOKUP_OPTIONS
from hemline.sources.files import Location
from hemline.sources.keyed_log import KeyedLog
from hemline.sources.workspace import materialize
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    configured,
    get_query_plan,
    make_product,
    collect_rows,
    shuffled_rows,
    run_statement,
    work_done,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def run(rows):
    rows.write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("hot_sku", ["'7'", "NULL"])
def test_colocated_join_avoids_shuffling_buckets_and_splits_hot_key(
    spark, tmp_path, hot_sku
):
    amounts_df = spark.range(50_000).selectExpr("string(id) AS sku", "id * 2 AS amount")
    location = Location.of(spark, tmp_path / "buyer's 100% wide")
    BucketedDataset(location, key="sku", n_buckets=16).replace(amounts_df)
    # The reader takes the bucket count from the stored dataset, not from n_buckets.
    bucketed_df = BucketedDataset(location, key="sku", n_buckets=3).read(
        amounts_df.schema
    )
    flags_df = spark.range(0, 700, 7).selectExpr("string(id) AS sku", "true AS marked")
    sku_expr = f"if(id % 3 = 0, {hot_sku}, string(id)) AS sku"
    stock_df = spark.range(60_000, numPartitions=16).selectExpr("id", sku_expr)
    lookups = [bucketed_df, flags_df.repartition(16, "sku")]
    hot_keys = find_hot_keys(stock_df, "sku", 16)
    with configured(spark, NO_BROADCAST_CONF), shuffled_rows(spark) as stages:
        actual = collect_rows(colocated_join(stock_df, lookups, "sku", 16, hot_keys))
    rows_per_task = max(stages.values(), key=sum)
    assert 60_000 < sum(map(sum, stages.values())) < 60_300
    assert max(rows_per_task) < 0.07 * sum(rows_per_task)
    expected_df = stock_df.join(amounts_df, "sku", "left").join(flags_df, "sku", "left")
    assert_same_rows(
        actual, collect_rows(expected_df.select("id", "sku", "amount", "marked"))
    )
    assert not spark.catalog.listTables()


def test_stored_snapshot_is_unaffected_by_pricebook_changes(spark, inputs, output_dir):
    def compute_prices(amount):
        pricebooks = [
            {"book": book, "sku": "a", "amount": amount} for book in ("09AU_AB", "09AU")
        ]
        data_dir = inputs(products=[make_product()], pricebooks=pricebooks)
        with configured(spark, NO_BROADCAST_CONF):
            df = prices.price_resellers_from_snapshot(spark, data_dir, output_dir)
            assert "Bucketed: true" in get_query_plan(
                df
            ) and "pricebooks.parquet" not in get_query_plan(df)
            return collect_rows(df), run_statement(data_dir, "price_resellers")

    initial_prices, expected = compute_prices(300.0)
    assert_same_rows(initial_prices, expected)
    assert_same_rows(compute_prices(100.0)[0], expected)


def test_bloom_filter_join_shuffles_only_candidate_matches(spark):
    stock_df = spark.range(200_000).selectExpr(
        "id", "if(id % 5 = 1, NULL, string(id)) AS sku"
    )
    lookup_df = materialize(
        spark.range(0, 200_000, 20).selectExpr("string(id) AS sku", "id AS n")
    )
    bloom_filter = KeyBloomFilter.of(lookup_df, "sku")
    with configured(spark, NO_BROADCAST_CONF), shuffled_rows(spark) as stages:
        run(bloom_filter.left_join(stock_df, lookup_df))
    # Expect 10,000 matches from each side, plus under 1% false positives among the other keys.
    assert 20_000 <= sum(map(sum, stages.values())) < 21_500
    actual_df = bloom_filter.left_join(stock_df, lookup_df)
    expected_df = stock_df.join(lookup_df, "sku", "left")
    assert actual_df.count() == expected_df.count()
    assert actual_df.exceptAll(expected_df.select(actual_df.columns)).isEmpty()


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_write_counts_skus_without_extra_job(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    margins_df = materialize(
        repricing.margins_with_promotions(Tables(spark, data_dir), DEFAULT_RULES)
    )
    with work_done(spark) as metrics:
        _, counts = prices.write_with_counts(margins_df, DEFAULT_RULES, materialize)
    assert metrics["jobs"] == 1
    assert counts == {
        x["cohort"]: x["n_skus"] for x in run_statement(data_dir, "cohort_sku_counts")
    }


def test_predicate_pushdown_skips_files_of_recently_published_articles(spark, inputs):
    data_dir = inputs(products=[make_product(publishing_date="2026-01-19 23:59:59")])
    append_parquet_file(
        data_dir, "products", [make_product(publishing_date="2026-01-20")] * 500
    )
    stock_df = repricing.stock(Tables(spark, data_dir), DEFAULT_RULES)
    pushed_filters = re.findall(
        r"PushedFilters: .*LessThan\(publishing_date,2026-01-20\)",
        get_query_plan(stock_df),
    )
    assert len(pushed_filters) == 2
    with work_done(spark) as metrics:
        assert len(collect_rows(stock_df)) == 1
    assert metrics["rows_read"] == 1


@pytest.mark.parametrize("min_age_days", [-3, 0, 14, 400])
def test_string_pushdown_filter_keeps_all_dates_before_cutoff(
    spark, inputs, min_age_days
):
    rules = apply_settings(DEFAULT_RULES, {"scope": {"min_age_days": min_age_days}})
    cutoff = rules.calendar.run_date - timedelta(days=min_age_days)
    days = [date.min, date.max, *(cutoff + timedelta(days=n) for n in range(-2, 3))]
    suffixes = ("", " 00:00", "T23:59:59Z", "9", "\U0010ffff")
    valid_dates = {f"{day}{suffix}": day for day in days for suffix in suffixes}
    invalid_dates = [
        None,
        "",
        " 2020-01-01",
        "2020-1-1",
        "2020-02-30",
        "0000-01-01",
        "+2020-01-01",
    ]
    products = [
        make_product(sku=text, publishing_date=text)
        for text in [*valid_dates, *invalid_dates]
    ]
    actual = collect_rows(
        repricing.stock(Tables(spark, inputs(products=products)), rules)
    )
    assert {row["sku"] for row in actual} == {
        text for text, day in valid_dates.items() if day < cutoff
    }


def test_sku_history_skips_most_row_groups(spark, output_dir, monkeypatch, capsys):
    monkeypatch.setitem(POINT_LOOKUP_OPTIONS, "parquet.block.row.count.limit", "1000")
    outputs = Outputs.at(spark, output_dir)
    run_dates = [date(2026, 1, day) for day in (13, 20, 27)]
    prices_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'TBC', md5(string(id))) AS sku",
        *(f"double(id) AS pb_{channel}_arc" for channel in ("im", "ce", "xsln1")),
    )
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        history_df = prices_df.withColumn("calc_date", explode(lit(run_dates)))
        outputs.archive.replace_dates(history_df, run_dates[:2])
        outputs.archive.on(run_dates[2]).replace(prices_df)
    files = Path(output_dir).glob("archive/prices/calc_date=2026-01-27/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 6_000

    def query_history(sku):
        with work_done(spark) as metrics:
            history = collect_rows(sku_history(outputs, [sku]))
        return sorted(row["calc_date"] for row in history), metrics["rows_read"]

    sku = prices_df.filter("pb_im_arc = 1").first().sku
    actual_dates, rows_read = query_history(sku)
    assert actual_dates == run_dates and rows_read <= 3_000
    # This SKU is within the same row groups' min/max ranges, so only Bloom filters can skip them.
    assert query_history(f"{sku}x") == ([], 0)
    assert main(["history", sku, "--output", output_dir]) == 0
    assert f"{sku}\t2026-01-27\t1.0\t1.0\t1.0\n" in capsys.readouterr().out


def test_keyed_log_lookup_scan_stays_bounded_as_log_grows(spark, tmp_path):
    log = KeyedLog(
        Location.of(spark, tmp_path / "log"), spark.range(0).schema, "id", "id"
    )
    rng, rows_read = random.Random(2), []
    for start, end in ((0, 200_000), (200_000, 2_000_000)):
        log.append_new(spark.range(start, end, numPartitions=1))
        recent_ids = rng.sample(range(end - 20_000, end), 400)
        # Look up the recent IDs, plus the oldest ID and two that do not exist.
        keys_df = spark.range(1).select(
            explode(lit([*recent_ids, 0, -5, 1 << 60])).alias("id")
        )
        range_filter = log.range_of(keys_df)
        with work_done(spark) as metrics:
            id_counts = Counter(
                row["id"] for row in collect_rows(log.read().filter(range_filter))
            )
        assert all(id_counts[key] == 1 for key in [*recent_ids, 0])
        rows_read.append(metrics["rows_read"])
    assert max(rows_read) <= 60_000

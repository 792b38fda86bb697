"""Tests that loads, merges and backfills are idempotent and independent of input batching."""

from datetime import date
from pathlib import Path

import pytest
from hemline.plans.publishing import publish_price_archive
from hemline.plans.updates import (
    backfill_pricing_runs,
    incremental_reprice,
    merge_product_changes,
)
from tests.support import (
    assert_same_rows,
    change,
    make_product,
    collect_rows,
    run_statement,
    read_table_rows,
)


@pytest.mark.parametrize("job", [merge_product_changes, incremental_reprice])
def test_handles_out_of_order_and_duplicate_changes(
    spark, awkward_dir, inputs, output_dir, job
):
    static = {
        name: read_table_rows(awkward_dir, name) for name in ("products", "promos")
    }
    changes = read_table_rows(awkward_dir, "product_changes")
    for batch in (changes[::2], changes[1::2], changes[::3]):
        result_df = job(spark, inputs(product_changes=batch, **static), output_dir)
    assert_same_rows(collect_rows(result_df), run_statement(awkward_dir, job.__name__))


@pytest.mark.parametrize("job", [merge_product_changes, incremental_reprice])
def test_stale_upsert_does_not_undo_delete(spark, inputs, output_dir, job):
    deletion = change(1, "12:00", "delete")
    job(
        spark, inputs(products=[make_product()], product_changes=[deletion]), output_dir
    )
    assert job(
        spark, inputs(product_changes=[change(2, "11:00")]), output_dir
    ).isEmpty()


def test_incremental_merge_writes_only_changed_rows(spark, inputs, output_dir):
    products = [make_product(sku=f"s{n}") for n in range(100)]
    for n in range(3):
        changes = [change(n, "09:00", sku=f"s{n}")]
        data_dir = inputs(products=products, product_changes=changes)
        merged_df = merge_product_changes(spark, data_dir, output_dir)
    assert merged_df.count() == 100
    assert spark.read.parquet(f"{output_dir}/product_feed/*").count() == 103


def test_backfill_fills_missing_dates_and_overwrites_requested_dates(
    spark, small_dir, output_dir
):
    first, last = date(2026, 1, 13), date(2026, 1, 27)

    def list_partition_files(day):
        return set(Path(output_dir, "backfill", f"calc_date={day}").glob("*.parquet"))

    expected = run_statement(small_dir, "backfill_pricing_runs")
    partial_df = backfill_pricing_runs(spark, small_dir, output_dir, dates=[first])
    assert_same_rows(
        collect_rows(partial_df), [row for row in expected if row["calc_date"] == first]
    )

    first_files = list_partition_files(first)
    assert_same_rows(
        collect_rows(backfill_pricing_runs(spark, small_dir, output_dir)), expected
    )
    last_files = list_partition_files(last)
    rerun_df = backfill_pricing_runs(spark, small_dir, output_dir, dates=[last])
    assert_same_rows(collect_rows(rerun_df), expected)
    assert list_partition_files(first) == first_files
    assert list_partition_files(last).isdisjoint(last_files)


def test_publish_price_archive_is_idempotent(spark, small_dir, output_dir):
    publish_price_archive(spark, small_dir, output_dir)
    actual = collect_rows(publish_price_archive(spark, small_dir, output_dir))
    assert_same_rows(actual, run_statement(small_dir, "publish_price_archive"))

"""Test that query plans scale to large and skewed tables."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, spark_partition_id, when

from hemline import DEFAULT_RULES, Tables
from hemline.layouts import SUMMARY_COLUMNS, build_cohort_summary, round_double_columns
from hemline.operators.pricebooks import wide_pricebook
from hemline.operators.relational import lookup_join
from hemline.operators.running_totals import with_prior_totals
from hemline.plans import repricing
from hemline.plans.margins import last_season_margins
from hemline.plans.prices import price_catalog, price_resellers
from hemline.plans.updates import incremental_reprice
from hemline.plans.weekly import weekly_pricing_run
from hemline.quality.prices import price_review_sample, top_stock_preview
from hemline.rules import MARKETS
from hemline.sources.exports import parse_exports
from hemline.sources.files import FILE_SIZE_OPTIONS
from hemline.streaming.ledger import (
    stream_daily_trading,
    stream_return_matching,
    stream_stock_balances,
)
from tests.support import (
    assert_same_rows,
    change,
    configured,
    frame,
    move,
    get_query_plan,
    make_product,
    collect_rows,
    shuffled_rows,
    run_statement,
    write_tables,
)

# Lower the thresholds so that a few megabytes of data simulate terabyte-scale execution.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
# Read one small file per task and broadcast only the fixed-size tables.
END_TO_END_CONF = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.autoBroadcastJoinThreshold": "4k",
}
N_SKEWED_ROWS = 60_000

# Maximum bytecode size of a method that the JVM will JIT-compile.
JIT_LIMIT = 8000


def test_catalog_scans_each_table_once_and_shuffles_only_lookups(spark, small_dir):
    plan = get_query_plan(price_catalog(spark, small_dir))
    scans = Counter(re.findall(r"Location: .*/(\w+)\.parquet", plan))
    assert list(scans.values()) == [1] * 5
    assert plan.count("hashpartitioning") == 3


def test_reseller_pricing_joins_on_sku_once(spark, small_dir):
    with configured(spark, LARGE_SCALE_CONF):
        assert (
            get_query_plan(price_resellers(spark, small_dir)).count("hashpartitioning")
            == 3
        )


def test_cohort_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(last_season_margins(spark, small_dir))
    assert "EqualTo(season,SS25)" in plan
    assert "private_high" not in plan


def test_pricebook_pivot_uses_one_shuffle(spark, small_dir):
    plan = get_query_plan(
        wide_pricebook(Tables(spark, small_dir)["pricebooks"], MARKETS)
    )
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize("job", [top_stock_preview, price_review_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(job(spark, small_dir))
    )


def test_codegen_methods_stay_below_jit_limit(spark, small_dir):
    tables = Tables(spark, small_dir)
    with configured(spark, {"spark.sql.adaptive.enabled": "false", **LARGE_SCALE_CONF}):
        for df in (
            repricing.margins_with_brand_labels(tables, DEFAULT_RULES),
            round_double_columns(price_catalog(spark, small_dir)),
            round_double_columns(price_resellers(spark, small_dir)),
            parse_exports(tables["export_lines"]),
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
            )
            assert max(map(int, method_sizes)) < JIT_LIMIT


@pytest.mark.parametrize("hot_key", ["'best seller'", "NULL"])
def test_every_lookup_join_splits_skewed_partitions(spark, hot_key):
    sku_expr = f"if(id % 3 = 0, {hot_key}, string(id)) AS sku"
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        sku_expr, "sha2(string(id), 256) AS filler"
    )
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = skewed_df
        for name in ("first", "second"):
            lookup_df = skewed_df.groupBy("sku").agg(count("*").alias(name))
            joined_df = lookup_join(joined_df, lookup_df, "sku")
        result_df = joined_df.withColumn("task", spark_partition_id())
        rows_per_task = Counter(row.task for row in result_df.collect())
    assert rows_per_task.total() == 90_000
    assert max(rows_per_task.values()) < 9_000
    assert get_query_plan(result_df, "simple").count("skew=true") == 2


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(40_000, numPartitions=16).withColumns(
        {name: col("id") * 0 for name in SUMMARY_COLUMNS["old"]}
    )
    with configured(spark, LARGE_SCALE_CONF):
        partition_ids = (
            build_cohort_summary(duplicates_df, "old")
            .select(spark_partition_id())
            .collect()
        )
    assert max(Counter(partition_ids).values()) <= 10_000


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write tables where a third of products are identical and a third of moves return one sale."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("skewed"),
        products=[make_product()],
        product_changes=[change(n, "09:00", sku=str(n)) for n in range(5000)],
        promos=[{"sku": str(n)} for n in range(5000)],
        pricebooks=[{"book": "09GB", "sku": "a", "amount": 1.0}],
        stock_moves=[move(0, "sale", "2026-01-01")],
    )
    is_hot_key = col("id") % 3 == 0
    row_id = col("id")
    column_overrides = {
        "products": {
            "sku": when(is_hot_key, "a").otherwise(row_id.cast("string")),
            "available_qty": when(is_hot_key, 8).otherwise(row_id),
        },
        "stock_moves": {
            "move_id": row_id + 1,
            "kind": when(is_hot_key, "return").otherwise("sale"),
            "sale_id": when(is_hot_key, row_id * 0),
        },
    }
    for name, columns in column_overrides.items():
        seed_df = broadcast(Tables(spark, data_dir)[name])
        df = (
            spark.range(N_SKEWED_ROWS, numPartitions=16)
            .join(seed_df)
            .withColumns(columns)
        )
        df.drop("id").write.mode("append").parquet(f"{data_dir}/{name}.parquet")
    return data_dir


@pytest.mark.parametrize(
    "job", [weekly_pricing_run, incremental_reprice, stream_return_matching]
)
def test_shuffle_reads_are_balanced_on_skewed_input(
    spark, skewed_dir, monkeypatch, record_property, job
):
    monkeypatch.setitem(FILE_SIZE_OPTIONS, "maxRecordsPerFile", "3000")
    with configured(spark, LARGE_SCALE_CONF | END_TO_END_CONF), shuffled_rows(
        spark
    ) as stages:
        job(spark, skewed_dir).write.format("noop").mode("overwrite").save()
    large_stages = [
        rows_per_task
        for rows_per_task in stages.values()
        if sum(rows_per_task) >= N_SKEWED_ROWS // 4
    ]
    max_task_share = max(
        max(rows_per_task) / sum(rows_per_task) for rows_per_task in large_stages
    )
    record_property("busiest_task_share", max_task_share)
    assert max_task_share < 0.2


@pytest.mark.parametrize("job", [stream_stock_balances, stream_daily_trading])
def test_duplicate_moves_are_combined_before_shuffle(
    spark, inputs, record_property, job
):
    data_dir = inputs(stock_moves=[move(0, "sale", "2026-01-01", qty=1)])
    seed_df = broadcast(Tables(spark, data_dir)["stock_moves"])
    moves_df = spark.range(N_SKEWED_ROWS, numPartitions=16).join(seed_df)
    moves_df = moves_df.withColumn("move_id", F.expr("if(id % 3 = 0, 0, id)")).drop(
        "id"
    )
    moves_df.write.mode("append").parquet(f"{data_dir}/stock_moves.parquet")
    with shuffled_rows(spark) as stages:
        (totals,) = collect_rows(job(spark, data_dir))
    assert totals["sold"] == 1 + N_SKEWED_ROWS * 2 // 3
    rows_per_task = max(stages.values(), key=sum)
    record_property("busiest_task_share", max(rows_per_task) / sum(rows_per_task))
    assert max(rows_per_task) < 0.2 * sum(rows_per_task)


@pytest.mark.parametrize(
    "sku", ["string(id % 5000)", "if(id % 3 = 0, '0', string(id % 5000))"]
)
def test_daily_trading_shuffles_moves_twice_and_splits_hot_keys(spark, inputs, sku):
    products = [make_product(sku=str(n), brand=f"brand {n % 2}") for n in range(5000)]
    data_dir = inputs(products=products, stock_moves=[move(-1, "sale", "2026-01-01")])
    seed_df = broadcast(Tables(spark, data_dir)["stock_moves"])
    column_exprs = {
        "move_id": "id",
        "sku": sku,
        "moved_at": "timestampadd(DAY, id div 5000, moved_at)",
    }
    moves_df = spark.range(N_SKEWED_ROWS, numPartitions=16).join(seed_df)
    moves_df = moves_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    moves_df.drop("id").write.mode("append").parquet(f"{data_dir}/stock_moves.parquet")
    with configured(spark, LARGE_SCALE_CONF), shuffled_rows(spark) as stages:
        actual = collect_rows(stream_daily_trading(spark, data_dir))
    assert_same_rows(actual, run_statement(data_dir, "stream_daily_trading"))
    assert sum(map(sum, stages.values())) < 2.5 * N_SKEWED_ROWS
    assert max(map(max, stages.values())) < 0.2 * N_SKEWED_ROWS


@pytest.mark.parametrize("keys", [["sku"], []])
def test_running_totals_accumulate_across_range_partitions(spark, keys):
    rng = random.Random(1)
    skus = ["best seller"] * 40 + [None] * 30 + [f"s{n}" for n in range(30)]
    rows = [
        {"sku": rng.choice(skus), "n": n, "qty": rng.randrange(9)}
        for n in range(20_000)
    ]
    with configured(spark, LARGE_SCALE_CONF):
        source_df = frame(spark, "sku string, n int, qty bigint", rows)
        totals_df = with_prior_totals(source_df, keys, [desc("n")], {"before": "qty"})
        assert len(totals_df.inputFiles()) > 8
        actual = {row["n"]: row["before"] for row in collect_rows(totals_df)}
    running_totals, expected = Counter(), {}
    for row in reversed(rows):
        group_key = row["sku"] if keys else None
        expected[row["n"]] = running_totals[group_key]
        running_totals[group_key] += row["qty"]
    assert actual == expected

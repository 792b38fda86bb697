"""Tests that larger inputs increase task count rather than task size, without changing results."""

import random

import pytest
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from hemline import Tables
from hemline.analytics.inventory import stockout_periods
from hemline.analytics.selling_times import time_to_sell_curves
from hemline.analytics.trading import late_move_restatement
from hemline.models.demand import demand_forecast
from hemline.models.markdown_effect import markdown_causal_effect, build_weekly_panel
from hemline.models.markdown_plan import optimal_markdown_plan
from hemline.operators.archive import weekly_price_changes
from hemline.quality.lookups import lookup_key_conflicts
from tests.support import (
    assert_same_rows,
    configured,
    move,
    make_product,
    collect_rows,
    shuffled_rows,
    run_statement,
    work_done,
    write_tables,
)

N_ROWS = 30_000
# Too few shuffle partitions for the input, with a target of about 1,000 rows per task.
UNDERPARTITIONED_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "250k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write large, skewed input tables and return their directory.

    One SKU accounts for a third of the stock moves and pricebook entries. Another third of the
    moves are duplicates.
    """
    data_dir = write_tables(
        tmp_path_factory.mktemp("large"),
        products=[make_product(sku=str(n)) for n in range(200)],
        stock_moves=[move(0, "sale", "2026-01-01")],
    )
    ids_df = spark.range(N_ROWS, numPartitions=4)
    moves = ids_df.selectExpr("if(id % 3 = 1, 1, id) AS id").join(
        broadcast(Tables(spark, data_dir)["stock_moves"])
    )
    move_exprs = {
        "move_id": "id + 1",
        "sku": "string(if(id % 3 = 0, 0, id % 200))",
        "kind": "if(id % 7 = 0, 'receipt', 'sale')",
        "qty": "if(id % 7 = 0, 18, 1 + id % 5)",
        "moved_at": "moved_at + make_dt_interval(int(id div 2800 * 4 - 12))",
        "booked_at": "booked_at + make_dt_interval(int(id div 700 - 11))",
    }
    tables = {
        "stock_moves": moves.withColumns(
            {k: expr(v) for k, v in move_exprs.items()}
        ).drop("id"),
        "pricebooks": ids_df.selectExpr(
            "'09GB' AS book",
            "if(id % 3 = 0, 'a', md5(string(id div 3))) AS sku",
            "if(id % 11 = 0, NULL, double(id div 2 % 4)) AS amount",
        ),
        "price_archive": ids_df.filter("id < 6000").selectExpr(
            "string(id div 3) AS sku",
            "date_add(date'2026-01-06', int(id % 3 * 7)) AS calc_date",
            "double(250 + id div 3 - id % 3 * (id div 3 % 2) * 20) AS pb_im_arc",
        ),
    }
    for name, df in tables.items():
        aligned_df = (
            Tables(spark, data_dir)[name]
            .limit(0)
            .unionByName(df, allowMissingColumns=True)
        )
        aligned_df.write.mode("append").parquet(f"{data_dir}/{name}.parquet")
    return data_dir


def run_underpartitioned(spark, job, data_dir):
    """Run the job and return its rows and the maximum shuffle rows read by any one task."""
    with configured(spark, UNDERPARTITIONED_CONF), shuffled_rows(spark) as stages:
        rows = collect_rows(job(spark, data_dir))
    assert rows
    return rows, max(map(max, stages.values()))


def test_lookup_key_conflicts_has_bounded_task_size(spark, large_dir):
    rows, max_task_rows = run_underpartitioned(spark, lookup_key_conflicts, large_dir)
    assert_same_rows(rows, run_statement(large_dir, "lookup_key_conflicts"))
    assert max_task_rows < N_ROWS / 10


def test_late_move_restatement_has_bounded_task_size(spark, large_dir):
    rows, max_task_rows = run_underpartitioned(spark, late_move_restatement, large_dir)
    assert_same_rows(rows, collect_rows(late_move_restatement(spark, large_dir)))
    assert max_task_rows < N_ROWS / 10


def test_stockout_periods_has_bounded_task_size(spark, large_dir):
    rows, max_task_rows = run_underpartitioned(spark, stockout_periods, large_dir)
    assert_same_rows(rows, collect_rows(stockout_periods(spark, large_dir)))
    assert max_task_rows < N_ROWS / 5


@pytest.mark.parametrize("best_seller_share", [0, 0.2])
def test_time_to_sell_curves_materializes_only_skewed_skus(
    spark, inputs, best_seller_share
):
    rng, moves = random.Random(3), []
    for n in range(12_000):
        sku = "best" if rng.random() < best_seller_share else str(rng.randrange(300))
        kind = rng.choice(["sale", "sale", "receipt", "return"])
        moved_at = f"2026-01-{rng.randint(1, 31):02d} {rng.randrange(24):02d}:00"
        moves.append(move(n, kind, moved_at, sku=sku, qty=rng.randint(1, 4)))
    moves += moves[:100] + [move(-1, "sale", "2026-01-01", sku=None)]
    products = [make_product(sku=str(n), subcat=f"kind {n % 3}") for n in range(200)]
    data_dir = inputs(stock_moves=moves, products=products)
    conf = UNDERPARTITIONED_CONF | {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"
    }
    with configured(spark, conf | {"spark.sql.shuffle.partitions": "8"}):
        with work_done(spark) as metrics:
            rows = collect_rows(time_to_sell_curves(spark, data_dir))
    assert_same_rows(
        rows, run_statement(data_dir, "time_to_sell_curves"), tolerance=1e-9
    )
    assert metrics["rows_read"] < (4.5 if best_seller_share else 2.5) * len(moves)


def test_markdown_causal_effect_has_bounded_task_size(spark, large_dir):
    rows, max_task_rows = run_underpartitioned(spark, markdown_causal_effect, large_dir)
    assert_same_rows(rows, collect_rows(markdown_causal_effect(spark, large_dir)), 1e-9)
    assert max_task_rows < N_ROWS / 4


def test_weekly_panel_join_has_bounded_partition_size(spark, large_dir):
    tables = Tables(spark, large_dir)
    with configured(spark, UNDERPARTITIONED_CONF):
        panel = build_weekly_panel(
            tables["price_archive"], tables["stock_moves"], tables.feeds()
        )
        sizes = [
            row["count"]
            for row in panel.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 4000
    assert max(sizes) < 1000


def test_weekly_price_changes_has_bounded_task_size(spark, empty_dir):
    """Each SKU's price drops by 10 twice. Half the rows duplicate one key at lower prices."""
    ids_df = spark.range(N_ROWS, numPartitions=4)
    prices = ids_df.selectExpr(
        "string(id div 3) AS sku",
        "date_add(date'2026-01-06', int(id % 3 * 7)) AS calc_date",
        "double(100 - id % 3 * 10) AS pb_im_arc",
    ).union(ids_df.selectExpr("'0'", "date'2026-01-06'", "double(id % 50)"))
    archive = Tables(spark, empty_dir)["price_archive"].unionByName(prices, True)
    with configured(spark, UNDERPARTITIONED_CONF), shuffled_rows(spark) as stages:
        rows = collect_rows(weekly_price_changes(archive))
    changes = sorted(
        (int(row["sku"]), row["old_price"], row["new_price"]) for row in rows
    )
    assert changes == [
        (sku, old, old - 10) for sku in range(N_ROWS // 3) for old in (90, 100)
    ]
    # At this task size, 10% of the rows are sampled to detect skewed keys.
    assert max(map(max, stages.values())) < N_ROWS / 8


def test_optimal_markdown_plan_has_bounded_task_size(spark, large_dir):
    rows, max_task_rows = run_underpartitioned(spark, optimal_markdown_plan, large_dir)
    assert_same_rows(rows, collect_rows(optimal_markdown_plan(spark, large_dir)), 1e-9)
    assert max_task_rows < N_ROWS / 4


def test_demand_forecast_has_bounded_task_size(spark, large_dir):
    rows, max_task_rows = run_underpartitioned(spark, demand_forecast, large_dir)
    assert_same_rows(rows, collect_rows(demand_forecast(spark, large_dir)), 1e-5)
    assert max_task_rows < N_ROWS / 4

"""Tests that streaming output is independent of arrival order, batch boundaries and restarts."""

from collections import Counter
from pathlib import Path

import pytest

from hemline import Tables
from hemline.schemas import SchemaError
from hemline.sources.keyed_log import KeyedLog
from hemline.streaming import ledger, prices
from hemline.streaming.runner import Pace
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    change,
    configured,
    move,
    only,
    make_product,
    collect_rows,
    run_statement,
    read_table_rows,
    work_done,
)

SINGLE_FILE_TRIGGER = Pace(max_files=1)

STREAMS = [
    (ledger.stream_stock_balances, "stock_moves"),
    (ledger.stream_daily_trading, "stock_moves"),
    (ledger.stream_below_cost_alerts, "stock_moves"),
    (ledger.stream_return_matching, "stock_moves"),
    (prices.stream_reprice_changes, "product_changes"),
    (prices.stream_pricebook_upsert, "pricebooks"),
]


def delete_last_commit(output_dir):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    (commits_dir,) = Path(output_dir).glob("*/checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(("job", "table"), STREAMS)
def test_output_is_exactly_once_across_batches_and_restarts(
    spark, awkward_dir, inputs, output_dir, job, table
):
    static = {
        name: read_table_rows(awkward_dir, name)
        for name in ("products", "carryover", "promos")
    }
    rows = read_table_rows(awkward_dir, table)
    data_dir = inputs(**static, **{table: rows[0::3]})
    append_parquet_file(data_dir, table, rows[1::3])
    job(spark, data_dir, output_dir, pace=SINGLE_FILE_TRIGGER)

    delete_last_commit(output_dir)
    append_parquet_file(data_dir, table, rows[2::3])
    result_df = job(spark, data_dir, output_dir, pace=SINGLE_FILE_TRIGGER)
    assert_same_rows(
        collect_rows(result_df),
        run_statement(awkward_dir, job.__name__),
        tolerance=1e-9,
    )


@pytest.mark.parametrize(
    "job", [ledger.stream_stock_balances, ledger.stream_daily_trading]
)
def test_moves_are_deduplicated_across_batches(spark, inputs, output_dir, job):
    sale_1 = move(1, "sale", "2026-01-01", qty=2)
    sale_2 = move(2, "sale", "2026-01-01", qty=5)
    data_dir = inputs(stock_moves=[sale_1, sale_1])
    append_parquet_file(data_dir, "stock_moves", [sale_1])
    assert only(job(spark, data_dir, output_dir, pace=SINGLE_FILE_TRIGGER))["sold"] == 2
    delete_last_commit(output_dir)
    append_parquet_file(data_dir, "stock_moves", [sale_2, sale_1, sale_2])
    assert only(job(spark, data_dir, output_dir, pace=SINGLE_FILE_TRIGGER))["sold"] == 7


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_daily_trading_groups_edge_case_moves(spark, inputs, broadcast_limit):
    day = "2026-01-01"
    moves = [
        *[move(1, "sale", day)] * 2,
        # Same ID but a different quantity, so this is not a duplicate.
        move(1, "sale", day, qty=2),
        move(2, "return", day, unit_price=None),
        move(3, "sale", day, channel=None, unit_price=None),
        move(4, "return", day, sku="unknown"),
        move(5, "sale", day, sku=""),
        move(6, "sale", day, sku=None),
        move(7, "sale", day, qty=None),
        move(8, None, day),
        move(9, "receipt", day),
    ]
    products = [
        make_product(brand="B"),
        make_product(brand="a"),
        make_product(sku=None, brand="c"),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result_df = ledger.stream_daily_trading(
            spark, inputs(stock_moves=moves, products=products)
        )
        assert ledger.stream_daily_trading(spark, inputs()).isEmpty()
    assert {tuple(row.values())[1:] for row in collect_rows(result_df)} == {
        ("b", "IM", 3, 1, 600.0, 0.0),
        ("b", None, 1, 0, 0.0, 0.0),
        (None, "IM", 1, 1, 200.0, 200.0),
    }


def test_return_is_matched_to_late_arriving_sale(spark, inputs, output_dir):
    return_move = move(2, "return", "2025-12-31", sale_id=1)
    data_dir = inputs(stock_moves=[return_move, move(3, "sale", "2026-06-01")])
    assert ledger.stream_return_matching(spark, data_dir, output_dir).isEmpty()
    append_parquet_file(
        data_dir,
        "stock_moves",
        [move(1, "sale", "2025-12-01", unit_price=80.0), return_move],
    )
    pair = only(ledger.stream_return_matching(spark, data_dir, output_dir))
    assert (pair["return_id"], pair["sale_id"], pair["refund"]) == (2, 1, 80)


def test_return_matching_scans_first_batch_three_times_without_reading_state(
    spark, inputs
):
    moves = [move(n, "sale", "2026-01-01", sku=str(n)) for n in range(4000)]
    moves += [
        move(4000 + n, "return", "2026-01-02", sku=str(n), sale_id=n)
        for n in range(2000)
    ]
    data_dir = inputs(stock_moves=moves)
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    with configured(spark, small_partition_conf), work_done(spark) as metrics:
        pairs = ledger.stream_return_matching(spark, data_dir)
    assert_same_rows(
        collect_rows(pairs), run_statement(data_dir, "stream_return_matching")
    )
    assert metrics["rows_read"] < 3.1 * len(moves)


def test_return_matching_computes_each_range_once_and_only_if_needed(
    spark, inputs, monkeypatch
):
    range_calls = []
    original_range_of = KeyedLog.range_of

    def spy_range_of(log, rows):
        range_calls.append(Path(log.location.path).name)
        return original_range_of(log, rows)

    monkeypatch.setattr(KeyedLog, "range_of", spy_range_of)
    day = "2026-01-01"
    data_dir = inputs(
        stock_moves=[move(1, "sale", day), move(2, "return", day, sale_id=1)]
    )
    append_parquet_file(
        data_dir,
        "stock_moves",
        [move(3, "sale", day), move(4, "return", day, sale_id=1)],
    )
    assert (
        ledger.stream_return_matching(spark, data_dir, pace=SINGLE_FILE_TRIGGER).count()
        == 2
    )
    first_batch_calls = ["returns"]
    second_batch_calls = ["returns", "sales", "table"]
    assert range_calls == first_batch_calls + second_batch_calls


def test_return_matching_handles_edge_cases_in_first_and_later_batches(
    spark, inputs, output_dir
):
    def run_matching():
        result_df = ledger.stream_return_matching(spark, data_dir, output_dir)
        return Counter(
            map(tuple, result_df.select("return_id", "channel", "refund").collect())
        )

    day = "2026-01-01"
    moves = [
        # Moves with the same ID are duplicates only if all columns used by matching are equal.
        move(1, "sale", day),
        move(1, "sale", day, qty=2, sale_id=3),
        move(2, "sale", day, unit_price=10.0),
        move(2, "sale", day, unit_price=20.0),
        move(3, "sale", day, sku="", channel=None, unit_price=None, sale_id=1),
        move(4, "sale", day, sku=None),
        move(5, "sale", day, qty=None),
        move(6, None, day, sale_id=1),
        move(7, "receipt", day, sale_id=1),
        move(8, "return", day),
        move(11, "return", day, sale_id=1, channel=None, unit_price=1.0),
        move(20, "return", day, sale_id=3, sku=""),
        move(21, "return", day, sale_id=4, sku=None),
        *(move(10 + n, "return", day, sale_id=n) for n in range(1, 10)),
    ]
    data_dir = inputs()
    assert not run_matching()
    append_parquet_file(data_dir, "stock_moves", moves * 2)
    first_pairs = Counter(
        [(11, "IM", 200.0), (12, "IM", 10.0), (12, "IM", 20.0), (20, None, None)]
    )
    assert run_matching() == first_pairs

    # A stored sale takes precedence over a later sale with the same ID.
    later_moves = [
        move(1, "sale", day, unit_price=5.0),
        move(22, "return", day, sale_id=1),
    ]
    append_parquet_file(data_dir, "stock_moves", [*later_moves, move(9, "sale", day)])
    assert run_matching() == first_pairs + Counter(
        [(19, "IM", 200.0), (22, "IM", 200.0)]
    )


def test_return_matching_recovers_when_first_batch_fails_before_writing_pairs(
    spark, inputs, output_dir, monkeypatch
):
    original_append_new = KeyedLog.append_new

    def fail_output_append(log, *args):
        if Path(log.location.path).name == "table":
            raise RuntimeError("stopped")
        original_append_new(log, *args)

    day = "2026-01-01"
    data_dir = inputs(
        stock_moves=[move(1, "sale", day), move(2, "return", day, sale_id=1)]
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(KeyedLog, "append_new", fail_output_append)
        ledger.stream_return_matching(spark, data_dir, output_dir)
    assert (
        only(ledger.stream_return_matching(spark, data_dir, output_dir))["return_id"]
        == 2
    )


def test_late_change_does_not_restore_price_of_out_of_scope_product(
    spark, inputs, output_dir
):
    data_dir = inputs(
        product_changes=[change(1, "09:00"), change(3, "11:00", season="AW26")]
    )
    append_parquet_file(data_dir, "product_changes", [change(2, "10:00")])
    result_df = prices.stream_reprice_changes(
        spark, data_dir, output_dir, pace=SINGLE_FILE_TRIGGER
    )
    assert result_df.isEmpty()


def test_stream_accepts_custom_source(spark, tmp_path):
    (tmp_path / "1.json").write_text('{"book": "09GB", "sku": "a", "amount": 5}')
    stream_df = spark.readStream.schema("sku string, book string, amount int").json(
        str(tmp_path)
    )
    result_df = prices.stream_pricebook_upsert(
        spark, Tables(spark, pricebooks=stream_df)
    )
    assert only(result_df) == {"book": "09GB", "sku": "a", "amount": 5.0, "n_rows": 1}


def test_stream_accepts_empty_source_but_rejects_invalid_schema(spark, tmp_path):
    folder = tmp_path / "pricebooks.parquet"
    folder.mkdir()
    assert prices.stream_pricebook_upsert(spark, tmp_path).isEmpty()
    spark.sql("SELECT '09GB' AS book, 'a' AS sku").write.mode("append").parquet(
        str(folder)
    )
    with pytest.raises(SchemaError, match="amount is missing"):
        prices.stream_pricebook_upsert(spark, tmp_path)


def test_stream_preserves_session_conf_and_leaves_no_active_queries(spark, inputs):
    original_conf = spark.conf.getAll
    ledger.stream_stock_balances(
        spark, inputs(stock_moves=[move(1, "sale", "2026-01-01")])
    )
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active

"""Tests for time-to-sell curves, margin bridges and prior prices against hand-calculated results."""

from datetime import date

import pytest

from hemline.analytics.history import lowest_prior_prices
from hemline.analytics.margin_bridge import weekly_margin_bridge
from hemline.analytics.selling_times import time_to_sell_curves
from tests.support import move, only, make_product, collect_rows


def test_time_to_sell_uses_fifo_and_keeps_unsold_units_at_risk(spark, inputs):
    moves = [
        move(1, "receipt", "2026-01-06", qty=3),
        move(2, "sale", "2026-01-05", qty=1),
        move(3, "return", "2026-01-20", qty=3),
        move(4, "sale", "2026-01-27", qty=3),
        move(4, "sale", "2026-01-27", qty=3),
        move(5, "sale", "2026-02-03", qty=2),
        move(6, "sale", "2026-01-07", sku="never received"),
    ]
    curve_df = time_to_sell_curves(
        spark, inputs(stock_moves=moves, products=[make_product()])
    )
    assert [
        tuple(row.values()) for row in collect_rows(curve_df.orderBy("age_weeks"))
    ] == [
        ("bags", 0, 6, 1, 0, pytest.approx(1 / 6)),
        ("bags", 1, 5, 1, 0, pytest.approx(1 / 3)),
        ("bags", 2, 4, 0, 2, pytest.approx(1 / 3)),
        ("bags", 3, 2, 2, 0, 1.0),
    ]


def test_time_to_sell_preserves_units_with_edge_case_moves_and_tied_lot_boundaries(
    spark, inputs
):
    moves = [
        move(1, "receipt", "2026-01-06", qty=2),
        move(2, "return", "2026-01-06", qty=1),
        # Rows with the same ID but different quantities are not duplicates, so both count.
        move(3, "sale", "2026-01-13", qty=1),
        move(3, "sale", "2026-01-13", qty=2),
        move(4, "receipt", "2026-01-20", qty=4),
        move(5, "receipt", "2026-01-06", sku="oversold"),
        move(6, "sale", "2026-01-27", sku="oversold", qty=9),
        move(7, "receipt", "2026-01-06", sku=""),
        move(8, "receipt", "2026-01-06", sku=None),
        move(9, "sale", "2026-01-21", qty=None),
        move(10, None, "2026-01-21"),
        move(11, "sale", "2026-01-21", moved_at=None),
    ]
    products = [
        make_product(),
        make_product(sku="oversold", subcat=None),
        make_product(sku=None),
    ]
    curves_df = time_to_sell_curves(spark, inputs(stock_moves=moves, products=products))
    assert {tuple(row.values())[:5] for row in collect_rows(curves_df)} == {
        ("bags", 1, 7, 3, 0),
        ("bags", 2, 4, 0, 4),
        (None, 3, 2, 1, 0),
        (None, 4, 1, 0, 1),
    }
    assert time_to_sell_curves(spark, inputs()).isEmpty()


def test_margin_bridge_decomposes_change_into_five_effects(spark, inputs):
    previous_week = [("a", 2, 200.0), ("b", 2, 120.0), ("stopped", 1, 130.0)]
    current_week = [
        ("a", 1, 190.0),
        ("b", 7, 120.0),
        ("started", 2, 105.0),
        ("no cost", 9, 50.0),
    ]
    sales = [(*x, "2026-01-12") for x in previous_week] + [
        (*x, "2026-01-13") for x in current_week
    ]
    data_dir = inputs(
        products=[make_product(sku=sku) for sku in ("a", "b", "started", "stopped")],
        stock_moves=[
            move(n, "sale", day, sku=sku, qty=qty, unit_price=price)
            for n, (sku, qty, price, day) in enumerate(sales)
        ],
    )
    assert only(weekly_margin_bridge(spark, data_dir)) == {
        "brand": "quenlow",
        "week_start": date(2026, 1, 13),
        "previous_margin": 270,
        "margin": 240,
        "price_effect": -10,
        "volume_effect": 240,
        "mix_effect": -240,
        "started_effect": 10,
        "stopped_effect": -30,
    }


def test_discount_is_based_on_lowest_price_in_prior_thirty_days(spark, inputs):
    price_by_date = {
        (2025, 12, 2): 100.0,
        (2025, 12, 30): 180.0,
        (2026, 1, 6): 0.0,
        (2026, 1, 27): 220.0,
    }
    archive = [
        {"sku": "a", "calc_date": date(*day), "pb_im_arc": x}
        for day, x in price_by_date.items()
    ]
    row = only(
        lowest_prior_prices(
            spark, inputs(products=[make_product()], price_archive=archive)
        )
    )
    assert tuple(row.values()) == (
        "a",
        "IM",
        167,
        200,
        2 + 7,
        180,
        1 - 167 / 200,
        1 - 167 / 180,
    )

"""Test checks and reports against hand-calculated results rather than a reference implementation.

The default product costs 100, sells at 200 and has 8 units. It is well below its sales target, so
its margin drops a full step, from 0.5 to 0.4, giving prices of 167 on IM and XSLN1 and 176 on CE.
"""

from datetime import date
from functools import partial

import pytest

from hemline import Tables
from hemline.jobs import find_jobs
from hemline.schemas import SCHEMAS
from tests.support import at, make_carryover, frame, move, make_product, collect_rows

JOBS = find_jobs()
JAN_13, JAN_20, JAN_27, RUN_DATE = (
    date(2026, *day) for day in ((1, 13), (1, 20), (1, 27), (2, 3))
)

# The default product's target reseller price is 100 / 0.65 = 153.85 euros.
RESELLER_TABLES = {
    "products": [make_product()],
    "variable_costs": [
        {"price_column": market, "total": 0.0} for market in ("GB", "ROW", "AU")
    ],
    "pricebooks": [
        {"book": book, "sku": "a", "amount": amount}
        for book, amount in {
            "09ROW_AB": 200,
            "09ROW": 300,
            "09AU_AB": 154,
            "09AU": 300,
        }.items()
    ],
}


def archived(calc_date, price, sku="a", **extra_columns):
    return {"sku": sku, "calc_date": calc_date, "pb_im_arc": price, **extra_columns}


def _run_job(spark, job, columns, **tables):
    input_dfs = {
        name: frame(spark, SCHEMAS[name], tables.get(name, [])) for name in SCHEMAS
    }
    rows = collect_rows(
        JOBS[job](spark, Tables(spark, **input_dfs)).select(*columns.split())
    )
    rounded = [
        [round(x, 4) if isinstance(x, float) else x for x in row.values()]
        for row in rows
    ]
    return sorted(
        map(tuple, rounded), key=lambda row: [(x is not None, x) for x in row]
    )


@pytest.fixture
def run(spark):
    """Provide a job runner that returns selected columns as sorted rows, rounded to 4 decimals."""
    return partial(_run_job, spark)


def test_price_explanations_are_consistent_with_next_run(run):
    products_by_sku = {
        "band": make_product(season="SS25", pb_im=95.0),
        "band of old stock": make_product(season="AW23", pb_im=50.0),
        "fast_seller_rise": make_carryover(sold_lm=30, pb_row1=900.0),
        "held": make_product(net_whs_value=-8000.0),
        "margin_floor": make_product(pb_im=100.0),
        "no_cost": make_product(eur_cost_price=None, pb_row1=244.0),
        "no_retail_price": make_product(pb_row1=None),
        "pacing": make_product(net_whs_value=-1000.0),
        "retail_cap": make_product(pb_row1=122.0),
        "step_limit": make_product(),
    }

    def get_explanations(price_overrides):
        rows = [row | {"sku": sku} for sku, row in products_by_sku.items()]
        rows = [
            row | {"pb_im": price_overrides.get(row["sku"], row["pb_im"])}
            for row in rows
        ]
        feeds = {
            "products": rows,
            "carryover": [row for row in rows if "co_status" in row],
        }
        return run("price_explanations", "sku decided_by new_pb_im", **feeds)

    skus, labels, prices = zip(*get_explanations({}))
    assert labels == tuple(sku.split()[0] for sku in products_by_sku)
    assert prices == (87, 74, 222, 200, 95, 200, None, 176, 100, 167)
    next_prices = {
        sku: price for sku, _, price in get_explanations(dict(zip(skus, prices)))
    }
    assert [next_prices[sku] for sku in skus[:5]] == [87, 74, 250, 200, 95]
    assert (next_prices["pacing"], next_prices["step_limit"]) == (159, 143)


def test_promotion_conflicts(run):
    # Net retail is 200, so a 60% discount falls below cost and a 0% discount gives no saving.
    discounts = {"deep": 0.6, "fine": 0.2, "listed": 0.2, "none": 0.0, "percent": 20.0}
    assert run(
        "promotion_conflicts",
        "sku issue",
        products=[make_product(sku=sku, pb_row1=244.0) for sku in discounts],
        promos=[
            {"sku": sku, "max_disc_b2b": discount}
            for sku, discount in discounts.items()
        ],
        promo_exclusions=[{"sku": "listed"}],
    ) == [
        ("deep", "below_cost"),
        ("listed", "barred"),
        ("none", "no_saving"),
        ("percent", "bad_discount"),
    ]


def test_reseller_pricebook_updates_skip_unchanged_prices(run):
    updates = run(
        "reseller_pricebook_updates", "book amount new_amount", **RESELLER_TABLES
    )
    assert updates == [("09GB_AB", None, 132), ("09ROW_AB", 200, 167)]


def test_reseller_fx_scenarios(run):
    rows = run(
        "reseller_fx_scenarios",
        "market fx_percent n_priced mean_price",
        **RESELLER_TABLES,
    )
    expected_gbp = [(1, price) for price in (119, 126, 132, 139, 146)]
    assert [row[2:] for row in rows] == expected_gbp + [(0, None)] * 10


def test_cross_market_price_spread(run):
    columns = "n_markets cheapest_market min_eur dearest_market spread"
    spreads = run("cross_market_price_spread", columns, **RESELLER_TABLES)
    assert spreads == [(3, "gb", 153.4884, "row", 1.088)]


def test_ledger_carryover_margins(run):
    # 8 units give 34 weeks of stock cover at one sale per 30 days, or 8 days at one sale per day.
    assert run(
        "ledger_carryover_margins",
        "feed_coverage coverage feed_tm new_tm",
        carryover=[make_carryover(sold_lm=1)],
        stock_moves=[
            move(1, "sale", "2026-01-04", qty=30),
            move(2, "sale", "2026-01-03"),
        ],
    ) == [(34.2857, 1.1429, 0.5, 0.55)]


def test_return_rates_count_only_in_window_returns_of_closed_sales(run):
    moves = [
        move(1, "sale", "2025-12-01", qty=4, unit_price=100.0),
        move(2, "return", "2025-12-31", sale_id=1),
        move(3, "return", "2026-01-01", sale_id=1),
        move(4, "sale", "2026-01-20", unit_price=100.0),
    ]
    columns = "sold returned revenue refunds return_rate"
    rates = run("return_rates", columns, products=[make_product()], stock_moves=moves)
    assert rates == [(4, 1, 400, 100, 0.25)]


def test_restricted_products_are_priced_at_80_percent_of_retail(run):
    retail_prices = {"dear": 500.0, "cheap": 125.0, "free": 0.0, "unknown": None}
    rows = [
        make_product(sku=sku, season_group="4. Restricted", pb_row1=x)
        for sku, x in retail_prices.items()
    ]
    rows.append(make_product())
    assert run("restricted_margins", "sku min_price new_tm tm_diff", products=rows) == [
        ("cheap", 100, 0, -0.5),
        ("dear", 400, 0.75, 0.25),
        ("free", 0, 0.5, 0),
        ("unknown", None, None, None),
    ]


def test_brand_clusters_ignore_case_but_not_accents(run):
    rows = [make_product(brand=brand) for brand in ("BRAKKÖ", "Brakko", None)]
    clusters = run("brand_clusters", "brand ff_brand_cluster", products=rows)
    assert clusters == [(None, "normal"), ("BRAKKÖ", "reduced"), ("Brakko", "normal")]


def test_protected_margin_targets(run):
    entries = [
        ("quenlowa", False),
        ("quenlowa", True),
        ("quenlowb", False),
        ("QuenlowC", True),
    ]
    assert run(
        "protected_margin_targets",
        "subcat_merch protected ideal_tm",
        products=[make_product(subcat_merch=name) for name in "ABC"],
        protected_subcats=[
            {"brand_subcat": key, "protected": flag} for key, flag in entries
        ],
    ) == [("A", True, 0.3), ("B", False, 0.25), ("C", None, 0.25)]


def test_promo_match_counts(run):
    assert run(
        "promo_match_counts",
        "sku n_promo n_promo_exc in_promo max_disc_b2b",
        products=[make_product(), make_product(), make_product(sku="b")],
        promos=[{"sku": "a", "max_disc_b2b": 0.3}, {"sku": "a"}, {"sku": "B"}],
        promo_exclusions=[{"sku": "b"}],
    ) == [("a", 2, 0, "Y", 0.3), ("b", 0, 1, "N", None)]


def test_rollover_shifts_each_season_to_next_older_cohort(run):
    rows = [
        make_product(season=season)
        for season in ("SS27", "AW26", "SS26", "AW25", "SS25")
    ]
    assert run("season_rollover_reprice", "season cohort new_pb_im", products=rows) == [
        ("AW25", "last", 154),
        ("AW26", "new", 182),
        ("SS25", "old", 154),
        ("SS26", "current", 167),
    ]


def test_price_upload_delta(run):
    other_channel_prices = {"pb_ce_arc": 176.0, "pb_xsln1_arc": 167.0}
    previous_prices = {"same": 167.004, "cut": 200.0, "gone": 200.0}
    assert run(
        "price_upload_delta",
        "sku action",
        products=[make_product(sku=sku) for sku in ("same", "cut", "new")],
        price_archive=[archived(JAN_20, 1.0, "new")]
        + [
            archived(JAN_27, price, sku, **other_channel_prices)
            for sku, price in previous_prices.items()
        ],
    ) == [("cut", "update"), ("gone", "withdraw"), ("new", "add")]


def test_price_upload_adoption(run):
    live_prices = {
        "applied": 150.004,
        "not_withdrawn": 180.0,
        "overridden": 99.0,
        "stale": 180.0,
    }
    archive = [archived(JAN_20, 180.0, sku) for sku in live_prices] + [
        archived(RUN_DATE, 99.0, "stale")
    ]
    published_prices = dict.fromkeys([*live_prices, "unknown"], 150.0) | {
        "not_withdrawn": 0.0
    }
    archive += [archived(JAN_27, price, sku) for sku, price in published_prices.items()]
    products = [
        make_product(sku=sku, pb_im=price) for sku, price in live_prices.items()
    ]
    columns = "sku status matched_run"
    rows = run(
        "price_upload_adoption", columns, products=products, price_archive=archive
    )
    assert all(sku == status for sku, status, _ in rows)
    assert [matched_run for _, _, matched_run in rows] == [
        JAN_27,
        JAN_20,
        None,
        JAN_20,
        None,
    ]


def test_feed_drift_report(run):
    lines = ["sku,pb_im", "a,10", "b,20", "c,20", "d,50", "e,", "f,tbc"]
    rows = run(
        "feed_drift_report",
        "column_name snapshot_date n_rows missing_share median_value previous_missing_share drift",
        export_lines=[
            {"file_id": 1, "export_date": JAN_27, "line_no": n, "line": line}
            for n, line in enumerate(lines, 1)
        ],
        products=[make_product(pb_im=price) for price in (20.0, 40.0, 50.0, 60.0)],
    )
    assert len(rows) == 16
    # 75% of prices in the previous snapshot are at most 20, compared with 25% in the current one.
    assert [row[1:] for row in rows if row[0] == "pb_im"] == [
        (JAN_27, 5, 0.2, 20, None, None),
        (RUN_DATE, 4, 0, 45, 0.2, 0.5),
    ]
    assert ("pb_row1", RUN_DATE, 4, 0, 300, 1, None) in rows


def test_stockout_periods(run):
    moves = [
        move(1, "receipt", "2026-01-01", qty=2),
        *[move(2, "sale", "2026-01-03", qty=2)] * 2,
        move(3, "sale", "2026-01-04"),
        move(4, "receipt", "2026-01-05 12:00", qty=2),
        # This sale and return share a timestamp and net to zero, so they cause no stockout.
        move(5, "sale", "2026-01-10"),
        move(6, "return", "2026-01-10"),
        move(7, "sale", "2026-02-02"),
        move(8, "receipt", "2026-02-03"),
    ]
    columns = "out_from out_to days_out lowest_balance"
    assert run("stockout_periods", columns, stock_moves=moves) == [
        (at("2026-01-03"), at("2026-01-05 12:00"), 2.5, -1),
        (at("2026-02-02"), None, 1, 0),
    ]


def test_price_guardrail_audit(run):
    rows = [
        make_product(pb_ce=300.0),
        make_product(sku="b", pb_row1=None),
        make_product(sku="c", pb_row1=109.8),
    ]
    assert run("price_guardrail_audit", "sku channel issue", products=rows) == [
        ("a", "CE", "big_jump"),
        ("b", "IM", "no_price"),
        ("c", "CE", "above_retail"),
        ("c", "IM", "below_cost"),
        ("c", "IM", "big_jump"),
        ("c", "XSLN1", "above_retail"),
    ]


def test_lookup_key_conflicts(run):
    entries = [("a", 0.1), ("a", 0.3), ("a", None), ("b", 0.2), ("b", 0.2), ("c", 0.5)]
    assert run(
        "lookup_key_conflicts",
        "lookup_key n_rows n_missing n_values min_value max_value conflicting",
        promos=[{"sku": sku, "max_disc_b2b": discount} for sku, discount in entries],
    ) == [("a", 3, 1, 2, 0.1, 0.3, True), ("b", 2, 0, 1, 0.2, 0.2, False)]


def test_orphan_skus(run):
    assert run(
        "orphan_skus",
        "source sku n_rows likely_sku",
        products=[make_product()],
        promos=[{"sku": sku} for sku in ("a", "A ", "A ", None)],
        stock_moves=[move(1, "sale", "2026-01-01", sku="z")],
    ) == [("promos", "A ", 2, "a"), ("stock_moves", "z", 1, None)]


def test_exclusion_rule_reach(run):
    rules = [("quenlow", 2, 0), ("quenlow", 1, 0), ("quenlow", 2, 9)]
    rules += [("Quenlow ", 2, 0), (None, 2, 0)]
    assert run(
        "exclusion_rule_reach",
        "status n_matched n_loose",
        products=[make_product(), make_product()],
        brand_exclusions=[
            dict(zip(("brand", "season_rank", "tier"), rule)) for rule in rules
        ],
    ) == [
        ("active", 2, 2),
        ("incomplete", 0, 0),
        ("misspelt", 0, 2),
        ("no_channel", 2, 2),
        ("unused", 0, 0),
    ]


def test_pricebook_gaps(run):
    entries = [
        ("09HK_AB", "a", 1),
        ("09HKMO", "a", 1),
        ("09HK_AB", "b", 1),
        ("09HKMO", "b", 0),
    ]
    rows = run(
        "pricebook_gaps",
        "n_neither market n_both n_reseller_only n_retail_only",
        products=[make_product(sku=sku) for sku in "abc"],
        pricebooks=[dict(zip(("book", "sku", "amount"), entry)) for entry in entries],
    )
    assert rows[0] == (1, "hk", 1, 1, 0)
    assert [row[0] for row in rows[1:]] == [3] * 8


def test_pricebook_outliers_compare_prices_in_euros(run):
    amounts = {"09ROW": 100, "09AU": 120, "09JP": 16_500, "09KR": 1100, "09KR_AB": 1}
    entries = [
        {"book": book, "sku": "a", "amount": amount} for book, amount in amounts.items()
    ]
    outliers = run("pricebook_outliers", "book median_eur ratio", pricebooks=entries)
    assert outliers == [("09KR", 110, 10)]


def test_reconcile_carryover_movements(run):
    moves = [move(1, "receipt", "2026-01-10", qty=3), move(2, "receipt", "2026-01-20")]
    moves += [move(3, "sale", "2026-01-03"), move(4, "sale", "2026-02-02")]
    assert run(
        "reconcile_carryover_movements",
        "received sold mean_receipt_date received_gap sold_gap agrees",
        carryover=[make_carryover(received_lm=4, sold_lm=3)],
        stock_moves=moves,
    ) == [(4, 1, date(2026, 1, 12), 0, 2, False)]


def test_sales_at_listed_price(run):
    days = ["2026-01-12", "2026-01-19", "2026-01-20"]
    moves = [move(n, "sale", day) for n, day in enumerate(days)]
    moves += [
        move(3, "sale", days[1], unit_price=150.0),
        move(4, "sale", days[2], channel="CE"),
    ]
    archive = [archived(JAN_13, 200.0), archived(JAN_20, 180.0, pb_ce_arc=0.0)]
    columns = "move_id gap status"
    assert run(
        "sales_at_listed_price", columns, stock_moves=moves, price_archive=archive
    ) == [
        (0, None, "unlisted"),
        (1, 0, "match"),
        (2, 20, "above"),
        (3, -50, "below"),
        (4, 200, "excluded"),
    ]


def test_late_move_restatement(run):
    moves = [
        move(1, "sale", "2026-01-19", qty=3, booked_at=at("2026-01-19 23:59")),
        move(2, "sale", "2026-01-13", sku="b", booked_at=at("2026-01-20")),
    ]
    columns = "week_start units late_units late_share n_skus n_skus_late"
    assert run("late_move_restatement", columns, stock_moves=moves) == [
        (JAN_13, 4, 1, 0.25, 2, 1)
    ]


def test_weekly_sell_through_includes_weeks_without_moves(run):
    moves = [
        move(1, "receipt", "2026-01-14", qty=10),
        move(2, "sale", "2026-01-27", qty=5),
    ]
    moves.append(move(3, "return", "2026-01-28"))
    columns = "week_start cum_received cum_net_sold sell_through"
    assert run(
        "weekly_sell_through", columns, products=[make_product()] * 2, stock_moves=moves
    ) == [
        (JAN_13, 10, 0, 0),
        (JAN_20, 10, 0, 0),
        (JAN_27, 10, 4, 0.4),
    ]


def test_stock_ageing_uses_fifo(run):
    moves = [
        move(n, "receipt", f"2026-01-0{n}", qty=4, unit_price=10.0) for n in (1, 2, 3)
    ]
    moves += [move(4, "sale", "2025-12-01", qty=6), move(5, "return", "2026-01-09")]
    ages = run(
        "stock_ageing", "move_id age_days units_left value_left", stock_moves=moves
    )
    assert ages == [(2, 32, 3, 30), (3, 31, 4, 40)]


def test_stock_value_abc(run):
    rows = [make_product(available_qty=units) for units in (60, 15, 15, 7, 3, 0)]
    assert run(
        "stock_value_abc", "value_rank share_before abc_class", products=rows
    ) == [
        (1, 0, "A"),
        (2, 0.6, "A"),
        (2, 0.6, "A"),
        (4, 0.9, "B"),
        (5, 0.97, "C"),
    ]


def test_markdown_uplift_and_elasticity(run):
    moves = [
        move(1, "sale", "2026-01-13"),
        move(2, "sale", "2026-01-26", qty=7, unit_price=100.0),
    ]
    archive = [archived(JAN_13, 200.0), archived(JAN_20, 100.0)]
    tables = {
        "products": [make_product()],
        "stock_moves": moves,
        "price_archive": archive,
    }
    columns = "calc_date depth units_before units_after revenue_before revenue_after"
    assert run("markdown_uplift", columns, **tables) == [(JAN_20, 0.5, 1, 7, 200, 700)]
    # Halving the price raises (units + 1) from 2 to 8, giving an elasticity of -2.
    assert run("price_elasticity", "subcat n_obs elasticity", **tables) == [
        ("bags", 2, -2)
    ]


def test_markdown_budget_caps_and_impact_rollup(run):
    # Markdowns of 16.5% and 50% (the latter due to the retail cap), each on stock worth 1,600.
    rows = [make_product(), make_product(pb_row1=122.0)]
    caps = run("markdown_budget_caps", "markdown_spend budget cut_cap", products=rows)
    assert caps == [(1064, 532, 0.1675)]
    rows.append(make_product(brand="Other", pb_im=90.0))
    columns = "level n_cut n_raised value_before value_after markdown_spend"
    rollup_rows = run("markdown_impact_rollup", columns, products=rows)
    assert rollup_rows[:2] == [
        ("brand", 0, 1, 720, 760, 0),
        ("brand", 2, 0, 3200, 2136, 1064),
    ]
    assert rollup_rows[-1] == ("total", 2, 1, 3920, 2896, 1064)


def test_markdown_cap_scenarios(run):
    last_season = [make_product(season="SS25")]
    rows = run(
        "markdown_cap_scenarios", "step_percent value_after", products=last_season
    )
    assert rows == [(50, 8 * 174), (100, 8 * 154), (150, 8 * 138), (200, 8 * 125)]


def test_product_without_sales_is_marked_down_to_margin_floor(run):
    markdown_path = run(
        "in_season_markdown_path", "calc_date new_pb_im", products=[make_product()]
    )
    assert [price for _, price in markdown_path] == [
        167,
        143,
        125,
        111,
        100,
        95,
        95,
        95,
        95,
    ]

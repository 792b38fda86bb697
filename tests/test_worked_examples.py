"""Tests against hand-calculated prices, to catch errors shared by the PySpark and SQL versions."""

import math

import pytest

from hemline.analytics.paths import aged_markdown_path, reseller_price_convergence
from hemline.plans.margins import sell_through_pacing, stock_coverage
from hemline.plans.prices import channel_prices, price_catalog, price_resellers
from tests.support import make_carryover, only, make_product, collect_rows, write_tables

AHEAD_OF_PLAN = {"available_qty": 2, "net_whs_value": -800.0}
NO_MARKDOWN = "2. Seasonal no MD"

# Each case: input row, then the expected margin and IM, CE and XSLN1 prices.
CHANNEL_EXAMPLES = {
    "far behind plan, cut by one step": (make_product(), 0.4, 167, 176, 167),
    "ahead of plan, held": (make_product(**AHEAD_OF_PLAN), 0.5, 200, 210, 200),
    "a little behind plan": (
        make_product(available_qty=9, net_whs_value=-1100.0),
        0.421,
        173,
        182,
        173,
    ),
    "not expected to sell yet": (
        make_product(season="SS26", subcat="T-Shirts"),
        0.5,
        200,
        210,
        200,
    ),
    "raised to the floor": (
        make_product(season="SS26", season_group=NO_MARKDOWN, pb_im=105.0),
        0.1,
        111,
        120,
        111,
    ),
    "unpriced, starts at the floor": (make_product(pb_im=None), -0.05, 95, 104, 95),
    "last season, cut by one step": (make_product(season="SS25"), 0.35, 154, 163, 154),
    "last season, under its band": (
        make_product(season="SS25", pb_im=70.0),
        -3 / 7,
        70,
        78,
        70,
    ),
    "old, lifted to its band": (
        make_product(season="AW24", pb_im=70.0),
        -0.35,
        74,
        82,
        74,
    ),
    "old and sold out": (
        make_product(season=None, available_qty=0),
        0.5,
        200,
        210,
        200,
    ),
    "carry-over without sales": (make_carryover(sold_lm=0), 0.4, 167, 176, 167),
    "carry-over of unknown cover": (
        make_carryover(avg_ops_date=None),
        0.5,
        200,
        210,
        200,
    ),
    "fast existing line rises": (make_carryover(sold_lm=4), 0.55, 222, 232, 222),
    "fast new line may not rise": (
        make_carryover(sold_lm=4, co_status="New CO"),
        0.5,
        200,
        210,
        200,
    ),
    "upper fee tier, IM capped at net retail": (
        make_product(
            eur_cost_price=400.0,
            pb_im=800.0,
            pb_row1=900.0,
            available_qty=2,
            net_whs_value=-3200.0,
        ),
        0.5,
        900 / 1.22,
        817,
        800,
    ),
    "no retail price, no IM price": (make_product(pb_row1=None), 0.4, None, 176, 167),
    "in a promotion": (make_product(pb_row1=244.0), 0.4, 150, 159, 150),
}

# Each case: market, reseller price, retail price, then the expected price, reduction and discount.
RESELLER_EXAMPLES = {
    "held by the step": ("row1", 180.0, 300.0, 153, 0.15, 0.49),
    "the retail share beats the step": ("row1", 180.0, 160.0, 136, 0.24, 0.15),
    "not listed yet": ("row1", None, 300.0, 133, None, 0.56),
    "listed at zero": ("row1", 0.0, 300.0, 133, None, 0.56),
    "listed without a retail price": ("row1", 180.0, None, None, None, None),
    "in yen": ("jp", 30000.0, 50000.0, 25385, 0.15, 0.49),
}
COST_RATES = [
    {"price_column": "ROW1", "total": 0.1},
    {"price_column": "JP", "total": 0.1},
]


def books(sku, market, reseller_price, retail_price):
    retail_book = f"09{market.upper()}"
    amounts = {f"{retail_book}_AB": reseller_price, retail_book: retail_price}
    return [
        {"book": name, "sku": sku, "amount": amount} for name, amount in amounts.items()
    ]


@pytest.fixture(scope="module")
def channel_results(spark, tmp_path_factory):
    rows = [{**example[0], "sku": name} for name, example in CHANNEL_EXAMPLES.items()]
    data_dir = write_tables(
        tmp_path_factory.mktemp("channels"),
        products=[row for row in rows if "subcat" in row],
        carryover=[row for row in rows if "co_status" in row],
        promos=[
            {"sku": "in a promotion", "max_disc_b2b": discount}
            for discount in (0.1, 0.25, None)
        ],
    )
    return {row["sku"]: row for row in collect_rows(channel_prices(spark, data_dir))}


@pytest.fixture(scope="module")
def reseller_results(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("resellers"),
        products=[make_product(sku=name) for name in RESELLER_EXAMPLES],
        pricebooks=[
            row
            for sku, example in RESELLER_EXAMPLES.items()
            for row in books(sku, *example[:3])
        ],
        variable_costs=COST_RATES,
    )
    return {row["sku"]: row for row in collect_rows(price_resellers(spark, data_dir))}


@pytest.mark.parametrize("name", CHANNEL_EXAMPLES)
def test_channel_prices(channel_results, name):
    row = channel_results[name]
    actual = (row["new_tm"], row["new_pb_im"], row["new_pb_ce"], row["new_pb_xsln1"])
    assert actual == pytest.approx(CHANNEL_EXAMPLES[name][1:])


@pytest.mark.parametrize("name", RESELLER_EXAMPLES)
def test_reseller_prices(reseller_results, name):
    market, _, _, *expected = RESELLER_EXAMPLES[name]
    row = reseller_results[name]
    assert [
        row[f"{market}_ab_{suffix}"] for suffix in ("new", "diff", "disc")
    ] == expected


def test_catalog_includes_only_in_scope_listed_products_without_promotions(
    spark, inputs
):
    included_rows = [
        make_product(sku="fifteen days old", publishing_date="2026-01-19T23:59:59"),
        make_product(sku="no brand or group", brand=None, season_group=None),
        make_product(sku="Promoted"),
    ]
    excluded_rows = [
        make_product(publishing_date="2026-01-20"),
        make_product(publishing_date="tbc"),
        make_product(season="AW26"),
        make_product(season="CO"),
        make_product(season_group="4. Restricted"),
        make_product(brand="Norvask Outlet"),
        make_product(pb_im=0.0),
        make_product(pb_im=math.nan),
        make_product(season="SS25", eur_cost_price=None),
        make_product(sku="promoted"),
    ]
    data_dir = inputs(
        products=included_rows + excluded_rows,
        promos=[{"sku": "promoted", "max_disc_b2b": 0.0}],
    )
    skus = [row["sku"] for row in collect_rows(price_catalog(spark, data_dir))]
    assert sorted(skus) == sorted(row["sku"] for row in included_rows)


def test_brand_exclusion_zeroes_price_only_for_matching_channel_and_season_rank(
    spark, inputs
):
    exclusions = [
        ("quenlow", 1, 0),
        ("quenlow", 1, 0),
        ("Quenlow", 1, 3),
        ("quenlow", 4, 2),
    ]
    data_dir = inputs(
        carryover=[make_carryover(sold_lm=0, last_season="SS26")],
        brand_exclusions=[
            dict(zip(("brand", "season_rank", "tier"), rule)) for rule in exclusions
        ],
    )
    row = only(price_catalog(spark, data_dir))
    assert (row["new_pb_im"], row["new_pb_ce"], row["new_pb_xsln1"]) == (0, 176, 167)
    assert row["im_change"] == pytest.approx(167 / 200 - 1)


def test_product_starting_on_last_day_is_not_behind_plan(spark, inputs):
    row = only(
        sell_through_pacing(
            spark, inputs(products=[make_product(season="SS26", subcat="Tops")])
        )
    )
    assert (row["goal_perc_st_weekly"], row["target"]) == (math.inf, -math.inf)
    assert row["weeks_behind_st"] == 0


def test_overstated_receipts_yield_negative_infinite_coverage(spark, inputs):
    row = only(
        stock_coverage(spark, inputs(carryover=[make_carryover(received_lm=40)]))
    )
    assert (row["stock_qty_lm"], row["availability"], row["coverage"]) == (
        -32,
        -50,
        -math.inf,
    )


def test_last_season_markdown_converges_to_margin_band(spark, inputs):
    # The price path is 200, 154, 125, 105, 91, 87, stopping at the -15% margin limit.
    row = only(
        aged_markdown_path(spark, inputs(products=[make_product(season="SS25")]))
    )
    assert (row["final_price"], row["n_changes"], row["converged"]) == (87, 5, True)


def test_reseller_price_does_not_converge_when_retail_price_is_zero(spark, inputs):
    data_dir = inputs(
        products=[make_product()],
        pricebooks=books("a", "row1", 180.0, 0.0),
        variable_costs=COST_RATES,
    )
    row = only(reseller_price_convergence(spark, data_dir))
    assert (row["final_price"], row["n_changes"], row["converged"]) == (133, 52, False)

"""Tests that markdown models recover known effects and that plans match a brute-force search."""

import math
from collections import defaultdict
from datetime import date, timedelta
from functools import cache

import numpy as np
import pytest

from hemline import DEFAULT_RULES, Tables
from hemline.models.markdown_effect import markdown_causal_effect
from hemline.models.markdown_plan import (
    WRITE_DOWN,
    optimize_markdown_plans,
    optimal_markdown_plan,
    select_plannable_articles,
)
from hemline.plans import repricing
from tests.support import frame, move, only, make_product, collect_rows, run_statement

RUN_DATE = date(2026, 2, 3)
MARKDOWN_DATE = date(2026, 1, 13)

ARTICLE_SCHEMA = (
    "sku string, cohort string, available_qty bigint, eur_cost_price double, pb_im double, "
    "n_weeks int, top_price double, floor_price double, step double, units_to_goal double, "
    "weekly_units double, elasticity double"
)


def simulate_sales_with_uplift(inputs, lift):
    """Simulate markdowns applied mostly to slow sellers, in a week when overall demand doubles.

    The demand shift would confound a pre/post comparison, and the selection bias a treated/control one.
    """
    rng = np.random.default_rng(3)
    products, archive, moves = [], [], []
    for n in range(12_000):
        sku, rate = f"s{n}", rng.gamma(3.0, 1.0)
        units = list(rng.poisson(rate, size=4))
        is_treated = rng.random() < (0.6 if sum(units) < 10 else 0.1)
        units.append(rng.poisson(2 * rate * (1 + lift * is_treated)))
        products.append(make_product(sku=sku))
        for day, price in (
            (MARKDOWN_DATE - timedelta(7), 200.0),
            (MARKDOWN_DATE, 170.0 if is_treated else 200.0),
        ):
            archive.append({"sku": sku, "calc_date": day, "pb_im_arc": price})
        for week, qty in enumerate(units, start=-4):
            day = MARKDOWN_DATE + timedelta(weeks=week)
            moves.append(
                move(len(moves), "sale", day.isoformat(), sku=sku, qty=int(qty))
            )
    return inputs(products=products, price_archive=archive, stock_moves=moves)


@pytest.mark.parametrize("lift", [0.0, 0.4])
def test_causal_effect_recovers_known_lift(spark, inputs, lift):
    effect = only(
        markdown_causal_effect(spark, simulate_sales_with_uplift(inputs, lift))
    )
    assert (effect["category"], effect["depth_band"]) == ("bags", "10% to 20%")
    assert effect["n_matched"] >= 0.999 * effect["n_cuts"]
    assert effect["lift"] == pytest.approx(lift, abs=0.05)
    assert effect["elasticity"] == pytest.approx(
        math.log(1 + lift) / math.log(0.85), abs=0.3
    )
    counterfactual_margin = 100 * effect["expected_units"]
    assert effect["extra_margin"] == pytest.approx(
        70 * effect["units"] - counterfactual_margin
    )


@pytest.mark.parametrize("tables", ["typical_dir", "awkward_dir"])
def test_causal_effect_counts_every_markdown(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    effects = collect_rows(markdown_causal_effect(spark, data_dir))
    assert sum(row["n_cuts"] for row in effects) == len(
        run_statement(data_dir, "markdown_uplift")
    )
    float_values = [
        value for row in effects for value in row.values() if isinstance(value, float)
    ]
    assert all(map(math.isfinite, float_values))


def test_unmatched_best_seller_is_included_and_reported_separately(spark, inputs):
    # SKU -> (price after the run, units in the prior four weeks, units in the following week).
    skus = {"best": (170.0, 4000, 3000), "cut": (170.0, 7, 5), "held": (200.0, 7, 2)}
    archive, moves = [], []
    for sku, (price, *units) in skus.items():
        for day, price, qty in zip(
            (MARKDOWN_DATE - timedelta(7), MARKDOWN_DATE), (200.0, price), units
        ):
            archive.append({"sku": sku, "calc_date": day, "pb_im_arc": price})
            moves.append(move(len(moves), "sale", day.isoformat(), sku=sku, qty=qty))
    effect = only(
        markdown_causal_effect(spark, inputs(price_archive=archive, stock_moves=moves))
    )
    assert (effect["n_cuts"], effect["n_matched"]) == (2, 1)
    assert (effect["units"], effect["unmatched_units"]) == (3005, 3000)
    assert effect["expected_units"] == pytest.approx(4001 / 4 + 2)
    assert effect["extra_units"] - effect["unmatched_extra_units"] == pytest.approx(3)


def brute_force_max_earnings(article):
    """Return the maximum earnings over non-increasing integer price paths within floor and step limits."""
    cost = article["eur_cost_price"]
    top_price = article["top_price"]

    @cache
    def maximize_earnings(week, price, units_sold):
        if week > article["n_weeks"]:
            return -WRITE_DOWN * cost * max(article["units_to_goal"] - units_sold, 0)
        min_price = max(article["floor_price"], cost / (cost / price + article["step"]))
        outcomes = []
        for next_price in range(math.ceil(min_price), price + 1):
            demand = (
                article["weekly_units"]
                * (next_price / top_price) ** article["elasticity"]
            )
            units = min(demand, article["available_qty"] - units_sold)
            outcomes.append(
                units * (next_price - cost)
                + maximize_earnings(week + 1, next_price, units_sold + units)
            )
        return max(outcomes)

    return maximize_earnings(1, int(top_price), 0.0)


def test_plan_earnings_match_brute_force_optimum(spark):
    rng = np.random.default_rng(5)
    base_prices = {
        "eur_cost_price": 30.0,
        "pb_im": 70.0,
        "top_price": 70.0,
        "floor_price": 33.0,
    }
    # With 149 feasible prices, only three weeks can be searched exhaustively.
    high_prices = {name: 4 * amount for name, amount in base_prices.items()}
    articles = {}
    for n in range(90):
        stock = int(rng.integers(5, 80 if n < 60 else 30))
        articles[f"s{n}"] = (base_prices if n < 60 else high_prices) | {
            "sku": f"s{n}",
            "available_qty": stock,
            "n_weeks": 4 if n < 60 else 3,
            "step": float(rng.choice([0.05, 0.10])),
            "units_to_goal": stock * float(rng.choice([0.0, 0.5, 0.9])),
            "weekly_units": rng.uniform(0.5, 6.0),
            "elasticity": -rng.uniform(0.5, 4.0),
        }
    plans = defaultdict(list)
    for row in collect_rows(
        optimize_markdown_plans(
            frame(spark, ARTICLE_SCHEMA, articles.values()), RUN_DATE
        )
    ):
        plans[row["sku"]].append(row)
    optimality_gaps = []
    for sku, article in articles.items():
        unit_shortfall = article["units_to_goal"] - sum(
            row["expected_units"] for row in plans[sku]
        )
        margin = sum(row["expected_margin"] for row in plans[sku])
        earnings = margin - WRITE_DOWN * article["eur_cost_price"] * max(
            unit_shortfall, 0
        )
        optimality_gaps.append(
            abs(brute_force_max_earnings(article) - earnings) / margin
        )
    # Allow small gaps: an uneven mix of integer prices occasionally fits the stock slightly better.
    assert np.mean(np.array(optimality_gaps) < 1e-12) > 0.95
    assert max(optimality_gaps) < 3e-4
    assert sum(plan[-1]["expected_stock"] == 0 for plan in plans.values()) > 10


def test_plans_apply_price_increase_rules_and_target_clearance_of_aged_stock(
    spark, inputs
):
    products = [
        make_product(sku="lifted", pb_im=80.0),
        make_product(sku="capped", pb_im=80.0, pb_row1=109.8),
        make_product(sku="never lifted", pb_im=80.0, season="SS25"),
    ]
    data_dir = inputs(products=products)
    plans = collect_rows(optimal_markdown_plan(spark, data_dir))
    prices = {(row["sku"], row["planned_price"]) for row in plans}
    assert prices == {("lifted", 96), ("capped", 109.8 / 1.22), ("never lifted", 80)}
    margins_df = repricing.margins_with_promotions(
        Tables(spark, data_dir), DEFAULT_RULES
    )
    aged_stock_df = select_plannable_articles(margins_df, DEFAULT_RULES).filter(
        "cohort = 'last'"
    )
    assert only(aged_stock_df)["units_to_goal"] == 8


@pytest.mark.parametrize("tables", ["typical_dir", "awkward_dir"])
def test_plans_satisfy_pricing_and_stock_constraints(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    feed_rows = defaultdict(list)
    plans = defaultdict(list)
    for row in run_statement(data_dir, "priced_stock"):
        amounts = (
            row[name] or 0 for name in ("available_qty", "eur_cost_price", "pb_im")
        )
        if row["sku"] is not None and row["in_promo"] == "N" and min(amounts) > 0:
            feed_rows[row["sku"]].append(row)
    for row in collect_rows(
        optimal_markdown_plan(spark, data_dir).orderBy("calc_date")
    ):
        plans[row["sku"]].append(row)
    assert plans.keys() == feed_rows.keys()

    for sku, plan in plans.items():
        n_weeks = 13 if plan[0]["cohort"] == "new" else 9
        run_dates = [RUN_DATE + timedelta(weeks=n) for n in range(n_weeks)]
        assert [row["calc_date"] for row in plan] == run_dates
        assert all(
            row["expected_units"] >= 0 and row["expected_stock"] >= 0 for row in plan
        )
        assert any(satisfies_constraints(plan, article) for article in feed_rows[sku])


def satisfies_constraints(plan, article):
    retail_cap = (
        article["pb_row1"] / 1.22 if (article["pb_row1"] or 0) > 0 else math.inf
    )
    margin_floor = (
        article["calculated_tm"] if article["eos_tm"] is None else article["eos_tm"]
    )
    cost = article["eur_cost_price"]
    start_price = article["pb_im"]
    if article["actual_gm_im"] < article["new_tm"] and margin_floor < 1:
        start_price = max(start_price, math.ceil(cost / (1 - margin_floor)))
    margins = [
        1 - cost / min(start_price, retail_cap),
        *(row["planned_tm"] for row in plan),
    ]
    reductions = [before - after for before, after in zip(margins, margins[1:])]
    return (
        all(
            0 <= reduction <= abs(article["max_reduction"]) + 1e-9
            for reduction in reductions
        )
        and margins[-1] >= min(margin_floor, margins[0]) - 1e-9
        and sum(row["expected_units"] for row in plan)
        <= article["available_qty"] + 1e-9
    )

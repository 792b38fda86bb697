"""Test pricing invariants and the effects of rule configuration changes."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from hemline import DEFAULT_RULES, Season, Tables
from hemline.plans import repricing
from hemline.plans.margins import (
    carryover_margins,
    in_season_margins,
    last_season_margins,
)
from hemline.plans.prices import price_catalog, price_cohort, price_resellers
from hemline.quality.feeds import unpriced_sku_reasons
from hemline.rules import CarryoverExemption, PriceOverride
from hemline.schemas import LOOKUP_KEYS
from hemline.seasons import AUTUMN_2026, COHORTS
from hemline.settings import SettingsError, load_database, load_rules, apply_settings
from tests.support import (
    assert_same_rows,
    make_carryover,
    configured,
    only,
    make_product,
    collect_rows,
)

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


@pytest.fixture(scope="module")
def catalog(spark, awkward_dir):
    return collect_rows(price_catalog(spark, awkward_dir))


def test_in_season_margins_never_fall_below_the_floor(spark, awkward_dir):
    assert all(
        r["new_tm"] >= r["eos_tm"]
        for r in collect_rows(in_season_margins(spark, awkward_dir))
    )


def test_last_season_margins_never_increase_for_priced_products(spark, awkward_dir):
    assert (
        last_season_margins(spark, awkward_dir)
        .filter("pb_im > 0 AND tm_diff > 0")
        .isEmpty()
    )


def test_carryover_margins_increase_only_for_existing_products(spark, awkward_dir):
    margins = collect_rows(carryover_margins(spark, awkward_dir))
    assert {row["co_status"] for row in margins if (row["tm_diff"] or 0) > 0} == {
        "Existing CO"
    }


def test_im_price_never_exceeds_net_retail(catalog):
    im_priced_rows = [
        row for row in catalog if row["im_exc"] == "n" and row["new_pb_im"] is not None
    ]
    assert im_priced_rows
    assert all(row["new_pb_im"] <= row["pb_row1"] / 1.22 for row in im_priced_rows)


def test_rows_reported_as_priced_match_catalog(spark, awkward_dir, catalog):
    columns = ["sku", "brand", "stock_on_hand"]
    priced_df = (
        unpriced_sku_reasons(spark, awkward_dir)
        .filter("outcome = 'priced'")
        .select(columns)
    )
    assert_same_rows(
        collect_rows(priced_df),
        [{name: row[name] for name in columns} for row in catalog],
    )


def test_prices_are_independent_of_spark_config(spark, awkward_dir, catalog):
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, spark_conf):
        assert_same_rows(collect_rows(price_catalog(spark, awkward_dir)), catalog)


def test_duplicate_lookup_rows_do_not_affect_prices(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    lookups = {name: tables[name].union(tables[name]) for name in LOOKUP_KEYS}
    tables_with_duplicates = Tables(spark, tables, **lookups)
    expected, actual = (
        collect_rows(
            repricing.catalog(source, DEFAULT_RULES).select(
                "sku", "new_pb_im", "new_pb_ce"
            )
        )
        for source in (tables, tables_with_duplicates)
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("cohort", COHORTS)
def test_summaries_sort_by_stock_value_descending_with_nulls_last(
    spark, awkward_dir, cohort
):
    summary_df = price_cohort(Tables(spark, awkward_dir), DEFAULT_RULES, cohort)
    values = [row["stock_on_hand"] for row in collect_rows(summary_df)]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=True
    )
    assert values == sorted_non_null + [None] * values.count(None)


def test_catalog_applies_optional_rules(spark, inputs):
    high_sell_through = {
        "season": "SS25",
        "available_qty": 1,
        "net_whs_value": -900.0,
        "pb_im": 70.0,
    }
    data_dir = inputs(
        products=[
            make_product(sku="reset", **high_sell_through),
            make_product(sku="overridden", season_group="4. Restricted Categories"),
            make_product(sku="ordinary"),
        ],
        carryover=[
            make_carryover(sku="shielded", sold_lm=4),
            make_carryover(sku="ratcheted", co_status="other"),
        ],
        price_archive=[
            {"sku": "ratcheted", "calc_date": date(2026, 1, 27), "pb_im_arc": 160.0}
        ],
    )
    optional_rules = {
        "price_ratchet": True,
        "carryover_shield": "overstocked_existing",
        "reset_from_sell_through": 0.9,
        "restricted_override": {"threshold": 0.2, "factor": 0.8},
    }
    rules = apply_settings(DEFAULT_RULES, {"optional": optional_rules})
    prices = dict(
        price_catalog(spark, data_dir, rules).select("sku", "new_pb_im").collect()
    )
    assert prices == {
        "reset": 100,
        "overridden": 240,
        "ordinary": 167,
        "ratcheted": 160,
    }


def test_aged_stock_with_infinite_margins_can_be_dropped(spark, inputs):
    tables = Tables(
        spark,
        inputs(products=[make_product(season="SS25", available_qty=0, pb_im=0.0)]),
    )
    assert only(price_cohort(tables, DEFAULT_RULES, "last"))["new_pb_im"] == 0
    rules = apply_settings(DEFAULT_RULES, {"optional": {"drop_infinite_margins": True}})
    assert price_cohort(tables, rules, "last").isEmpty()


def test_bands_cover_rules_and_scope_are_configurable(spark, inputs):
    settings = {
        "scope": {"excluded_brands": [], "min_age_days": 0},
        "ladders": {
            "last": {"bands": {"Outlet": [{"below": 0.5, "margin": 0.2, "step": -1}]}}
        },
        "cover_rules": [
            {"status": "Core", "margin": 0.6, "step": 0, "may_raise": True}
        ],
    }
    recently_published = {"brand": "Norvask Outlet", "publishing_date": "2026-02-02"}
    data_dir = inputs(
        products=[
            make_product(
                sku="banded", season="SS25", season_group="Outlet", **recently_published
            )
        ],
        carryover=[make_carryover(sku="covered", co_status="Core", avg_ops_date=None)],
    )
    rows = collect_rows(
        price_catalog(spark, data_dir, apply_settings(DEFAULT_RULES, settings))
    )
    assert {row["sku"]: row["new_pb_xsln1"] for row in rows} == {
        "banded": 125,
        "covered": 250,
    }


def test_new_market_can_be_defined_in_settings(spark, inputs):
    swiss_market = {
        "name": "ch",
        "reseller_book": "CH_B",
        "retail_book": "CH",
        "cost_key": "CH",
        "fx": 2,
    }
    rules = apply_settings(
        DEFAULT_RULES, {"resellers": {"markets": [swiss_market], "lnbx_market": "ch"}}
    )
    data_dir = inputs(
        products=[make_product()],
        variable_costs=[{"price_column": "CH", "total": 0.15}],
    )
    row = only(price_resellers(spark, data_dir, rules))
    assert row["ch_ab_new"] == row["lnbx_new"] == 250


def test_rules_file_overrides_only_specified_keys():
    rules = load_rules(EXAMPLES_DIR / "autumn_rules.toml")
    assert rules.calendar == AUTUMN_2026
    assert rules.optional.carryover_shield is CarryoverExemption.OVERSTOCKED_EXISTING
    assert rules.optional.restricted_override == PriceOverride(
        threshold=0.2, factor=0.8
    )
    default_goals = DEFAULT_RULES.pacing["current"].goals
    goal_overrides = {
        "3. Seasonal": replace(default_goals["3. Seasonal"], sell_through=0.8)
    }
    assert rules.pacing["current"].goals == default_goals | goal_overrides
    assert rules.ladders == DEFAULT_RULES.ladders


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"scop": {}}, "rules has no scop"),
        (
            {"scope": {"min_age_days": "14"}},
            "rules.scope.min_age_days must be of type int",
        ),
        ({"reduced_brands": "Quenlow"}, "must be of type list"),
        ({"cover_rules": [{"status": "Core"}]}, r"cover_rules\[0\].*step"),
        ({"optional": {"carryover_shield": "all"}}, "not a valid CarryoverShield"),
        ({"calendar": {"last": "AW25"}}, "must differ"),
        ({"calendar": {"new": {"code": "Spring"}}}, "not of the form"),
        ({"resellers": {"cohorts": ["older"]}}, "unknown cohorts"),
        ({"resellers": {"lnbx_market": "ch"}}, "not one of the markets"),
        ({"pacing": {"new": {"horizon": "last"}}}, "horizon"),
        ({"ladders": {"new": {"bands": {}, "lifts": False}}}, "exactly last and old"),
    ],
)
def test_invalid_setting_raises_descriptive_error(settings, message):
    with pytest.raises(SettingsError, match=message):
        apply_settings(DEFAULT_RULES, settings)


def test_season_supports_custom_start_months():
    season = Season("AW27", date(2028, 1, 1), start_months={8: ("Capes",)})
    assert season.start_dates() == {"capes": date(2027, 8, 1)}


def test_database_credentials_are_read_from_environment(monkeypatch):
    # These are dummy credentials for the test.
    monkeypatch.setenv("PRICING_DB_USER", "reader")
    monkeypatch.delenv("PRICING_DB_PASSWORD", raising=False)
    with pytest.raises(SettingsError, match="PRICING_DB_PASSWORD"):
        load_database(EXAMPLES_DIR / "database.toml")
    monkeypatch.setenv("PRICING_DB_PASSWORD", "made-up")
    database = load_database(EXAMPLES_DIR / "database.toml")
    assert database.properties == {"user": "reader", "password": "made-up"}
    assert "made-up" not in repr(database)
    assert database.tables["promos"].split_points == ("g", "n", "t")

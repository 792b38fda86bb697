"""Set margins for carry-over stock from its weeks of cover at the recent sales rate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, when

from hemline.functions.choices import typed_literal, first_match
from hemline.functions.dates import leading_date
from hemline.functions.numeric import at_most, divide
from hemline.rules import CoverRule, Rules

# The feed's stock movement columns and their lookback period in days.
MOVEMENTS = ("received_lm", "returned_lm", "sold_lm")
MOVEMENT_DAYS = 30

_OUTCOME_SCHEMA = "struct<margin: double, step: double, may_raise: boolean>"


def with_coverage(stock: DataFrame) -> DataFrame:
    """Add ``coverage`` (weeks of cover) and the intermediate columns used to compute it.

    ``stock_qty_lm`` is the opening stock for the period. ``availability`` is the mean number of
    days a unit was available for sale, so that a late delivery isn't mistaken for a slow seller.
    """
    received, returned, sold = (col(name) for name in MOVEMENTS)
    available_qty = col("available_qty")
    opening_qty = col("stock_qty_lm").cast("double")
    days_since_receipt = datediff("calc_date", leading_date(col("avg_ops_date")))
    unit_days = opening_qty * MOVEMENT_DAYS + received * days_since_receipt.cast(
        "double"
    )
    return (
        stock.fillna(0, subset=MOVEMENTS)
        .withColumn("stock_qty_lm", available_qty - received - returned + sold)
        .withColumn("_unit_days", unit_days)
        .withColumn("availability", divide(col("_unit_days"), opening_qty + received))
        .withColumn("sales_velocity", divide(sold, col("availability")))
        .withColumn("coverage", divide(available_qty, col("sales_velocity")) / 7.0)
        .drop("_unit_days")
    )


def with_cover_margin(
    stock: DataFrame, rules: Rules, step_scale: Column | float
) -> DataFrame:
    """Add the matching cover rule's margin (``calculated_tm``), its step and ``new_tm``.

    ``stock`` must be the output of ``with_coverage``. Rows that match no rule keep their margin.
    """
    default_rule = CoverRule(status="", step=0.0)
    outcomes = typed_literal(
        [*map(asdict, rules.cover_rules), asdict(default_rule)],
        f"array<{_OUTCOME_SCHEMA}>",
    )
    margin = col("actual_gm_im")
    step = col("_rule.step")
    rule_columns = {
        "calculated_tm": coalesce(col("_rule.margin"), margin + step),
        "max_reduction": step * step_scale,
    }
    margin_floor = lit(rules.carryover_floor)
    stepped_margin = greatest(
        "calculated_tm", margin + col("max_reduction"), margin_floor
    )
    new_margin = when(col("_rule.may_raise"), stepped_margin).otherwise(
        at_most(margin, stepped_margin)
    )
    return (
        stock.withColumn(
            "_rule", outcomes[_first_matching_rule_index(rules.cover_rules)]
        )
        .withColumns(rule_columns)
        .withColumn("new_tm", new_margin)
        .drop("_rule")
    )


def _first_matching_rule_index(rules: Sequence[CoverRule]) -> Column:
    """Return the index of the first rule that a row matches, or ``len(rules)`` if none does."""
    status = col("co_status")
    available_qty = col("available_qty")
    coverage = col("coverage")
    cases = []
    for index, rule in enumerate(rules):
        condition = status == rule.status
        if rule.qty_above is not None:
            condition &= available_qty > rule.qty_above
        if rule.cover_above is not None:
            condition &= coverage > rule.cover_above
        if rule.cover_below is not None:
            condition &= coverage < rule.cover_below
        cases.append((condition, index))
    return first_match(cases, default=len(rules))

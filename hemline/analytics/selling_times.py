"""Time-to-sell survival analysis, treating unsold units as right-censored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lit,
    lower,
    product,
    unix_micros,
    when,
)

from hemline.functions.dates import utc_midnight
from hemline.functions.numeric import sum_where
from hemline.operators.ledger import SALE, counted_moves, is_kind
from hemline.operators.running_totals import with_prior_totals
from hemline.rules import DEFAULT_RULES, Rules
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import materialize_result

_MICROS_PER_WEEK = 168 * 3_600_000_000


def compute_unit_ages(
    moves: DataFrame, cutoff: Column, salt: str | None = None
) -> DataFrame:
    """Return batches of ``n_units`` that share a ``sku``, ``age_weeks`` and ``sold`` status.

    Arrivals are matched to sales in FIFO order, and unsold units age until ``cutoff``. SKUs whose
    ``salt`` from ``counted_moves`` is null are processed within their existing partition. Other
    SKUs may be skewed, so they are distributed across multiple tasks.
    """
    moves = moves.withColumn("is_sale", is_kind(SALE))
    skewed_moves = moves.filter(col(salt).isNotNull()) if salt else moves
    qty_by_timestamp = skewed_moves.groupBy("sku", "is_sale", "moved_at").agg(
        F.sum("qty").alias("qty")
    )
    batches = _runs(
        materialize_result(
            lambda: _build_fifo_lots(qty_by_timestamp, ["sku"], spread=True)
        ),
        ["sku"],
        spread=True,
    )
    if salt:
        unsalted_moves = moves.filter(col(salt).isNull())
        keys = ["sku", salt]
        batches = batches.union(
            _runs(
                _build_fifo_lots(unsalted_moves, keys, spread=False), keys, spread=False
            )
        )
    sold_at = col("sold_at")
    age_micros = unix_micros(coalesce(sold_at, cutoff)) - unix_micros("arrived_at")
    age_weeks = floor(greatest(age_micros, lit(0)) / _MICROS_PER_WEEK).cast("int")
    is_sold = sold_at.isNotNull()
    return batches.select(
        "sku", age_weeks.alias("age_weeks"), is_sold.alias("sold"), "n_units"
    )


def _build_fifo_lots(moves: DataFrame, keys: Sequence[str], spread: bool) -> DataFrame:
    """Assign each lot a unit range ``(start, end]``, numbering sales and arrivals separately.

    Sales sort first, so an arrival's ``sold_ahead`` is the total units sold for its SKU.
    """
    is_sale, qty = col("is_sale"), col("qty")
    quantities = moves.withColumn("sold", when(is_sale, qty))
    order = [is_sale.desc(), col("moved_at")]
    prior_totals = {"sold_ahead": "sold", "units_ahead": "qty"}
    start = col("units_ahead") - when(is_sale, 0).otherwise(col("sold_ahead"))
    return with_prior_totals(
        quantities, keys, order, prior_totals, spread=spread
    ).select(
        *keys,
        "is_sale",
        "moved_at",
        "sold_ahead",
        start.alias("start"),
        (start + qty).alias("end"),
    )


def _runs(lots: DataFrame, keys: Sequence[str], spread: bool) -> DataFrame:
    """Match lots into batches of ``n_units`` sharing an ``arrived_at`` and a nullable ``sold_at``.

    The end of every arrival or sale lot is a batch boundary. In descending unit order, each lot is
    matched to the last seen lot of the opposite kind, and the batch begins at the greater of their
    starts. The cost therefore scales with the number of moves, not the number of units.
    """
    is_sale = col("is_sale")
    moved_at = col("moved_at")
    start = col("start")
    kind_columns = {
        "sale_at": when(is_sale, moved_at),
        "sale_start": when(is_sale, start),
        "arrival_at": when(~is_sale, moved_at),
        "arrival_start": when(~is_sale, start),
    }
    fill_columns = {f"next_{name}": name for name in kind_columns}
    descending_order = [desc("end"), is_sale]
    matched_lots = with_prior_totals(
        lots.withColumns(kind_columns), keys, descending_order, {}, fill_columns, spread
    )
    # The range of unsold units starts after the last unit sold.
    sale_start = coalesce("next_sale_start", "sold_ahead")
    matched_start = when(is_sale, col("next_arrival_start")).otherwise(sale_start)
    return matched_lots.select(
        "sku",
        coalesce("arrival_at", "next_arrival_at").alias("arrived_at"),
        coalesce("sale_at", "next_sale_at").alias("sold_at"),
        (col("end") - greatest(start, matched_start)).alias("n_units"),
    ).filter("n_units > 0 AND arrived_at IS NOT NULL")


def estimate_sell_through_curves(unit_ages: DataFrame, group_col: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of each group's units sold by each age.

    Each window partition has one row per week of age.
    """
    is_sold, n_units = col("sold"), col("n_units")
    group_window = Window.partitionBy(group_col)
    at_risk = F.sum(col("n_sold") + col("n_unsold")).over(
        group_window.orderBy(desc("age_weeks"))
    )
    survival = product(1 - col("n_sold") / col("n_at_risk")).over(
        group_window.orderBy("age_weeks")
    )
    return (
        unit_ages.groupBy(group_col, "age_weeks")
        .agg(
            sum_where(is_sold, n_units).alias("n_sold"),
            sum_where(~is_sold, n_units).alias("n_unsold"),
        )
        .select(
            group_col, "age_weeks", at_risk.alias("n_at_risk"), "n_sold", "n_unsold"
        )
        .withColumn("sold_share", 1 - survival)
    )


def time_to_sell_curves(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each subcategory's cumulative sell-through by age in weeks.

    Pacing assumes this curve is linear. Receipts and returns both count as arrivals. A SKU's
    subcategory is the maximum lowercased value across its product rows, or null if there is none.
    """
    tables = Tables(spark, inputs)
    cutoff = utc_midnight(rules.calendar.run_date)
    ledger = tables["stock_moves"].filter(col("moved_at") < cutoff)
    moves = counted_moves(ledger, "sku", "kind", "qty", "moved_at", salt="salt")
    unit_ages = (
        compute_unit_ages(moves, cutoff, salt="salt")
        .groupBy("sku", "age_weeks", "sold")
        .agg(F.sum("n_units").alias("n_units"))
    )
    subcats = (
        tables["products"].groupBy("sku").agg(F.max(lower("subcat")).alias("subcat"))
    )
    return estimate_sell_through_curves(
        unit_ages.join(subcats, "sku", "left"), "subcat"
    )

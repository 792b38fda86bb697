"""Inventory reports: ABC classification, weeks of cover, stock ageing and stockouts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    inline_outer,
    least,
    lit,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from hemline.functions.choices import first_match, record
from hemline.functions.dates import utc_day, utc_midnight
from hemline.functions.numeric import divide_or_null, sum_where
from hemline.operators.cover import MOVEMENT_DAYS
from hemline.operators.ledger import (
    RECEIPT,
    RETURN,
    SALE,
    counted_moves,
    is_kind,
    stock_change,
)
from hemline.operators.relational import lookup_join
from hemline.operators.running_totals import with_prior_totals
from hemline.plans import repricing
from hemline.rules import DEFAULT_RULES, Rules
from hemline.sources.tables import Inputs, Tables

# An article gets the first class whose threshold exceeds the value share of higher-ranked articles.
ABC_THRESHOLDS = {"A": 0.8, "B": 0.95}


def assign_abc_classes(stock: DataFrame) -> DataFrame:
    """Rank in-stock articles by value and assign ABC classes by the value share ranked above."""
    in_stock = stock.filter((col("available_qty") > 0) & (col("eur_cost_price") > 0))
    value_counts = (
        in_stock.groupBy("stock_on_hand")
        .count()
        .withColumn("value", col("stock_on_hand") * col("count"))
    )
    prior_totals = {"n_above": "count", "value_above": "value"}
    ranked = with_prior_totals(value_counts, [], [desc("stock_on_hand")], prior_totals)
    total_value = ranked.agg(F.sum("value")).scalar()
    share = col("share_before")
    value_ranks = ranked.select(
        "stock_on_hand",
        (col("n_above") + 1).alias("value_rank"),
        divide_or_null(col("value_above"), total_value).alias("share_before"),
    )
    abc_class = first_match(
        ((share < limit, name) for name, limit in ABC_THRESHOLDS.items()), "C"
    )
    articles = in_stock.select("sku", "stock_on_hand")
    return lookup_join(articles, value_ranks, "stock_on_hand").withColumn(
        "abc_class", abc_class
    )


def stock_value_abc(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank all in-scope stock by value and classify it as A, B or C."""
    return assign_abc_classes(repricing.stock(Tables(spark, inputs), rules))


def compute_weeks_of_cover(ledger: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Compute stock, recent sales and weeks of cover per SKU at the start of each run date.

    All dates are computed in one aggregation, so each move is shuffled once, not once per date.
    """
    day = col("day")

    def build_snapshot(run_date: date) -> Column:
        is_before_run = day < run_date
        is_recent = is_before_run & (day >= run_date - timedelta(days=MOVEMENT_DAYS))
        return record(
            calc_date=run_date,
            on_hand=F.sum(when(is_before_run, col("change"))),
            sold_30d=sum_where(is_recent & col("sale"), -col("change")),
        )

    on_hand = col("on_hand")
    units_sold = col("sold_30d")
    moves = counted_moves(
        ledger,
        "sku",
        utc_day(col("moved_at")).alias("day"),
        stock_change().alias("change"),
        is_kind(SALE).alias("sale"),
    )
    return (
        moves.groupBy("sku")
        .agg(array(*map(build_snapshot, run_dates)).alias("positions"))
        .select("sku", inline_outer("positions"))
        .filter(on_hand.isNotNull())
        .withColumn(
            "cover_weeks", try_divide(on_hand, units_sold / float(MOVEMENT_DAYS)) / 7.0
        )
        .withColumn("unsold", (on_hand > 0) & (units_sold == 0))
    )


def rolling_stock_cover(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES, n_runs: int = 8
) -> DataFrame:
    """Report stock, 30-day sales and weeks of cover per SKU for the last ``n_runs`` run dates."""
    run_dates = [
        rules.calendar.run_date - timedelta(weeks=offset) for offset in range(n_runs)
    ]
    return compute_weeks_of_cover(
        Tables(spark, inputs)["stock_moves"], sorted(run_dates)
    )


def compute_remaining_fifo_lots(ledger: DataFrame, run_date: date) -> DataFrame:
    """Compute each receipt's remaining units at the start of ``run_date``, assuming FIFO."""
    prior_moves = ledger.filter(col("moved_at") < utc_midnight(run_date))
    net_sales = (
        counted_moves(
            prior_moves, "sku", stock_change().alias("change"), kinds=[SALE, RETURN]
        )
        .groupBy("sku")
        .agg((-F.sum("change")).alias("gone"))
    )
    receipts = counted_moves(
        prior_moves, "sku", "moved_at", "qty", "unit_price", kinds=[RECEIPT]
    )
    fifo_order = [col("moved_at"), col("move_id")]
    lots = with_prior_totals(receipts, ["sku"], fifo_order, {"units_ahead": "qty"})
    units_left = least("qty", col("units_ahead") + col("qty") - zeroifnull("gone"))
    return (
        lookup_join(lots, net_sales, "sku")
        .withColumns(
            {"received_on": utc_day(col("moved_at")), "units_left": units_left}
        )
        .filter(col("units_left") > 0)
        .select(
            "move_id",
            "sku",
            "received_on",
            datediff(lit(run_date), "received_on").alias("age_days"),
            "units_left",
            (col("units_left") * col("unit_price")).alias("value_left"),
        )
    )


def stock_ageing(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report stock on hand and its age per receipt, to identify the oldest inventory."""
    return compute_remaining_fifo_lots(
        Tables(spark, inputs)["stock_moves"], rules.calendar.run_date
    )


def find_stockout_periods(moves: DataFrame, cutoff: Column) -> DataFrame:
    """Find each maximal interval in which a SKU's balance is zero or negative.

    Moves with the same timestamp are applied together. For an ongoing stockout, ``out_to`` is null
    and the duration is measured up to ``cutoff``.
    """
    order = [col("moved_at")]
    out_from = col("out_from")
    out_to = col("out_to")
    net_changes = moves.groupBy("sku", "moved_at").agg(
        F.sum(stock_change()).alias("change"), count("*").alias("n_moves")
    )
    prior_totals = {"opening": "change", "n_earlier": "n_moves"}
    balance = col("opening") + col("change")
    was_out_of_stock = (col("n_earlier") > 0) & (col("opening") <= 0)
    # Keep rows that start, continue or end a stockout. A running count of starts is the period id.
    stockout_events = (
        with_prior_totals(net_changes, ["sku"], order, prior_totals)
        .filter(was_out_of_stock | (balance <= 0))
        .select(
            "sku",
            "moved_at",
            balance.alias("balance"),
            (~was_out_of_stock).cast("int").alias("starts"),
        )
    )
    duration_micros = unix_micros(coalesce(out_to, cutoff)) - unix_micros(out_from)
    return (
        with_prior_totals(stockout_events, ["sku"], order, {"started": "starts"})
        .groupBy("sku", col("started") + col("starts"))
        .agg(
            F.min("moved_at").alias("out_from"),
            F.max(when(col("balance") > 0, col("moved_at"))).alias("out_to"),
            F.min("balance").alias("lowest_balance"),
        )
        .withColumn("days_out", duration_micros / 86_400e6)
        .select("sku", out_from, out_to, "days_out", "lowest_balance")
    )


def stockout_periods(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each SKU's stockout periods, so lost sales aren't mistaken for weak demand."""
    cutoff = utc_midnight(rules.calendar.run_date)
    ledger = Tables(spark, inputs)["stock_moves"].filter(col("moved_at") < cutoff)
    moves = counted_moves(
        ledger, "sku", "kind", "qty", "moved_at", together=["sku", "moved_at"]
    )
    return find_stockout_periods(moves, cutoff)

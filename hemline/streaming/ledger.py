"""Streaming jobs that incrementally update tables from the stock ledger.

Each job stores its table and checkpoint in a subfolder of its output, and resumes from that
checkpoint when rerun with the same output. There are no watermarks, because moves must be counted
and duplicates detected no matter how late they arrive.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from hemline.functions.dates import utc_day
from hemline.functions.numeric import sum_where
from hemline.operators.ledger import (
    RETURN,
    SALE,
    UNIT_COLUMNS,
    counted_moves,
    is_kind,
    move_value,
    join_returns_to_sales,
    returns_with_sale_reference,
    returnable_sales,
    units_by_kind,
    valid_moves,
)
from hemline.operators.relational import lookup_join, empty_dataframe
from hemline.operators.stock import sku_brands
from hemline.sources.keyed_log import KeyedLog
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import cached, materialize, resolve_output_folder
from hemline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    get_adaptive_join_conf,
    merge_stream_into_table,
    run_stream,
)


def balances(moves: DataFrame) -> DataFrame:
    """Compute the stock balance of each SKU in ``moves``."""
    last_sale_at = F.max(when(is_kind(SALE), col("moved_at"))).alias("last_sale_at")
    return _with_stock_position(
        moves.groupBy("sku").agg(*units_by_kind(), last_sale_at)
    )


def merge_balances(parts: DataFrame) -> DataFrame:
    """Merge partial ``balances`` aggregates computed from disjoint sets of moves."""
    unit_totals = [F.sum(name).alias(name) for name in UNIT_COLUMNS.values()]
    last_sale_at = F.max("last_sale_at").alias("last_sale_at")
    return _with_stock_position(parts.groupBy("sku").agg(*unit_totals, last_sale_at))


def _with_stock_position(totals: DataFrame) -> DataFrame:
    received = col("received")
    net_sold = col("sold") - col("returned")
    return totals.select(
        "sku",
        *UNIT_COLUMNS.values(),
        (received - net_sold).alias("on_hand"),
        try_divide(net_sold, received).alias("sell_through"),
        "last_sale_at",
    )


def stream_stock_balances(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each SKU's stock balance and sell-through in ``stock_balances``."""
    ledger = Tables(spark, inputs).stream("stock_moves", pace.max_files)
    moves = counted_moves(ledger, "sku", "kind", "qty", "moved_at")
    folder = resolve_output_folder(spark, output_dir) / "stock_balances"
    return merge_stream_into_table(moves, balances, merge_balances, folder, pace)


def daily_trading(moves: DataFrame, brands: DataFrame) -> DataFrame:
    """Aggregate units, revenue and refunds by day, brand and channel.

    Few moves share a SKU, day and channel, so pre-aggregating before the join would shuffle most
    rows twice. Adaptive query execution handles the skew from best-selling SKUs instead.
    """
    is_sale, qty = col("is_sale"), col("qty")
    moves_with_brand = moves.withColumn("is_sale", is_kind(SALE)).join(
        brands, "sku", "left"
    )
    return moves_with_brand.groupBy("trade_date", "brand", "channel").agg(
        sum_where(is_sale, qty).alias("sold"),
        sum_where(~is_sale, qty).alias("returned"),
        sum_where(is_sale, move_value()).alias("revenue"),
        sum_where(~is_sale, move_value()).alias("refunds"),
    )


def merge_trading(parts: DataFrame) -> DataFrame:
    """Merge partial ``daily_trading`` aggregates computed from disjoint sets of moves."""
    totals = [
        F.sum(name).alias(name) for name in ("sold", "returned", "revenue", "refunds")
    ]
    return parts.groupBy("trade_date", "brand", "channel").agg(*totals)


def stream_daily_trading(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily units, revenue and refunds in ``daily_trading``.

    Late-arriving moves update their original trade date. Brands are snapshotted from the feeds
    when the stream starts.
    """
    tables = Tables(spark, inputs)
    brands = materialize(sku_brands(tables.feeds()))
    ledger = tables.stream("stock_moves", pace.max_files)
    trade_date = utc_day(col("moved_at")).alias("trade_date")
    columns = ("sku", "kind", "channel", "qty", "unit_price", trade_date)
    moves = counted_moves(ledger, *columns, kinds=[SALE, RETURN])
    folder = resolve_output_folder(spark, output_dir) / "daily_trading"
    aggregate_fn = partial(daily_trading, brands=brands)
    return merge_stream_into_table(
        moves, aggregate_fn, merge_trading, folder, pace, get_adaptive_join_conf(spark)
    )


def get_non_promo_costs(feeds: DataFrame, promos: DataFrame) -> DataFrame:
    """Return the maximum cost per SKU, excluding promoted SKUs, which may sell below cost."""
    costs = (
        feeds.groupBy("sku")
        .agg(F.max("eur_cost_price").alias("eur_cost_price"))
        .dropna()
    )
    return costs.join(promos.select("sku").distinct(), "sku", "left_anti")


def find_below_cost_sales(ledger: DataFrame, costs: DataFrame) -> DataFrame:
    """Return sales priced below their SKU's cost. Deduplication runs last, when few rows remain."""
    sales = valid_moves(ledger, [SALE]).select(
        "move_id", "sku", "channel", "moved_at", "qty", "unit_price"
    )
    cost = col("eur_cost_price")
    unit_price = col("unit_price")
    alerts = (
        lookup_join(sales, costs, "sku", how="inner")
        .filter(unit_price < cost)
        .distinct()
    )
    return alerts.withColumn("loss", (cost - unit_price) * col("qty"))


def stream_below_cost_alerts(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append one alert to ``below_cost_alerts`` for each sale below cost outside a promotion.

    The stream is stateless: new alerts are deduplicated against the stored ones. Costs and
    promotions are snapshotted when the stream starts.
    """
    tables = Tables(spark, inputs)
    costs = materialize(get_non_promo_costs(tables.feeds(), tables["promos"]))
    ledger = tables.stream("stock_moves", pace.max_files)
    folder = resolve_output_folder(spark, output_dir) / "below_cost_alerts"
    schema = find_below_cost_sales(empty_dataframe(spark, ledger.schema), costs).schema
    alerts_log = KeyedLog(folder / "table", schema, key="move_id", order="move_id")

    def append_alerts(batch_df: DataFrame, _: int) -> None:
        with cached(find_below_cost_sales(batch_df, costs)) as batch_alerts:
            alerts_log.append_new(batch_alerts)

    run_stream(ledger.writeStream.foreachBatch(append_alerts), folder, pace)
    return alerts_log.read()


def refunds(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Join returns made within the return window to their sales and compute each refund."""
    return join_returns_to_sales(returns, sales).select(
        "return_id",
        "sale_id",
        "sku",
        "channel",
        "sold_at",
        "returned_at",
        "qty",
        move_value().alias("refund"),
    )


def stream_return_matching(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each in-window return to ``return_pairs`` once both it and its sale have arrived.

    Sales and returns are buffered in tables rather than in streaming state, which would send all
    returns of one sale to a single task. Each batch reads only the sale ID ranges it references.
    """
    ledger = Tables(spark, inputs).stream("stock_moves", pace.max_files)
    folder = resolve_output_folder(spark, output_dir) / "return_pairs"
    empty_moves = empty_dataframe(spark, ledger.schema)
    empty_returns = returns_with_sale_reference(empty_moves)
    empty_sales = returnable_sales(empty_moves)
    sales_log = KeyedLog(
        folder / "sales", empty_sales.schema, key="sale_id", order="sale_id"
    )
    returns_log = KeyedLog(
        folder / "returns", empty_returns.schema, key="return_id", order="sale_id"
    )
    schema = refunds(empty_returns, empty_sales).schema
    pairs_log = KeyedLog(folder / "table", schema, key="return_id", order="return_id")

    def filter_by_range(df: DataFrame, range_filter: Column | None) -> DataFrame:
        return df.filter(lit(False) if range_filter is None else range_filter)

    def match_returns(batch_df: DataFrame, _: int) -> None:
        # Deduplication takes two passes, so filter the batch down to its few returns first.
        moves = batch_df.select("move_id", "kind", "sale_id", "sku", "qty", "moved_at")
        with (
            cached(valid_moves(moves, [RETURN])) as return_moves,
            cached(returns_with_sale_reference(return_moves)) as batch_returns,
            cached(returnable_sales(batch_df)) as batch_sales,
        ):
            returns_range = returns_log.range_of(batch_returns)
            return_moves.unpersist()
            # If nothing is stored yet, skip the lookup and avoid reading the sales back.
            is_first_batch = not (sales_log.exists() or returns_log.exists())
            sales_range = None if is_first_batch else sales_log.range_of(batch_sales)
            sales_log.append_new(batch_sales, sales_range)
            new_return_pairs = refunds(
                batch_returns,
                filter_by_range(
                    batch_sales if is_first_batch else sales_log.read(), returns_range
                ),
            )
            new_sale_pairs = refunds(
                filter_by_range(returns_log.read(), sales_range), batch_sales
            )
            with cached(new_return_pairs.union(new_sale_pairs).distinct()) as new_pairs:
                pairs_log.append_new(new_pairs)
            returns_log.append_new(batch_returns, returns_range)

    run_stream(ledger.writeStream.foreachBatch(match_returns), folder, pace)
    return pairs_log.read()

"""Validate, deduplicate and aggregate stock movements from the warehouse ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    floor,
    lit,
    try_divide,
    unix_micros,
    when,
)

from hemline.functions.dates import utc_day, utc_midnight
from hemline.functions.numeric import sum_where
from hemline.operators.cover import MOVEMENT_DAYS
from hemline.operators.relational import deduplicate_stream, lookup_join
from hemline.operators.spreading import distinct_rows

SALE = "sale"
RETURN = "return"
RECEIPT = "receipt"
KINDS = (SALE, RETURN, RECEIPT)

# Report column holding the unit total for each movement kind.
UNIT_COLUMNS = {RECEIPT: "received", SALE: "sold", RETURN: "returned"}

# Length of the return window, measured from the time of sale.
RETURN_HOURS = 720


def valid_moves(ledger: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Filter to movements of ``kinds`` with a SKU, timestamp and positive quantity. Keeps duplicates."""
    is_valid = col("sku").isNotNull() & col("moved_at").isNotNull() & (col("qty") > 0)
    return ledger.filter(is_valid & col("kind").isin(*kinds))


def counted_moves(
    ledger: DataFrame,
    *columns: str | Column,
    kinds: Sequence[str] = KINDS,
    together: Sequence[str] = ("sku",),
    salt: str | None = None,
) -> DataFrame:
    """Return ``move_id`` and ``columns`` for valid movements, deduplicated.

    This is the only shuffle over all movements, so it selects just the requested columns. Task size
    stays bounded as the ledger grows. Rows are co-located by ``together`` for downstream aggregation
    as long as they fit in one task; for batch input, the ``salt`` column is null where they fit.
    Streaming queries must use update output mode.
    """
    moves = valid_moves(ledger, kinds).select("move_id", *columns)
    if ledger.isStreaming:
        return deduplicate_stream(moves)
    partition_keys = [name for name in together if name in moves.columns] or ["move_id"]
    return distinct_rows(moves, partition_keys, salt)


def deduplicated_sales(ledger: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``move_id`` and ``columns`` for valid sales, deduplicated."""
    return counted_moves(ledger, *columns, kinds=[SALE])


def is_kind(kind: str) -> Column:
    """Return whether a movement is of the given ``kind``."""
    return col("kind") == kind


def stock_change() -> Column:
    """Return a movement's signed change to the units on hand."""
    return when(is_kind(SALE), -col("qty")).otherwise(col("qty"))


def move_value() -> Column:
    """Return the amount paid or refunded for a movement, or null if its price is missing."""
    return col("qty") * col("unit_price")


def units_by_kind() -> list[Column]:
    """Return aggregate expressions for the units ``received``, ``sold`` and ``returned``."""
    return [
        sum_where(is_kind(kind), col("qty")).alias(name)
        for kind, name in UNIT_COLUMNS.items()
    ]


def recent_movements(ledger: DataFrame, run_date: date) -> DataFrame:
    """Sum the units moved per SKU over the carry-over feed's lookback period.

    ``mean_receipt_date`` is weighted by units and rounded down.
    """
    start_date = run_date - timedelta(days=MOVEMENT_DAYS)
    moved_at = col("moved_at")
    recent_moves = ledger.filter(
        (moved_at >= utc_midnight(start_date)) & (moved_at < utc_midnight(run_date))
    )
    day_offset = datediff(utc_day(moved_at), lit(start_date)).alias("day_no")
    unit_days = sum_where(is_kind(RECEIPT), col("qty") * col("day_no")).alias(
        "unit_days"
    )
    mean_day_offset = floor(try_divide("unit_days", "received")).cast("int")
    return (
        counted_moves(recent_moves, "sku", "kind", "qty", day_offset)
        .groupBy("sku")
        .agg(*units_by_kind(), unit_days)
        .withColumn("mean_receipt_date", date_add(lit(start_date), mean_day_offset))
        .drop("unit_days")
    )


def returnable_sales(ledger: DataFrame) -> DataFrame:
    """Select valid, deduplicated sales with the columns needed for the join to returns."""
    columns = ("sku", "channel", "unit_price", col("moved_at").alias("sold_at"))
    return deduplicated_sales(ledger, *columns).withColumnRenamed("move_id", "sale_id")


def returns_with_sale_reference(ledger: DataFrame) -> DataFrame:
    """Select valid, deduplicated returns with a non-null ``sale_id``."""
    columns = ("sale_id", "sku", "qty", col("moved_at").alias("returned_at"))
    returns = counted_moves(
        ledger.filter(col("sale_id").isNotNull()), *columns, kinds=[RETURN]
    )
    return returns.withColumnRenamed("move_id", "return_id")


def join_returns_to_sales(
    returns: DataFrame, sales: DataFrame, window_hours: int = RETURN_HOURS
) -> DataFrame:
    """Join returns to their sales, keeping those made within ``window_hours`` of the sale.

    ``qty`` comes from the return; ``channel`` and ``unit_price`` come from the sale. The join key
    includes ``sale_id``, so best-selling SKUs don't cause skew, and a sale with many returns is
    split across partitions.
    """
    elapsed_micros = unix_micros("returned_at") - unix_micros("sold_at")
    within_window = elapsed_micros.between(0, window_hours * 3_600_000_000)
    return lookup_join(returns, sales, "sale_id", "sku", how="inner").filter(
        within_window
    )


def returns_within_window(
    ledger: DataFrame, window_hours: int = RETURN_HOURS
) -> DataFrame:
    """Apply ``join_returns_to_sales`` to all returns and sales in the ledger."""
    return join_returns_to_sales(
        returns_with_sale_reference(ledger), returnable_sales(ledger), window_hours
    )

"""Point-in-time features for each SKU, with its subsequent sales as the target.

Models are trained on a snapshot from one horizon before the cutoff, whose labels are complete by
the cutoff, and score the snapshot as of the cutoff. This prevents leakage of future data.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    max_by,
    zeroifnull,
)

from hemline.functions.dates import utc_day, utc_midnight
from hemline.functions.numeric import is_finite_positive, sum_where
from hemline.operators.archive import archived_prices
from hemline.operators.ledger import RECEIPT, SALE, counted_moves, is_kind, stock_change
from hemline.operators.spreading import spread_by
from hemline.sources.workspace import materialize

# Recent and maximum lookback windows for sales rates, in days.
_RECENT_DAYS = 28
_LOOKBACK_DAYS = 84


def build_training_and_scoring_features(
    ledger: DataFrame, archive: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-SKU snapshots for training (one horizon before ``cutoff``) and scoring (at it).

    Each row has the ``features`` vector, the ``has_sold`` and ``was_received`` flags, and the units
    sold in the preceding (``previous_units``) and following (``actual_units``) horizons. Both
    snapshots are computed in a single pass over the ledger.
    """
    horizon = timedelta(days=horizon_days)
    as_of = explode(lit([cutoff - horizon, cutoff]))
    relevant_moves = ledger.filter(col("moved_at") < utc_midnight(cutoff + horizon))
    movement_features = _movement_features(relevant_moves, as_of, horizon_days)
    history = materialize(
        movement_features.join(
            _price_features(archive, as_of), ["sku", "as_of"], "left"
        )
    )
    features = _feature_columns(horizon_days)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    snapshots = assembler.transform(history.withColumns(features))
    return snapshots.filter(col("as_of") < cutoff), snapshots.filter(
        col("as_of") == cutoff
    )


def _movement_features(
    ledger: DataFrame, as_of: Column, horizon_days: int
) -> DataFrame:
    days_ago = col("days_ago")
    qty = col("qty")
    is_sale = is_kind(SALE)
    is_past = days_ago > 0

    def sum_trailing_units(window_days: int) -> Column:
        return sum_where(is_sale & is_past & (days_ago <= window_days), qty)

    return (
        counted_moves(
            ledger, "sku", "kind", "qty", utc_day(col("moved_at")).alias("day")
        )
        .withColumn("as_of", as_of)
        .withColumn("days_ago", datediff("as_of", "day"))
        .groupBy("sku", "as_of")
        .agg(
            bool_or(is_sale & is_past).alias("has_sold"),
            bool_or(is_kind(RECEIPT) & is_past).alias("was_received"),
            sum_trailing_units(horizon_days).alias("previous_units"),
            sum_trailing_units(7).alias("week_units"),
            sum_trailing_units(_RECENT_DAYS).alias("recent_units"),
            sum_trailing_units(_LOOKBACK_DAYS).alias("lookback_units"),
            count_if(is_sale & is_past & (days_ago <= _LOOKBACK_DAYS)).alias(
                "lookback_sales"
            ),
            F.max(days_ago).alias("days_known"),
            sum_where(is_past, stock_change()).alias("on_hand"),
            sum_where(is_sale & ~is_past & (days_ago > -horizon_days), qty).alias(
                "actual_units"
            ),
        )
    )


def _price_features(archive: DataFrame, as_of: Column) -> DataFrame:
    """Compute the latest log IM price minus its mean over the lookback window."""
    log_price = log("pb_im_arc")
    return (
        archived_prices(archive.filter(is_finite_positive(col("pb_im_arc"))))
        .transform(spread_by, ["sku"], archive)
        .withColumn("as_of", as_of)
        .filter(datediff("as_of", "calc_date").between(0, _LOOKBACK_DAYS))
        .groupBy("sku", "as_of")
        .agg(
            (max_by(log_price, "calc_date") - avg(log_price)).alias("log_price_change")
        )
    )


def _feature_columns(horizon_days: int) -> dict[str, Column]:
    """Build the feature expressions, using sales rates so short and long histories are comparable."""
    history_days = greatest("days_known", lit(1))

    def log_rate(count_col: str, window_days: int) -> Column:
        exposure = least(history_days, lit(window_days)) + 1.0
        return log1p(col(count_col) * horizon_days / exposure)

    on_hand = col("on_hand")
    sale_rate = log_rate("lookback_sales", _LOOKBACK_DAYS)
    price_change = zeroifnull("log_price_change")
    newness = exp(-history_days / 7.0)
    return {
        "week_rate": log_rate("week_units", 7),
        "recent_rate": log_rate("recent_units", _RECENT_DAYS),
        "unit_rate": log_rate("lookback_units", _LOOKBACK_DAYS),
        "sale_rate": sale_rate,
        "low_sale_rate": least(sale_rate, lit(1.0)),
        "newness": newness,
        "rate_while_new": sale_rate * newness,
        "log_stock": log1p(greatest(on_hand, lit(0))),
        "sold_out": (on_hand <= 0).cast("double"),
        "unlisted": col("log_price_change").isNull().cast("double"),
        "price_change": price_change,
        "price_change_by_rate": price_change * sale_rate,
    }

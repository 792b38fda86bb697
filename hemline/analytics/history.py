"""Reports on historical prices and the sales made at those prices.

Window functions run after the archive is deduplicated to one row per SKU and run, so partition
size is bounded by the number of runs. Broadcast tables have one row per run or calendar day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    inline_outer,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from hemline.functions.choices import map_column_values, first_match, holds, record
from hemline.functions.dates import utc_day
from hemline.functions.numeric import nan_to_null, sum_where
from hemline.operators.archive import (
    archived_prices,
    join_nearby_runs,
    run_sequence,
    weekly_price_changes,
)
from hemline.operators.channels import ARCHIVED_PRICES, CHANNELS, IM, NEW_PRICES
from hemline.operators.ledger import deduplicated_sales, move_value
from hemline.operators.relational import lookup_join
from hemline.plans import repricing
from hemline.rules import DEFAULT_RULES, Rules
from hemline.sources.tables import Inputs, Tables

# A sale within one cent of the listed price counts as a match.
PRICE_TOLERANCE = 0.01


def build_price_periods(archive: DataFrame) -> DataFrame:
    """Collapse each SKU's consecutive runs at the same IM price into validity intervals."""
    sku_window = Window.partitionBy("sku").orderBy("run_no")
    price = col("pb_im_arc")
    run_no = col("run_no")

    def is_same_period(offset: int) -> Column:
        same_price = lag(price, -offset).over(sku_window).eqNullSafe(price)
        return holds(
            same_price & (lag(run_no, -offset).over(sku_window) == run_no + offset)
        )

    period_start = struct(
        "calc_date", run_no, lag(price).over(sku_window).alias("previous_price")
    )
    return (
        archived_prices(archive)
        .join(broadcast(run_sequence(archive)), "calc_date")
        .withColumns(
            {
                "opening": when(~is_same_period(-1), period_start),
                "closes": ~is_same_period(1),
            }
        )
        .withColumn("opening", last("opening", ignorenulls=True).over(sku_window))
        .filter("closes")
        .select(
            "sku",
            col("opening.calc_date").alias("valid_from"),
            col("next_run").alias("valid_to"),
            "pb_im_arc",
            (run_no - col("opening.run_no") + 1).cast("long").alias("n_runs"),
            "opening.previous_price",
        )
    )


def price_history_intervals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the archive's IM price intervals. ``valid_to`` is exclusive, or null if open-ended."""
    return build_price_periods(Tables(spark, inputs)["price_archive"])


def with_effective_prices(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Add the SKU's latest archived prices on or before each row's ``day``, and their run date.

    Each day is mapped to the run in effect, and a SKU's prices are forward-filled across runs it
    is missing from. This turns the as-of join into an equi-join on SKU and run: each row has at
    most one match, and skewed SKUs are distributed across runs.
    """
    runs = run_sequence(archive)
    last_day = coalesce(date_sub("next_run", 1), "calc_date")
    day_to_run = runs.select(
        explode(sequence("calc_date", last_day)).alias("_day"), "run_no"
    )
    next_run_no = lead("run_no").over(Window.partitionBy("sku").orderBy("run_no"))
    filled_prices = (
        archived_prices(archive)
        .join(broadcast(runs), "calc_date")
        .withColumn("until", coalesce(next_run_no - 1, "last_run_no"))
        .withColumn("run_no", explode(sequence("run_no", "until")))
        .select("sku", "run_no", "calc_date", *ARCHIVED_PRICES)
    )
    latest_run_date = archive.agg(F.max("calc_date")).scalar()
    rows_with_run = df.withColumn("_day", least("day", latest_run_date)).join(
        broadcast(day_to_run), "_day", "left"
    )
    return lookup_join(rows_with_run, filled_prices, "sku", "run_no").drop(
        "_day", "run_no"
    )


def compare_sales_to_listed_prices(ledger: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare each sale with the price listed on its channel that day."""
    day = utc_day(col("moved_at")).alias("day")
    sales = deduplicated_sales(ledger, "sku", "channel", "unit_price", day)
    listed_price = col("listed_price")
    unit_price = col("unit_price")
    gap = col("gap")
    price_by_channel = {
        channel.name: col(channel.archived_price) for channel in CHANNELS
    }
    status_cases = [
        (listed_price.isNull(), "unlisted"),
        (listed_price == 0, "excluded"),
        (unit_price.isNull(), "unknown"),
        (gap < -PRICE_TOLERANCE, "below"),
        (gap > PRICE_TOLERANCE, "above"),
    ]
    return (
        with_effective_prices(sales, archive)
        .withColumn("listed_price", map_column_values("channel", price_by_channel))
        .select("move_id", "sku", "channel", "unit_price", "calc_date", "listed_price")
        .withColumn("gap", nan_to_null(unit_price - listed_price))
        .withColumn("status", first_match(status_cases, default="match"))
    )


def sales_at_listed_price(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Match sales to listed prices to detect stale prices and sales on excluded channels."""
    tables = Tables(spark, inputs)
    return compare_sales_to_listed_prices(
        tables["stock_moves"], tables["price_archive"]
    )


def compare_sales_around_price_cuts(archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each week-on-week IM price cut with IM sales for the week before and after it."""
    old_price = col("old_price")
    new_price = col("new_price")
    cuts = (
        weekly_price_changes(archive)
        .filter(new_price < old_price)
        .withColumn("depth", 1.0 - new_price / old_price)
    )
    im_moves = ledger.filter(col("channel") == IM.name)
    day = utc_day(col("moved_at")).alias("day")
    is_before_cut = col("days_after") < 0
    measures = {
        "units_before": sum_where(is_before_cut, col("qty")),
        "units_after": sum_where(~is_before_cut, col("qty")),
        "revenue_before": sum_where(is_before_cut, move_value()),
        "revenue_after": sum_where(~is_before_cut, move_value()),
    }
    sales = (
        join_nearby_runs(
            deduplicated_sales(im_moves, "sku", "qty", "unit_price", day),
            archive,
            range(-7, 7),
        )
        .groupBy("sku", "calc_date")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return cuts.join(sales, ["sku", "calc_date"], "left").fillna(
        0, subset=list(measures)
    )


def markdown_uplift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report units and revenue for the week before and after each historical IM price cut."""
    tables = Tables(spark, inputs)
    return compare_sales_around_price_cuts(
        tables["price_archive"], tables["stock_moves"]
    )


def summarise_recent_prices(
    archive: DataFrame, run_date: date, lookback_days: int
) -> DataFrame:
    """Summarise positive prices per SKU and channel over the ``lookback_days`` before a run.

    Each channel is a struct of ``n_days`` (days with a positive price) and ``lowest`` (the minimum
    positive price). A price stays in effect until the SKU's next run.
    """
    next_run_date = lead("calc_date").over(
        Window.partitionBy("sku").orderBy("calc_date")
    )
    first_day = greatest("calc_date", lit(run_date - timedelta(days=lookback_days)))
    days = col("days_in_force")

    def summarise_price(price: Column) -> Column:
        return record(
            n_days=sum_where(price > 0, days), lowest=F.min(when(price > 0, price))
        )

    return (
        archived_prices(archive.filter(col("calc_date") < run_date))
        .withColumn(
            "days_in_force", datediff(coalesce(next_run_date, lit(run_date)), first_day)
        )
        .filter(days > 0)
        .groupBy("sku")
        .agg(
            *(
                summarise_price(col(channel.archived_price)).alias(channel.name)
                for channel in CHANNELS
            )
        )
    )


def lowest_prior_prices(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    lookback_days: int = 30,
) -> DataFrame:
    """Return the lowest recent price and the claimable discount for each price cut in the run.

    A retailer may only advertise a cut against the lowest price of the last ``lookback_days``,
    including the current price. SKUs duplicated in the feeds use the maximum of each price column.
    """
    tables = Tables(spark, inputs)
    price_columns = [*NEW_PRICES, *(channel.price for channel in CHANNELS)]
    channel_structs = (
        record(
            channel=channel.name,
            new_price=col(channel.new_price),
            current_price=col(channel.price),
            days_listed=zeroifnull(col(channel.name)["n_days"]).cast("int"),
            prior_price=least(col(channel.name)["lowest"], channel.price),
        )
        for channel in CHANNELS
    )
    new_price = col("new_price")
    current_price = col("current_price")
    discounts = {
        "apparent_discount": 1 - new_price / current_price,
        "claimable_discount": greatest(1 - new_price / col("prior_price"), lit(0.0)),
    }
    recent_prices = summarise_recent_prices(
        tables["price_archive"], rules.calendar.run_date, lookback_days
    )
    return (
        repricing.catalog(tables, rules)
        .filter(col("sku").isNotNull())
        .groupBy("sku")
        .agg(*(F.max(name).alias(name) for name in price_columns))
        .join(recent_prices, "sku", "left")
        .select("sku", inline_outer(array(*channel_structs)))
        .filter((new_price > 0) & (new_price < current_price))
        .withColumns(discounts)
    )

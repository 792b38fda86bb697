"""Check whether published prices are live in the shops.

Each run adjusts the live price, so if the last upload was never applied, the run just repeats the
same markdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, when

from hemline.functions.choices import first_match, record
from hemline.functions.numeric import nan_to_null
from hemline.operators.archive import archived_prices
from hemline.operators.channels import CHANNELS, PRICE_TOLERANCE
from hemline.rules import DEFAULT_RULES, Rules
from hemline.sources.tables import Inputs, Tables


def check_price_adoption(archive_df: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Compare the latest archived run with live prices and find the most recent matching run.

    Both sides are aggregated before the join, so it yields at most one row per SKU and run.
    """
    live_df = feeds_df.groupBy("sku").agg(
        *(F.max(ch.price).alias(ch.price) for ch in CHANNELS)
    )
    price_structs = [
        record(
            channel=ch.name, archived=col(ch.archived_price), live_price=col(ch.price)
        )
        for ch in CHANNELS
    ]
    run_date = col("calc_date")
    archived_price = col("archived")
    live_price = col("live_price")
    latest_run_date = archive_df.agg(F.max(run_date)).scalar()
    prices_match = nan_to_null(F.abs(archived_price - live_price)) <= PRICE_TOLERANCE
    statuses = [
        (live_price.isNull(), "unknown"),
        (col("matched_run") == col("latest"), "applied"),
        (col("published_price") == 0, "not_withdrawn"),
        (col("matched_run").isNotNull(), "stale"),
    ]
    return (
        archived_prices(archive_df)
        .join(live_df, "sku", "left")
        .select(
            "sku",
            run_date,
            latest_run_date.alias("latest"),
            inline(array(*price_structs)),
        )
        .groupBy("sku", "channel", "latest")
        .agg(
            F.max(when(run_date == col("latest"), archived_price)).alias(
                "published_price"
            ),
            F.max(live_price).alias("live_price"),
            F.max(when(prices_match, run_date)).alias("matched_run"),
        )
        .filter(col("published_price").isNotNull())
        .withColumn("status", first_match(statuses, default="overridden"))
        .drop("latest")
    )


def price_upload_adoption(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report whether each price from the previous run is live, per SKU and channel.

    The status is ``applied`` if the price is live, ``not_withdrawn`` if the shop still sells a
    withdrawn article, ``stale`` if it uses an older run's price, ``overridden`` if it has set its
    own price, and ``unknown`` if there is no live price.
    """
    tables = Tables(spark, inputs)
    prior_runs_df = tables["price_archive"].filter(
        col("calc_date") < rules.calendar.run_date
    )
    return check_price_adoption(prior_runs_df, tables.feeds())

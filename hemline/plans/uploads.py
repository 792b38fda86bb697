"""Jobs that publish the shops' upload feed and refresh it with the day's product changes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hemline.layouts import select_catalog_columns
from hemline.operators.catalog import price_stock, to_catalog
from hemline.operators.changes import (
    apply_versions,
    as_versions,
    live,
    as_initial_versions,
)
from hemline.operators.channels import NEW_PRICES
from hemline.operators.relational import union_all
from hemline.plans import publishing
from hemline.plans.outputs import Outputs
from hemline.plans.publishing import CATALOG, RESELLERS
from hemline.rules import DEFAULT_RULES, Rules
from hemline.sources.files import Location
from hemline.sources.releases import Release
from hemline.sources.tables import Inputs, Tables


def publish_upload_feed(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replace the shops' upload, and return each uploaded price with its SKU and price list.

    The two datasets are swapped in atomically once both are written; see ``ReleasedBundle``.
    """
    outputs = Outputs.at(spark, output_dir)
    release = release_upload(Tables(spark, inputs), outputs, rules)
    return unpivot_upload_prices(outputs.upload.read(release))


def refresh_upload_feed(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Republish the upload with the day's product changes and return the prices that changed.

    If no upload is live yet, one is first published from the unmodified feed, so there is always
    a baseline to compare with and roll back to.
    """
    tables = Tables(spark, inputs)
    outputs = Outputs.at(spark, output_dir)
    versions = union_all(
        [
            as_initial_versions(tables["products"]),
            as_versions(tables["product_changes"]),
        ]
    )
    updated_tables = Tables(spark, tables, products=live(apply_versions(versions)))
    old_release = outputs.upload.live() or release_upload(tables, outputs, rules)
    new_release = release_upload(updated_tables, outputs, rules)
    return diff_uploads(
        outputs.upload.read(old_release), outputs.upload.read(new_release)
    )


def release_upload(tables: Tables, outputs: Outputs, rules: Rules) -> Release:
    """Compute catalogue and reseller prices and publish them as the live upload."""
    margins, resellers = publishing.compute_margins_and_reseller_detail(tables, rules)
    prices = price_stock(margins, rules)
    catalog = select_catalog_columns(
        to_catalog(prices, tables["brand_exclusions"], rules)
    )
    bundle = publishing.upload_bundle(catalog, resellers, rules)

    def stage_bundle(staging_dir: Location) -> dict[str, DataFrame]:
        return publishing.write_bundle(
            tables.spark, bundle, partial(outputs.staged, staging_dir)
        )

    return outputs.upload.publish(rules.calendar.run_date.isoformat(), stage_bundle)


def unpivot_upload_prices(upload: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot an upload to long format: ``dataset``, ``sku``, ``price_list`` and ``price``."""
    price_columns = {
        CATALOG: NEW_PRICES,
        RESELLERS: [
            name for name in upload[RESELLERS].columns if name.endswith("_new")
        ],
    }
    return union_all(
        upload[name].unpivot(
            [lit(name).alias("dataset"), "sku"], columns, "price_list", "price"
        )
        for name, columns in price_columns.items()
    )


def diff_uploads(
    old_upload: Mapping[str, DataFrame], new_upload: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``old_price`` and ``new_price`` where two uploads differ. A missing price is null.

    Duplicate SKUs use their maximum price. One aggregation deduplicates and matches both sides.
    """
    uploads = {"old_price": old_upload, "new_price": new_upload}
    prices = (
        unpivot_upload_prices(uploads[name]).withColumnRenamed("price", name)
        for name in uploads
    )
    return (
        union_all(prices)
        .filter(col("sku").isNotNull())
        .groupBy("dataset", "sku", "price_list")
        .agg(*(F.max(name).alias(name) for name in uploads))
        .filter(~col("old_price").eqNullSafe(col("new_price")))
    )

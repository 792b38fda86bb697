"""Weekly pricing pipeline: read feeds, lookups and pricebooks, and publish all output datasets."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, desc, lit

from hemline.layouts import select_catalog_columns
from hemline.operators.archive import to_archive
from hemline.operators.catalog import price_stock, to_catalog
from hemline.operators.channels import NEW_PRICES
from hemline.operators.pricebooks import wide_pricebook
from hemline.operators.promotions import promotion_terms
from hemline.operators.relational import find_hot_keys, literal_rows, union_all
from hemline.plans import publishing, repricing
from hemline.plans.attempts import Attempt
from hemline.plans.intake import pricebook_snapshot
from hemline.plans.outputs import DETAIL, SUMMARY, UPLOAD, Outputs
from hemline.plans.prices import write_with_counts
from hemline.rules import DEFAULT_RULES, Rules
from hemline.schemas import FEEDS, LOOKUP_KEYS, SCHEMAS
from hemline.seasons import COHORTS
from hemline.sources.datasets import Dataset
from hemline.sources.files import Location
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

# Datasets are keyed by (bundle, dataset name).
DatasetKey = tuple[str, str]
Writes = Mapping[DatasetKey, tuple[Dataset, DataFrame]]

_WIDE_PRICEBOOK = ("pricebooks", "wide")


@dataclass
class RunResult:
    """Output datasets read back from storage, and priced SKU counts by cohort and for resellers."""

    datasets: dict[DatasetKey, DataFrame] = field(default_factory=dict)
    sku_counts: dict[str, int] = field(default_factory=dict)

    def row_counts(self, spark: SparkSession) -> DataFrame:
        """Return the row count (``n_rows``) of every dataset, including empty ones."""
        placeholders = [
            {"bundle": bundle, "dataset": name} for bundle, name in self.datasets
        ]
        marker_dfs = [
            df.select(lit(bundle), lit(name), lit(True)).toDF(
                "bundle", "dataset", "stored"
            )
            for (bundle, name), df in self.datasets.items()
        ]
        combined_df = union_all([*marker_dfs, literal_rows(spark, placeholders)])
        return combined_df.groupBy("bundle", "dataset").agg(
            count("stored").alias("n_rows")
        )

    def previews(self, size: int = 5) -> dict[str, DataFrame]:
        """Return each cohort's top articles by stock value and the first reseller prices by SKU."""
        previews = {
            cohort: self.datasets[SUMMARY, cohort]
            .orderBy(desc("stock_on_hand"), "sku")
            .select("sku", "brand", "stock_on_hand", "pb_im", "new_tm", *NEW_PRICES)
            for cohort in COHORTS
        }
        reseller_df = self.datasets[SUMMARY, publishing.RESELLERS].orderBy(
            asc_nulls_last("sku")
        )
        previews[publishing.RESELLERS] = reseller_df.select(
            "sku", reseller_df.colRegex("`.*_new`")
        )
        return {name: df.limit(size) for name, df in previews.items()}


def run_weekly(
    tables: Tables, outputs: Outputs, rules: Rules, restart: bool = False
) -> RunResult:
    """Reprice the stock for ``rules.calendar.run_date`` and publish the results.

    Inputs are validated before anything is written. Prices are derived from the snapshots and from
    margins that are computed once, so all bundles are consistent. The upload is committed last,
    after its audit trail is written; until then the shops see the previous upload.

    Rerunning after an interruption writes only the missing datasets. The run starts from scratch
    if the rules or input files have changed, or if ``restart`` is set. Other changes to DataFrame
    inputs are not detected, and database lookups keep their first snapshot. Outputs for other run
    dates are never modified.
    """
    spark = tables.spark
    run_date = rules.calendar.run_date
    attempt = Attempt.open(
        outputs.root / "_runs", _check_inputs(tables, rules), restart
    )
    result = RunResult()
    pricebook = pricebook_snapshot(tables, outputs, rules)

    def publish(writes: Writes) -> None:
        tasks = {
            key: partial(attempt.write, ".".join(key), *args)
            for key, args in writes.items()
        }
        result.datasets.update(run_concurrently(spark, tasks))
        log.info(
            "run %s: published %s", run_date, ", ".join("/".join(key) for key in writes)
        )

    intake_tasks = {
        "snapshots": lambda: publish(
            _snapshot_writes(tables, outputs, pricebook, rules)
        ),
        "earlier runs": lambda: publishing.seed_archive(outputs.archive, tables),
        "hot SKUs": lambda: find_hot_keys(tables.feeds(), "sku", pricebook.n_buckets),
    }
    hot_skus = run_concurrently(spark, intake_tasks)["hot SKUs"]
    snapshot_tables = Tables(
        spark,
        tables,
        price_archive=outputs.archive.read(SCHEMAS["price_archive"]),
        **{name: result.datasets["lookups", name] for name in LOOKUP_KEYS},
    )
    enriched_df = repricing.with_pricebook_snapshot(
        repricing.margins_with_brand_labels(snapshot_tables, rules),
        promotion_terms(snapshot_tables["promos"], snapshot_tables["promo_exclusions"]),
        result.datasets[_WIDE_PRICEBOOK],
        pricebook.stored_buckets(),
        hot_skus,
    )
    margins_df, result.sku_counts = write_with_counts(
        enriched_df, rules, lambda df: materialize(df, "cohort")
    )
    dated_writes, upload = _build_publications(
        margins_df, snapshot_tables, outputs, rules
    )
    publish(dated_writes)

    def stage_upload(location: Location) -> Mapping[str, DataFrame]:
        publish(
            {
                (UPLOAD, name): (outputs.staged(location, name), upload[name])
                for name in upload
            }
        )
        return upload

    outputs.upload.publish(run_date.isoformat(), stage_upload)
    log.info("run %s: SKU prices calculated: %s", run_date, result.sku_counts)
    attempt.finish(
        json.dumps({"calc_date": run_date.isoformat(), "n_skus": result.sku_counts})
    )
    return result


def weekly_pricing_run(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full weekly pipeline and return the row count of each output dataset."""
    result = run_weekly(Tables(spark, inputs), Outputs.at(spark, output_dir), rules)
    return result.row_counts(spark)


def _check_inputs(tables: Tables, rules: Rules) -> str:
    """Validate each input against its schema and return a fingerprint of the inputs and rules."""
    table_names = [*FEEDS, "pricebooks", *LOOKUP_KEYS]
    if "price_archive" in tables:
        table_names.append("price_archive")
    tables.check_values(*table_names)
    versions = {name: tables.version(name) for name in table_names}
    # Feeds are not snapshotted, so treat any feed that isn't file-backed as changed.
    versions |= {name: uuid4() for name in FEEDS if not versions[name]}
    return hashlib.sha256(repr((rules, versions)).encode()).hexdigest()


def _snapshot_writes(
    tables: Tables, outputs: Outputs, pricebook: Dataset, rules: Rules
) -> Writes:
    wide_df = wide_pricebook(tables["pricebooks"], rules.resellers.markets)
    return {
        **{
            ("lookups", name): (outputs.lookup(name), tables.lookup(name))
            for name in LOOKUP_KEYS
        },
        _WIDE_PRICEBOOK: (pricebook, wide_df),
    }


def _build_publications(
    margins_df: DataFrame, lookups: Tables, outputs: Outputs, rules: Rules
) -> tuple[Writes, Mapping[str, DataFrame]]:
    """Return the datasets to write under the run date, and the upload bundle."""
    run_date = rules.calendar.run_date
    prices_df = price_stock(margins_df, rules)
    exclusions_df = lookups["brand_exclusions"]
    costs_df = lookups["variable_costs"]
    # Materialize these because each is reused by three output datasets.
    tasks = {
        "catalog": lambda: materialize(
            select_catalog_columns(to_catalog(prices_df, exclusions_df, rules))
        ),
        "resellers": lambda: materialize(
            publishing.reseller_detail(margins_df, costs_df, rules)
        ),
    }
    catalog_df, reseller_df = run_concurrently(margins_df.sparkSession, tasks).values()
    upload = publishing.upload_bundle(catalog_df, reseller_df, rules)
    bundles = {
        DETAIL: publishing.detail_bundle(margins_df, reseller_df),
        SUMMARY: upload | publishing.cohort_summaries(prices_df),
    }
    dated_writes = {
        ("archive", "prices"): (outputs.archive.on(run_date), to_archive(catalog_df))
    }
    for bundle, datasets in bundles.items():
        for name, df in datasets.items():
            dated_writes[bundle, name] = (outputs.report(bundle, run_date, name), df)
    return dated_writes, upload

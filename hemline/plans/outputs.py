"""Locations of the published datasets within a job's output folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hemline.layouts import round_double_columns
from hemline.sources.bucketed import BucketedDataset
from hemline.sources.datasets import FILE_FORMATS, Dataset, DatedDataset
from hemline.sources.files import Location
from hemline.sources.releases import ReleasedBundle
from hemline.sources.workspace import resolve_output_folder

DETAIL = "detail"
SUMMARY = "summary"
UPLOAD = "upload"


class Report(Dataset):
    """A dataset for business users and shops, with double columns rounded on write."""

    def replace(self, rows: DataFrame, partitions: Sequence[str] = ()) -> DataFrame:
        return super().replace(round_double_columns(rows), partitions)


@dataclass(frozen=True)
class Outputs:
    """The layout of an output folder. ``report_format`` applies to the reports and the upload."""

    root: Location
    report_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.report_format not in FILE_FORMATS:
            raise ValueError(f"report format must be one of {', '.join(FILE_FORMATS)}")

    @classmethod
    def at(
        cls, spark: SparkSession, output_dir: str | None, report_format: str = "parquet"
    ) -> Outputs:
        return cls(resolve_output_folder(spark, output_dir), report_format)

    @property
    def archive(self) -> DatedDataset:
        return DatedDataset(self.root / "archive" / "prices", searched_by="sku")

    @property
    def upload(self) -> ReleasedBundle:
        return ReleasedBundle(self.root / UPLOAD, self.report_format)

    def pricebook(self, run_date: date, n_buckets: int) -> BucketedDataset:
        dataset = DatedDataset(self.root / "pricebooks" / "wide")
        return BucketedDataset(
            dataset.on(run_date).location, key="sku", n_buckets=n_buckets
        )

    def lookup(self, name: str) -> Dataset:
        return Dataset(self.root / "lookups" / name, "csv")

    def report(self, bundle: str, run_date: date, name: str) -> Report:
        dataset = DatedDataset(self.root / bundle / name)
        return Report(dataset.on(run_date).location, self.report_format)

    def staged(self, staging_dir: Location, name: str) -> Report:
        """Return the upload dataset ``name`` in the staging directory."""
        return Report(staging_dir / name, self.report_format)

    def result(self, job: str) -> Dataset:
        return Dataset(self.root / "results" / job, self.report_format)

    def quarantine(self, name: str) -> Dataset:
        return Dataset(self.root / "quarantine" / name)

"""Output datasets. All writes are idempotent, so retrying after a failure never duplicates rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from hemline.operators.relational import (
    lookup_join,
    empty_dataframe,
    estimate_task_count,
)
from hemline.sources.csv_files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from hemline.sources.files import FILE_SIZE_OPTIONS, SUCCESS_MARKER, Location

FILE_FORMATS = ("parquet", "csv")

_READ_OPTIONS = {"parquet": {}, "csv": CSV_READ_OPTIONS}
_WRITE_OPTIONS = {"parquet": {}, "csv": CSV_WRITE_OPTIONS}

# Keep row groups small, since a point lookup either skips a row group or reads all of it.
POINT_LOOKUP_OPTIONS = {
    "parquet.block.row.count.limit": "100000",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(128 << 10),
}


@dataclass(frozen=True)
class _BaseDataset:
    """Base class for datasets. Set ``searched_by`` to optimize for point lookups on that column.

    Files are then range-partitioned and sorted by it, so a value falls in only one row group per
    partition. A Bloom filter checks that row group for the value without reading its rows.
    """

    location: Location
    file_format: str = "parquet"
    searched_by: str | None = None

    def _reader(self, schema: StructType) -> DataFrameReader:
        reader = self.location.spark.read.format(self.file_format).schema(schema)
        return reader.options(**_READ_OPTIONS[self.file_format])

    def _writer(
        self, rows: DataFrame, partitions: Sequence[str], dynamic: bool
    ) -> DataFrameWriter:
        """Build an overwrite writer. If ``dynamic``, only partitions in ``rows`` are replaced."""
        options = _WRITE_OPTIONS[self.file_format] | FILE_SIZE_OPTIONS
        if self.searched_by:
            sort_cols = [*partitions, self.searched_by]
            # Salt with the input partition ID so a hot key can span several ranges. Fix the
            # partition count, or AQE would coalesce those ranges because they compress so well.
            rows = rows.repartitionByRange(
                estimate_task_count(rows), *sort_cols, spark_partition_id()
            )
            rows = rows.sortWithinPartitions(*sort_cols)
            options |= POINT_LOOKUP_OPTIONS | {
                f"parquet.bloom.filter.enabled#{self.searched_by}": "true"
            }
        return (
            rows.write.format(self.file_format)
            .options(**options)
            .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*partitions)
            .mode("overwrite")
        )


class Dataset(_BaseDataset):
    """A table stored as a directory of files."""

    def read(self, schema: StructType) -> DataFrame:
        """Read the dataset with partition columns last. It is empty if nothing has been written."""
        if not self.location.exists():
            return empty_dataframe(self.location.spark, schema)
        return self._reader(schema).load(self.location.path).drop("load_id")

    def replace(self, rows: DataFrame, partitions: Sequence[str] = ()) -> DataFrame:
        """Overwrite the dataset with ``rows`` and return the data read back from storage."""
        self._save(rows, partitions)
        return self.read(rows.schema)

    def append_new(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        scan_filter: Column,
        partitions: Sequence[str] = (),
    ) -> None:
        """Append the ``rows`` whose ``keys`` aren't already in the dataset.

        ``scan_filter`` limits the existing rows checked for matches, avoiding a full table scan.
        Each load writes its own ``load_id`` partitions, because a plain append would also commit
        files left behind by a killed load.
        """
        if self.location.exists():
            existing_keys_df = self.read(rows.schema).filter(scan_filter).select(*keys)
            rows = lookup_join(rows, existing_keys_df, *keys, how="left_anti")
        load_df = rows.withColumn("load_id", lit(f"load-{uuid4().hex}"))
        self._writer(load_df, [*partitions, "load_id"], dynamic=True).save(
            self.location.path
        )

    def _save(self, rows: DataFrame, partitions: Sequence[str]) -> None:
        self._writer(rows, partitions, dynamic=False).save(self.location.path)


class DatedDataset(_BaseDataset):
    """A table partitioned by ``calc_date``. A partition is only visible once it is committed."""

    def on(self, calc_date: date) -> Dataset:
        """Return one date's partition as a dataset that can be overwritten independently."""
        partition_dir = self.location / f"calc_date={calc_date.isoformat()}"
        return Dataset(partition_dir, self.file_format, self.searched_by)

    def dates(self) -> list[date]:
        """Return the committed partition dates in ascending order."""
        dir_names = self.location.folders_with(SUCCESS_MARKER, prefix="calc_date=")
        return [
            date.fromisoformat(name.removeprefix("calc_date=")) for name in dir_names
        ]

    def missing_dates(self, dates_df: DataFrame) -> list[date]:
        """Return the dates in a single-column DataFrame that have no committed partition."""
        input_dates = {calc_date for (calc_date,) in dates_df.distinct().collect()}
        return sorted(input_dates - set(self.dates()))

    def replace_dates(self, rows: DataFrame, calc_dates: Collection[date]) -> None:
        """Overwrite the ``calc_dates`` partitions with the matching ``rows`` in a single job."""
        if not calc_dates:
            return
        filtered_df = rows.filter(col("calc_date").isin(*calc_dates))
        self._writer(filtered_df, ["calc_date"], dynamic=True).save(self.location.path)
        # A partition that still has its marker received no rows, so dynamic overwrite skipped it.
        for calc_date in set(calc_dates).intersection(self.dates()):
            self.on(calc_date).replace(filtered_df.drop("calc_date").limit(0))
        for calc_date in calc_dates:
            (self.on(calc_date).location / SUCCESS_MARKER).write_text()

    def read(self, schema: StructType) -> DataFrame:
        """Read all committed partitions. ``schema`` must include ``calc_date``."""
        paths = [self.on(calc_date).location.path for calc_date in self.dates()]
        if not paths:
            return empty_dataframe(self.location.spark, schema)
        df = self._reader(schema).option("basePath", self.location.path).load(paths)
        return df.select(*schema.names)


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a scan filter that restricts ``column`` to its min/max range in ``rows``."""
    return col(column).between(
        rows.agg(F.min(column)).scalar(), rows.agg(F.max(column)).scalar()
    )

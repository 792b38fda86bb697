"""Hash-bucketed tables that can be joined on the bucket key without being shuffled."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hemline.sources.datasets import Dataset
from hemline.sources.files import Location


@dataclass(frozen=True, kw_only=True)
class BucketedDataset(Dataset):
    """A bucketed dataset stored as regular data files plus a sidecar file with the bucket count.

    ``n_buckets`` applies to the next write. Spark only reads bucketing metadata from its catalog,
    so the directory is temporarily registered as an external table while it is written or opened.
    """

    key: str
    n_buckets: int

    def stored_buckets(self) -> int | None:
        """Return the stored bucket count, or None if there is no completed write."""
        return int(self._note.read_text()) if self._note.exists() else None

    def read(self, schema: StructType) -> DataFrame:
        """Read the dataset with its bucketing metadata, so Spark knows it is partitioned by key."""
        n_buckets = self.stored_buckets()
        spark = self.location.spark
        if n_buckets is None:
            return super().read(schema)
        with _temporary_table_name(spark) as table:
            spark.sql(
                f"""CREATE TABLE {table} ({schema.toDDL()}) USING {self.file_format}
                CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {n_buckets} BUCKETS
                LOCATION {_quote_sql_string(self.location.qualified())}"""
            )
            return spark.table(table)

    def _save(self, df: DataFrame, partitions: Sequence[str]) -> None:
        # Write each bucket from a single task to avoid one file per task in every bucket.
        writer = self._writer(
            df.repartition(self.n_buckets, self.key), partitions, dynamic=False
        )
        writer = writer.bucketBy(self.n_buckets, self.key).sortBy(self.key)
        with _temporary_table_name(self.location.spark) as table:
            writer.option("path", self.location.qualified()).saveAsTable(table)
        self._note.create_text(str(self.n_buckets))

    @property
    def _note(self) -> Location:
        return self.location / "_BUCKETS"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    name = f"hemline_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))

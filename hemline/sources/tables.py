"""Access to a job's input tables by name."""

from __future__ import annotations

from contextlib import suppress
from functools import partial
from os import PathLike

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hemline.schemas import FEEDS, LOOKUP_KEYS, SCHEMAS, SchemaError, conform_to_schema
from hemline.sources.csv_files import read_csv
from hemline.sources.exports import read_export_lines
from hemline.sources.files import Location
from hemline.sources.workspace import run_concurrently, materialize


class Tables:
    """Input tables, loaded lazily and conformed to their declared schemas.

    Table ``name`` is read from ``name.parquet`` in the ``inputs`` folder, falling back to
    ``name.csv``. Either can be a file or a folder of files, optionally partitioned;
    ``export_lines.csv`` holds the raw exports. A DataFrame passed by keyword overrides the table
    of that name, so inputs can also come from a catalog or a database. ``inputs`` may also be
    another ``Tables`` instance to extend.
    Set ``multiline_csv`` if quoted CSV fields may contain line breaks.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs | None = None,
        multiline_csv: bool = False,
        **overrides: DataFrame,
    ) -> None:
        if unknown_tables := overrides.keys() - SCHEMAS.keys():
            raise SchemaError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self._multiline_csv = multiline_csv
        if isinstance(inputs, Tables):
            self._multiline_csv |= inputs._multiline_csv
            self._folder = inputs._folder
            self._given = inputs._given | overrides
            self._opened = {
                name: df for name, df in inputs._opened.items() if name not in overrides
            }
        else:
            self._folder = inputs
            self._given = overrides
            self._opened = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(self._open(name), name)
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return name in self._given or self._locate(name) is not None

    def check(self, *names: str) -> None:
        """Validate the tables concurrently and raise one ``SchemaError`` listing all failures."""

        def get_validation_error(name: str) -> str | None:
            try:
                self[name]
            except (FileNotFoundError, SchemaError) as error:
                return str(error)
            return None

        checks = {
            name: partial(get_validation_error, name)
            for name in names
            if name not in self._opened
        }
        if errors := list(filter(None, run_concurrently(self.spark, checks).values())):
            raise SchemaError("\n".join(errors))

    def check_values(self, *names: str) -> None:
        """Run ``check`` and eagerly parse CSV tables, whose type errors only surface on parsing.

        The parsed rows are materialized to avoid parsing them again.
        """
        self.check(*names)
        for name in names:
            if name not in self._given and self._locate(name).path.endswith(".csv"):
                try:
                    self._opened[name] = materialize(self[name])
                except SparkRuntimeException as error:
                    raise SchemaError(f"{name}: {error}") from error

    def verbatim(self, name: str) -> DataFrame:
        """Read a table with NaN values preserved, for copying rather than calculations."""
        return conform_to_schema(self._open(name), name, keep_nan=True)

    def feeds(self) -> DataFrame:
        """Union both feeds, recording each row's source table in the ``feed`` column."""
        products, carryover = (
            self[name].withColumn("feed", lit(name)) for name in FEEDS
        )
        return products.unionByName(carryover, allowMissingColumns=True)

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table. If keyed by SKU, filter out null keys, with pushdown if supported."""
        df = self[name]
        return df.filter(col("sku").isNotNull()) if LOOKUP_KEYS[name] == "sku" else df

    def stream(self, name: str, max_files: int) -> DataFrame:
        """Stream a table's Parquet files, or return the streaming DataFrame that overrides it."""
        if name in self._given:
            if not self._given[name].isStreaming:
                raise SchemaError(f"{name} must be a stream")
            return self[name]
        folder = Location.of(self.spark, self._folder)
        parquet_name = f"{name}.parquet"
        source = folder / parquet_name
        if not source.exists():
            raise FileNotFoundError(f"no {parquet_name} in {self._folder}")
        # A missing column would be read as null, so validate the schema unless no files exist yet.
        with suppress(AnalysisException):
            self.check(name)
        if not source.is_folder():
            # The file stream source requires a folder or glob, so wrap a single file in a glob.
            source = folder.escaped() / f"{{{parquet_name}}}"
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", max_files
        )
        return conform_to_schema(reader.parquet(source.path), name)

    def version(self, name: str) -> object:
        """Return a fingerprint that changes with a table's files. Database sources have no files."""
        if name in self._given:
            return sorted(self._given[name].inputFiles())
        source = self._locate(name)
        return source and (source.path, source.stamp())

    def _open(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        source = self._locate(name)
        if source is None:
            raise FileNotFoundError(
                f"no {name}.parquet or {name}.csv in {self._folder}"
            )
        if source.path.endswith(".parquet"):
            return self.spark.read.parquet(source.path)
        if name == "export_lines":
            return read_export_lines(source)
        return read_csv(source, SCHEMAS[name], self._multiline_csv)

    def _locate(self, name: str) -> Location | None:
        if self._folder is None:
            return None
        folder = Location.of(self.spark, self._folder)
        candidates = (folder / f"{name}.{suffix}" for suffix in ("parquet", "csv"))
        return next((source for source in candidates if source.exists()), None)


# A job's inputs: the path to the input folder, or a ``Tables`` instance.
Inputs = str | PathLike | Tables

"""CSV files with headers: a reader for external exports and lossless options for our own files."""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from hemline.operators.relational import empty_dataframe
from hemline.schemas import TEXT, SchemaError
from hemline.sources.files import Location

# Values that spreadsheets and DataFrame libraries write for a null number, date or boolean.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "#NA", "<NA>", "NULL", "null", "None")

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options for our own files. An explicit line separator preserves line breaks within fields.
CSV_WRITE_OPTIONS = {**_DIALECT, "multiLine": "true", "lineSep": "\n"}

# An unquoted empty field is always null. An unused nullValue sentinel keeps "" as an empty string.
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "nullValue": "\0null\0",
    "enforceSchema": "false",
}

# Up to this many distinct headers get one scan each. Above that, scans are grouped by field count.
_MAX_SCANS = 8


class _HeaderLayout(NamedTuple):
    """The IDs of files sharing a header, its field count, and the required columns' positions."""

    files: list[int]
    width: int
    positions: list[int]


def read_csv(
    source: Location, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read the ``schema`` columns from a CSV file or directory, using each file's own header.

    Extra columns are ignored. Empty strings become null, as do ``NULL_MARKERS`` in non-string
    columns. A value of the wrong type, or a row with the wrong field count, fails the job rather
    than reaching pricing as null. Files that arrive during the call are left for the next call.

    Files are only opened on executors. Headers are detected in one pass over the raw lines, which
    collects one ID per file to the driver, less data than Spark's own file listing.

    Set ``multiline`` if quoted fields may contain line breaks. Each file is then read by one task.
    """
    layouts = _find_header_layouts(source, schema)
    scan_groups = defaultdict(list)
    for index, layout in enumerate(layouts):
        scan_groups[index if len(layouts) <= _MAX_SCANS else layout.width].append(
            layout
        )
    dfs = [_scan(source, group, schema, multiline) for group in scan_groups.values()]
    return (
        reduce(DataFrame.union, dfs) if dfs else empty_dataframe(source.spark, schema)
    )


def _find_header_layouts(source: Location, schema: StructType) -> list[_HeaderLayout]:
    """Group files by header (first non-blank line) and validate each header against ``schema``."""
    lines_df = source.spark.read.text(source.escaped().path)
    # Partition columns inferred from directory names come after the header columns.
    line = col("value")
    partition_cols = lines_df.columns[1:]
    # A valid header must contain the probe column name, so a file's other lines form one group.
    data_cols = (
        name for name in schema.names if name not in map(str.lower, partition_cols)
    )
    probe_name = max(data_cols, key=len, default="")
    headers_df = (
        lines_df.filter(col("_metadata.file_block_start") == 0)
        .filter((F.ascii(line) > ord(" ")) | line.rlike(r"[^\x00- ]"))
        .select(
            "_metadata.file_path",
            when(lower(line).contains(probe_name), line).alias("header"),
            monotonically_increasing_id().alias("position"),
        )
        .groupBy("file_path", "header")
        .agg(F.min("position").alias("position"))
        .groupBy("file_path")
        .agg(min_by("header", "position").alias("header"))
        .groupBy("header")
        .agg(F.min("file_path").alias("example"), collect_list(xxhash64("file_path")))
    )
    layouts = []
    for header, example_path, file_ids in sorted(
        headers_df.collect(), key=lambda row: row.example
    ):
        if header is None:
            raise SchemaError(f"{unquote(example_path)}: {probe_name} is missing")
        fields = next(csv.reader([header.removeprefix("\N{BOM}")]))
        columns = [(name, i) for i, name in enumerate([*fields, *partition_cols])][::-1]
        positions = {name.lower(): i for name, i in columns} | dict(columns)
        if errors := [
            f"{name} is missing" for name in schema.names if name not in positions
        ]:
            raise SchemaError(f"{unquote(example_path)}: {'; '.join(errors)}")
        layouts.append(
            _HeaderLayout(
                file_ids, len(fields), [positions[name] for name in schema.names]
            )
        )
    return layouts


def _scan(
    source: Location, layouts: list[_HeaderLayout], schema: StructType, multiline: bool
) -> DataFrame:
    """Read typed rows for ``layouts`` with the same field count. Other files aren't opened."""
    spark = source.spark
    file_id_expr = "xxhash64(_metadata.file_path)"
    options = {
        **_DIALECT,
        "multiLine": multiline,
        "mode": "FAILFAST",
        "columnPruning": False,
    }
    raw_schema = ", ".join(
        f"_{position} string" for position in range(layouts[0].width)
    )
    raw_df = spark.read.schema(raw_schema).options(**options).csv(source.escaped().path)
    positions = {file: layout.positions for layout in layouts for file in layout.files}
    df = raw_df.filter(
        f"{file_id_expr} IN ({', '.join(f'{file}L' for file in positions)})"
    ).select(
        array(*(raw_df[i].cast(TEXT) for i in range(len(raw_df.columns)))).alias(
            "fields"
        ),
        expr(file_id_expr).alias("file"),
        "_metadata.file_name",
    )
    if len(layouts) == 1:
        indices = [lit(position) for position in layouts[0].positions]
    else:
        lookup = pa.table(
            {"file": list(positions), "positions": list(positions.values())}
        )
        df = df.join(broadcast(spark.createDataFrame(lookup)), "file")
        indices = [col("positions")[i] for i in range(len(schema))]
    columns = (
        col("fields")[index].alias(name) for index, name in zip(indices, schema.names)
    )
    projected_df = df.select(col("file_name").alias("_file_name"), *columns)
    return projected_df.select(
        *(_parse_field(field).alias(field.name) for field in schema)
    )


def _parse_field(field: StructField) -> Column:
    raw = col(field.name)
    if field.dataType == TEXT:
        return raw
    # Spreadsheets and DataFrame libraries export integers as 3.0 when the column contains nulls.
    is_integral = isinstance(field.dataType, IntegralType)
    parsed = (regexp_replace(raw, r"\.0+$", "") if is_integral else raw).try_cast(
        field.dataType
    )
    error_template = (
        f"{field.name} is not a {field.dataType.simpleString()}: %s (in %s)"
    )
    error_message = format_string(error_template, raw, "_file_name")
    return when(~raw.isin(*NULL_MARKERS), coalesce(parsed, raise_error(error_message)))

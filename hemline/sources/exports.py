"""Read and parse raw CSV exports of the seasonal feed, whose columns can vary between files."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    count,
    get,
    monotonically_increasing_id,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from hemline.functions.choices import first_match
from hemline.functions.text import split_csv_line, unquote
from hemline.operators.barriers import with_many_columns
from hemline.operators.relational import lookup_join
from hemline.schemas import DOUBLE, LONG, SCHEMAS
from hemline.sources.files import Location
from hemline.sources.workspace import materialize

STATUS_ACCEPTED = "ok"

_FEED_SCHEMA = SCHEMAS["products"]
_BYTE_ORDER_MARK = "^\N{BOM}"
_NUMBER_PATTERNS = {LONG: r"\A-?\d++\z", DOUBLE: r"\A-?(?:\d++\.?+\d*+|\.\d++)\z"}


def read_export_lines(source: Location) -> DataFrame:
    """Read the files under ``source/export_date=yyyy-MM-dd/`` as numbered lines.

    Large files are read in multiple splits, so each split's line numbers are offset by the line
    count of the preceding splits. File IDs hash the date and name, so they are stable on reload.
    """
    lines_df = materialize(
        source.spark.read.text(source.path).select(
            xxhash64("export_date", "_metadata.file_name").alias("file_id"),
            "export_date",
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
    )
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offset = cumulative_count - F.max("position")
    offsets_df = lines_df.groupBy("file_id", "split").agg(offset.alias("shift"))
    line_no = (col("position") + col("shift")).cast("int").alias("line_no")
    joined_df = lookup_join(lines_df, offsets_df, "file_id", "split")
    return joined_df.select("file_id", "export_date", line_no, "line")


def parse_exports(lines_df: DataFrame) -> DataFrame:
    """Parse each ``export_lines`` record using its file's header and add a validation ``status``.

    Feed columns are null for rejected records; all records keep their raw ``line``. Headers are
    joined to their records, so a large file is parsed in parallel across its partitions.
    """
    records_df = lines_df.filter((col("line_no") > 1) & (col("line") != ""))
    fields = col("_fields")
    positions = col("_positions")
    raw_cols = {
        name: get(fields, positions[i]) for i, name in enumerate(_FEED_SCHEMA.names)
    }
    numeric_fields = [
        field for field in _FEED_SCHEMA if field.dataType in _NUMBER_PATTERNS
    ]
    rejection_rules = [
        (col("_width").isNull(), "no_header"),
        (size(fields) != col("_width"), "field_count"),
        (reduce(operator.or_, map(_is_malformed_number, numeric_fields)), "bad_number"),
    ]
    is_accepted = col("status") == STATUS_ACCEPTED
    typed_cols = [
        when(is_accepted, col(field.name).try_cast(field.dataType)).alias(field.name)
        for field in _FEED_SCHEMA
    ]
    return (
        lookup_join(records_df, _parse_headers(lines_df), "file_id")
        .withColumn("_fields", split_csv_line(col("line")))
        .withColumns(raw_cols)
        .transform(with_many_columns, {name: unquote(col(name)) for name in raw_cols})
        .withColumn("status", first_match(rejection_rules, default=STATUS_ACCEPTED))
        .select("file_id", "line_no", "export_date", "status", *typed_cols, "line")
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the field count and feed column positions for each file with a valid header."""
    names = col("names")
    header = regexp_replace("line", _BYTE_ORDER_MARK, "")
    positions = array(*(array_position(names, name) - 1 for name in _FEED_SCHEMA.names))
    return (
        lines_df.filter(col("line_no") == 1)
        .select("file_id", transform(split_csv_line(header), unquote).alias("names"))
        .filter(array_contains(names, "sku"))
        .select(
            "file_id",
            size(names).alias("_width"),
            positions.cast("array<int>").alias("_positions"),
        )
    )


def _is_malformed_number(field: StructField) -> Column:
    raw = col(field.name)
    is_malformed = ~raw.rlike(_NUMBER_PATTERNS[field.dataType])
    if field.dataType == LONG:
        is_malformed |= raw.isNotNull() & raw.try_cast(LONG).isNull()
    return is_malformed

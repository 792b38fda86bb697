"""String key normalisation and CSV line parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    trim,
    when,
)

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers keep matching
# linear and avoid a stack overflow on long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def loose(text: Column) -> Column:
    """Lowercase and trim ``text`` so that matching ignores case and surrounding spaces."""
    return trim(lower(text))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_csv_line``, returning null if it is empty."""
    inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )

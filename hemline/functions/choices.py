"""Build conditional expressions from rule tables. Null conditions never match."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    from_json,
    lit,
    struct,
    when,
)


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from ``(condition, value)`` pairs, falling back to ``default``."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def map_column_values(
    column: str, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up each value of ``column`` in ``mapping``, falling back to ``default``."""
    key = col(column)
    return first_match(
        ((key == source, target) for source, target in mapping.items()), default
    )


def holds(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false, so that it is safe to negate or report."""
    return coalesce(condition, lit(False))


def is_not_in(column: str, values: Iterable[str]) -> Column:
    """Return true where ``column`` is null or not in ``values``."""
    key = col(column)
    return key.isNull() | ~key.isin(*values)


def flag(condition: Column, true_value: str = "Y", false_value: str = "N") -> Column:
    """Convert ``condition`` to a string flag for reports, Y/N by default."""
    return when(condition, true_value).otherwise(false_value)


def record(**fields: object) -> Column:
    """Build a struct from the given columns and literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def typed_literal(data: object, schema: str) -> Column:
    """Convert nested dicts and lists to a literal of type ``schema`` for lookups by column.

    The optimizer parses it once, and it generates far less code than a CASE WHEN chain.
    """
    json_literal = lit(json.dumps(data, default=str))
    return from_json(json_literal, schema, {"mode": "FAILFAST"})


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )

"""Optimizer and codegen barriers that keep long expression chains fast.

Spark collapses adjacent projections and filters, which hurts once expressions get too large.
Exploding a single-element array is a cheap no-op that Spark can't collapse across. Column pruning
and predicate pushdown on plain columns still apply, and no stage or shuffle is added.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, when

_FORMULAS_PER_METHOD = 9


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on derived columns after they are computed, blocking predicate pushdown.

    The optimizer pushes a plain ``where`` towards the scan by inlining each intermediate expression
    at every reference, so the predicate grows exponentially across the margin rules.
    """
    return rows.withColumn("_kept", explode(when(condition, expr("array(1)")))).drop(
        "_kept"
    )


def compile_apart(rows: DataFrame) -> DataFrame:
    """Insert a codegen barrier so that downstream steps are generated in a separate method.

    The JVM does not JIT-compile methods larger than 8,000 bytes. A single method with all the
    margin rules exceeds that limit and runs four times slower than when split in two.
    """
    return rows.selectExpr("*", "explode(array(1)) AS _apart").drop("_apart")


def with_many_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns in batches, one generated method each. They must not reference each other."""
    exprs = list(columns.items())
    for start in range(0, len(exprs), _FORMULAS_PER_METHOD):
        rows = compile_apart(rows).withColumns(
            dict(exprs[start : start + _FORMULAS_PER_METHOD])
        )
    return rows

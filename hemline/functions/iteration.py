"""Per-row iteration with higher-order functions, in a single pass and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    element_at,
    lit,
    transform,
    when,
)

from hemline.functions.choices import record

Step = Callable[[Column], Column]


def pipe(value: Column, *steps: Step) -> Column:
    """Apply ``steps`` to ``value`` in order, evaluating each intermediate result once.

    Inside a higher-order function, an intermediate result cannot be stored in a column, and
    nesting the expressions would re-evaluate it on every reference.
    """
    boxed = array(value)
    for step in steps:
        boxed = transform(boxed, step)
    return boxed[0]


def scan_left(
    initial: Column, items: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``initial`` followed by ``step(previous, item)`` for each item."""

    def append_next(acc: Column, item: Column) -> Column:
        return array_append(acc, step(element_at(acc, -1), item))

    return aggregate(items, array(initial), append_next)


def iterate_until_converged(initial: Column, step: Step, max_runs: int) -> Column:
    """Apply ``step`` until the value reaches a fixed point, at most ``max_runs`` times.

    Returns a struct with the final ``value``, ``n_changes`` and a ``converged`` flag.
    """

    def update_state(state: Column, value: Column) -> Column:
        unchanged = value.eqNullSafe(state["value"])
        n_changes = state["n_changes"] + (~unchanged).cast("int")
        return record(value=value, n_changes=n_changes, converged=unchanged)

    def run_iteration(state: Column, _: Column) -> Column:
        next_state = pipe(
            state["value"], step, lambda value: update_state(state, value)
        )
        return when(state["converged"], state).otherwise(next_state)

    initial_state = record(value=initial, n_changes=0, converged=False)
    return aggregate(array_repeat(lit(0), max_runs), initial_state, run_iteration)

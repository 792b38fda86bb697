"""Repair conversations into alternating turns using minimum-cost edits found by CYK parsing.

Each task parses a conversation in parts with a bounded number of turns, and nearly every
conversation fits in one part. Longer ones are numbered using range partitioning and then split.
The chart cells of their parts are merged level by level to determine the nonterminal that each
part must derive, after which every part is repaired independently.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemline.llm import repair_grammar as grammar
from hemline.llm.frames import broadcast_if_small, with_positions
from hemline.llm.repair_grammar import Chart, EditCosts
from hemline.sources.workspace import materialize, release, materialize_result

FAULTS = ("blank", "duplicate", "truncated")

_COUNTS = ("gaps", *FAULTS, "illegal", "cost")
_REPORT_SCHEMA = (
    f"conv_id long, {', '.join(f'{name} long' for name in _COUNTS)}, audit string"
)
_REPAIRED_PART_SCHEMA = f"""{_REPORT_SCHEMA}, part long, messages array<struct<role: string, text: string>>,
    first_turn long, last_turn long, first_initial string, last_initial string"""
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_SPANS_PER_JOIN = 16
_ROWS_PER_BATCH = 256


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = 1024
) -> DataFrame:
    """Return the repaired ``messages``, fault counts and edits for each conversation ``part``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by number (nulls first), then by role and text. A turn has at most one fault: ``blank``
    if its text is null or only whitespace, ``duplicate`` if an earlier turn has the same role and
    text (including repeated rows), or ``truncated`` if it doesn't end in one of ``.!?``. Blank and
    duplicate turns are deleted. Turns with a null or unknown role are deleted or given a new role.

    ``audit`` has one initial per edit: Keep, Rerole, Delete, or Insert an empty turn. Cost ties are
    broken by the lexicographically smallest audit. Long texts are not truncated, null IDs form one
    conversation, and empty input gives empty output. ``part_turns`` doesn't affect the repair.
    """
    turns = turns.select(
        col("conv_id").cast("long"), col("turn").cast("long"), "role", "text"
    )
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = broadcast_if_small(
        materialize(turn_counts.where(col("count") > part_turns))
    )
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    single_part_cols = {"part": lit(0).cast("long"), "seen": lit(False)}
    parts = _collect_turns(
        turns.join(long_ids, is_long, "left_anti").withColumns(single_part_cols)
    )
    if not long_ids.isEmpty():
        split_parts = materialize_result(
            lambda: _split_long_conversations(
                turns.join(long_ids, is_long, "left_semi"), part_turns
            )
        )
        parts = parts.unionByName(
            _with_goal_nonterminals(split_parts, costs), allowMissingColumns=True
        )

    def repair_partition(rows: Iterable[dict]) -> Iterator[dict]:
        chart = Chart(costs)
        return (_repair_part(part, chart) for part in rows)

    return _map_rows(parts, repair_partition, _REPAIRED_PART_SCHEMA)


def summarise_repairs(parts: DataFrame) -> DataFrame:
    """Return each conversation's fault counts, ``cost``, ``audit`` and repaired transcript hash.

    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions.
    ``repaired_sha256`` hashes the messages as ``role:text`` lines. SHA-256 must be computed
    sequentially, so a conversation's parts stream through one task without being buffered.
    """
    lines = F.transform(
        "messages", lambda message: concat_ws(":", message.role, message.text)
    )
    transcript = when(size("messages") > 0, array_join(lines, "\n").cast("binary"))
    sorted_parts = (
        parts.withColumn("messages", transcript)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )

    def summarise_partition(rows: Iterable[dict]) -> Iterator[dict]:
        return (
            _summary(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )

    return _map_rows(
        sorted_parts, summarise_partition, f"{_REPORT_SCHEMA}, repaired_sha256 string"
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text", "seen")))
    return turns.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))


def _split_long_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split long conversations into parts, flagging duplicates of earlier turns as ``seen``."""
    numbered = materialize(
        with_positions(materialize(turns), ["conv_id"], ["turn", "role", "text"])
    )
    join_key = struct("conv_id", "position").alias("place")
    first_occurrences = (
        numbered.groupBy("conv_id", "role", sha2("text", 256))
        .agg(F.min("position").alias("position"))
        .select(join_key, lit(False).alias("seen"))
    )
    flagged = (
        numbered.select("*", join_key)
        .join(first_occurrences, "place", "left")
        .fillna({"seen": True})
    )
    return _collect_turns(
        flagged.withColumn("part", expr(f"position div {part_turns}"))
    )


def _with_goal_nonterminals(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the ``goal`` of each part: its nonterminal in the best parse of its conversation."""

    def parse_parts(rows: Iterable[dict]) -> Iterator[dict]:
        chart = Chart(costs)
        for part in rows:
            cell = grammar.marked(chart.parse(_diagnose_turns(part["turns"])[0]))
            yield {
                "conv_id": part["conv_id"],
                "span": part["part"],
                "cell": json.dumps(cell),
            }

    def merge_spans(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            cells = (json.loads(cell_json).items() for cell_json in row["cells"])
            cell = grammar.join_spans(
                [{name: tuple(x) for name, x in items} for items in cells]
            )
            yield {
                **row,
                "cell": json.dumps(cell),
                "goals": cell[grammar.best_start_symbol(cell)][2],
            }

    schema = "conv_id long, span long, cell string, goals string"
    sorted_cells = sort_array(collect_list(struct("span", "cell")))["cell"].alias(
        "cells"
    )
    spans = _map_rows(parts, parse_parts, schema)
    while True:
        span_groups = spans.groupBy(
            "conv_id", expr(f"span div {_SPANS_PER_JOIN} AS span")
        ).agg(sorted_cells)
        previous = spans
        spans = materialize(_map_rows(span_groups, merge_spans, schema))
        release(previous)
        if spans.where("span > 0").isEmpty():
            break
    exploded_goals = posexplode(regexp_extract_all("goals", lit(".."), 0)).alias(
        "part", "goal"
    )
    join_key = struct("conv_id", col("part").cast("long").alias("part")).alias("place")
    goals = spans.select("conv_id", exploded_goals).select(join_key, "goal")
    return parts.select("*", join_key).join(goals, "place").drop("place")


def _diagnose_turns(turns: list[dict]) -> tuple[list[grammar.Terminal], Counter]:
    """Convert turns to grammar terminals and count faults, using only each turn's first fault."""
    terminals = []
    faults = Counter()
    seen_content = set()
    for turn in turns:
        trimmed = (turn["text"] or "").rstrip(_WHITE_SPACE)
        content = (turn["role"], turn["text"])
        if not trimmed or turn["seen"] or content in seen_content:
            faults["duplicate" if trimmed else "blank"] += 1
            terminals.append(None)
        else:
            truncated = not trimmed.endswith(_SENTENCE_ENDS)
            faults["truncated"] += truncated
            terminals.append((_get_role_initial(turn), truncated))
            seen_content.add(content)
    return terminals, faults


def _repair_part(part: dict, chart: Chart) -> dict:
    turns = part["turns"]
    terminals, faults = _diagnose_turns(turns)
    cell = chart.parse(terminals)
    goal = part.get("goal") or grammar.best_start_symbol(cell)
    cost, audit, _ = cell[goal]
    turn_numbers = sorted({turn["turn"] for turn in turns} - {None})
    initials = [_get_role_initial(turn) for turn in turns]
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "gaps": (
            turn_numbers[-1] - turn_numbers[0] + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: faults[name] for name in FAULTS},
        "illegal": sum(
            grammar.NEXT_ROLE.get(prev) != curr for prev, curr in pairwise(initials)
        ),
        "cost": cost,
        "audit": audit,
        "messages": list(_apply_edits(turns, audit, goal)),
        "first_turn": min(turn_numbers, default=None),
        "last_turn": max(turn_numbers, default=None),
        "first_initial": initials[0],
        "last_initial": initials[-1],
    }


def _apply_edits(turns: list[dict], audit: str, goal: str) -> Iterator[dict]:
    remaining = iter(turns)
    initials = grammar.iter_role_initials(goal)
    for edit in audit:
        turn = {"text": ""} if edit == grammar.INSERT else next(remaining)
        if edit != grammar.DELETE:
            initial = next(initials)
            role = turn["role"] if edit == grammar.KEEP else grammar.ROLES[initial]
            yield {"role": role, "text": turn["text"]}


def _summary(conv_id: int | None, parts: Iterable[dict]) -> dict:
    """Aggregate a conversation's parts, including gaps and illegal transitions between them."""
    totals = Counter()
    audits = []
    digest = hashlib.sha256()
    last_turn = None
    last_initial = None
    separator = b""
    for part in parts:
        totals.update({name: part[name] for name in _COUNTS})
        audits.append(part["audit"])
        if last_turn is not None:
            totals["gaps"] += max(part["first_turn"] - last_turn - 1, 0)
        if last_initial is not None:
            totals["illegal"] += (
                grammar.NEXT_ROLE.get(last_initial) != part["first_initial"]
            )
        last_turn = part["last_turn"]
        last_initial = part["last_initial"]
        if part["messages"] is not None:
            digest.update(separator + part["messages"])
            separator = b"\n"
    audit = "".join(audits)
    sha256 = digest.hexdigest()
    return {"conv_id": conv_id, **totals, "audit": audit, "repaired_sha256": sha256}


def _get_role_initial(turn: dict) -> str:
    """Return the initial of a turn's role, or an empty string if it is not a valid role initial."""
    initial = (turn["role"] or "")[:1]
    return initial if initial in grammar.NEXT_ROLE else ""


def _map_rows(
    df: DataFrame, transform: Callable[[Iterable[dict]], Iterator[dict]], ddl: str
) -> DataFrame:
    """Apply ``transform`` to each partition, converting rows to Python objects in small batches."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        output_rows = transform(input_rows)
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    return df.mapInArrow(transform_batches, schema)

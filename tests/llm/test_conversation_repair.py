"""Test conversation repair against a search over all edit scripts. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from hemline.llm import repair_grammar as grammar
from hemline.llm.conversation_repair import repair_conversations, summarise_repairs
from hemline.llm.repair_grammar import Chart, EditCosts
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import (
    assert_same_rows,
    configured,
    frame,
    collect_rows,
    shuffled_rows,
)

SCHEMA = "conv_id long, turn long, role string, text string"
NEW_ROLES = ("user", "assistant")


def make_turns_df(spark, rows):
    records = (dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows)
    return frame(spark, SCHEMA, records).repartition(3)


def find_turn_violations(turns):
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text or "")
        if not non_whitespace:
            yield "blank"
        elif (role, text) in turns[:index]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def find_min_cost_edit_script(turns, costs=EditCosts()):
    """Return (cost, audit, messages) using uniform-cost search, breaking ties by audit string."""
    violations = list(find_turn_violations(turns))
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, messages = heapq.heappop(queue)
        initials = "".join(role[0] for role, _ in messages)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, messages
        visited.add((position, initials[-1:]))
        steps = [(costs.insert, "I", 0, ((role, ""),)) for role in NEW_ROLES]
        if position < len(turns):
            (role, text), penalty = turns[position], costs.truncated * (
                violations[position] == "truncated"
            )
            steps.append((costs.delete, "D", 1, ()))
            if violations[position] not in ("blank", "duplicate"):
                steps += [
                    (costs.rerole + penalty, "R", 1, ((new_role, text),))
                    for new_role in NEW_ROLES
                ]
                steps += [(penalty, "K", 1, ((role, text),))] if role else []
        for step_cost, edit, n_consumed, emitted in steps:
            heapq.heappush(
                queue,
                (
                    cost + step_cost,
                    audit + edit,
                    position + n_consumed,
                    messages + emitted,
                ),
            )


def brute_force_repair(rows):
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda turn: [(value is not None, value) for value in turn])
        turn_numbers, input_messages = {turn[0] for turn in turns} - {None}, [
            tuple(turn[1:]) for turn in turns
        ]
        violations, (cost, audit, messages) = list(
            find_turn_violations(input_messages)
        ), find_min_cost_edit_script(input_messages)
        role_pairs = pairwise((role or " ")[0] for role, _ in input_messages)
        transcript = "\n".join(f"{role}:{text}" for role, text in messages)
        yield {
            "conv_id": conv_id,
            "gaps": (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            **{
                name: violations.count(name)
                for name in ("blank", "duplicate", "truncated")
            },
            "illegal": sum(
                prev + curr not in ("su", "ua", "au") for prev, curr in role_pairs
            ),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
        }


def random_turns(rng, conv_id, n_turns):
    for turn in range(n_turns):
        role = NEW_ROLES[turn % 2]
        if rng.random() < 0.3:
            role = rng.choice([*NEW_ROLES, "system", "tool", "agent", "User", "", None])
        text = f"Line {rng.randrange(3 * n_turns)}" + rng.choice(
            [".", "!", "? \n", ".", ""]
        )
        if rng.random() < 0.1:
            text = rng.choice(EDGE_CASE_TEXTS)
        turn_number = rng.choice([turn] * 8 + [turn + 3, None])
        yield from [(conv_id, turn_number, role, text)] * rng.choice([1] * 9 + [2])


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(9, 2, 1, 5)]
)
def test_chart_parser_finds_min_cost_script_for_all_short_conversations(costs):
    kinds = [
        ("system", "."),
        ("user", "."),
        ("assistant", "."),
        ("user", ""),
        ("tool", "."),
        None,
    ]
    chart = Chart(costs)
    for sequence in (
        x for length in range(1, 5) for x in product(kinds, repeat=length)
    ):
        turns = [
            (x[0], f"{n}{x[1]}") if x else ("user", "") for n, x in enumerate(sequence)
        ]
        cell = chart.parse([kind and (kind[0][0], not kind[1]) for kind in sequence])
        assert (
            cell[grammar.best_start_symbol(cell)][:2]
            == find_min_cost_edit_script(turns, costs)[:2]
        ), turns


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Well?"),
    ]
    turns = make_turns_df(spark, [(1, 2 * n, *turn) for n, turn in enumerate(messages)])
    (part,) = collect_rows(repair_conversations(turns))
    assert (part["gaps"], part["duplicate"], part["illegal"]) == (3, 1, 2)
    assert (part["cost"], part["audit"]) == (7, "KKDR")
    assert [tuple(x.values()) for x in part["messages"]] == [
        *messages[:2],
        ("assistant", "Well?"),
    ]


@pytest.mark.parametrize("part_turns", [3, 1024])
def test_edge_case_repairs_match_brute_force_for_any_part_size(spark, part_turns):
    rng = random.Random(5)
    rows = [row for n in range(150) for row in random_turns(rng, n, rng.randint(1, 12))]
    rows += [*random_turns(rng, None, 9), *random_turns(rng, 900, 300)]
    rows += [(901, None, None, None), (902, 0, "user", "word " * 200_000)]
    rows += [(903, 1, "user", "Again.")] * 8
    turns = add_conflicting_columns(
        make_turns_df(spark, rows), "part", "seen", "position", "audit", "count"
    )
    repairs = summarise_repairs(repair_conversations(turns, part_turns=part_turns))
    assert_same_rows(collect_rows(repairs), list(brute_force_repair(rows)))


def test_skewed_conversation_is_distributed_across_tasks(spark):
    turns = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id < 10000, -1, id div 2) AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat('Line ', id, '.') AS text",
    )
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, settings), shuffled_rows(spark) as stages:
        repairs = collect_rows(
            summarise_repairs(repair_conversations(turns, part_turns=100))
        )
    assert {row["audit"] for row in repairs} == {"KK", "K" * 10_000}
    assert all(max(rows_per_task) < 6_000 for rows_per_task in stages.values())


def test_empty_input_returns_no_repairs(spark):
    assert summarise_repairs(repair_conversations(make_turns_df(spark, []))).isEmpty()

"""Tests for reconstructing threads from quoted text alone. All messages are synthetic."""

import random
import textwrap

import pytest

from hemline.llm.quotation_linking import build_conversations, link_replies
from hemline.llm.quotes import split_quotes
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import frame, collect_rows

SCHEMA = "message_id long, sent int, role string, text string"


def messages(spark, rows):
    records = (dict(zip(("message_id", "sent", "role", "text"), row)) for row in rows)
    return frame(spark, SCHEMA, records)


def quoted(text):
    return textwrap.indent(text, "> ", lambda line: True)


@pytest.mark.parametrize(
    ("text", "own", "quotes"),
    [
        ("plain\n\n  indented 2 > 1", "plain\n\n  indented 2 > 1", []),
        ("On Monday, Kim wrote:\r\n\r\n> a\r\n> b\r\nyes", "yes", [(1, "a\nb")]),
        (
            "> Lee wrote:\n> > a\n>>b\n> c\nd\n > e\nf",
            "d\n\nf",
            [(2, "a\nb"), (1, "c"), (1, "e")],
        ),
        (
            "no\n-----Original Message-----\nFrom: Kim\n\na\n> b",
            "no",
            [(1, "a"), (2, "b")],
        ),
        ("As the poet wrote:\nno quote", "As the poet wrote:\nno quote", []),
        (">\n>>", "", []),
    ],
)
def test_parses_quote_levels(text, own, quotes):
    assert split_quotes(text) == (own, quotes)


def test_reconstructs_reply_trees(spark):
    rng = random.Random(11)
    # Build a long reply chain, a high fan-out message, then replies to random earlier messages.
    parents = [None, *range(39), *[5] * 30]
    parents += [rng.choice([None, *range(n)]) for n in range(70, 130)]
    bodies = [
        ". ".join(generate_text(rng, 9).replace(".", "") for _ in range(3))
        for _ in parents
    ]
    bodies[3] = generate_text(rng, 20_000)
    ids = rng.sample(range(1000), len(parents))
    rows = []
    for n, parent in enumerate(parents):
        quote = ""
        if parent is not None:
            excerpt = (
                bodies[parent]
                if n % 2 or parent == 3
                else bodies[parent].split(". ")[1]
            )
            nested_quote = (
                ""
                if parents[parent] is None
                else quoted(bodies[parents[parent]]) + "\n"
            )
            quote = f"Kim wrote:\n{quoted(nested_quote + textwrap.fill(excerpt.upper(), 30))}\n"
        rows.append((ids[n], n, "user", quote + bodies[n]))
    messages_df = add_conflicting_columns(
        messages(spark, rng.sample(rows, len(rows))), "node", "turn", "level"
    )
    linked_df = link_replies(messages_df)

    expected = []
    for n, parent in enumerate(parents):
        row = {"text": bodies[n], "parent_id": None, "thread_id": ids[n]}
        row |= {"conversation_id": ids[n], "turn": 0}
        if parent is not None:
            row |= {
                "parent_id": ids[parent],
                "thread_id": expected[parent]["thread_id"],
            }
            if parents.index(parent) == n:
                row["conversation_id"] = expected[parent]["conversation_id"]
                row["turn"] = expected[parent]["turn"] + 1
        expected.append(row)
    assert collect_rows(linked_df.orderBy("sent").select(*expected[0])) == expected

    parts = collect_rows(
        build_conversations(linked_df, turns_per_part=16).orderBy("part")
    )
    assert sum(part["n_turns"] for part in parts) == len(rows)
    chain_parts = [part for part in parts if part["conversation_id"] == ids[0]]
    assert [part["answers"] for part in chain_parts] == [None, ids[15], ids[31]]
    assert [turn["content"] for part in chain_parts for turn in part["messages"]][
        :40
    ] == bodies[:40]


def test_nested_quotes_disambiguate_conversations_with_shared_turns(spark):
    conversations = [
        [question, answer, "Thanks", f"Welcome, {question} {answer}"]
        for question in ("Red?", "Blue?")
        for answer in ("In stock", "Sold out")
    ]
    rows, id_by_text, expected = [], {}, {}
    for conversation in conversations:
        text = ""
        for turn in conversation:
            parent = id_by_text.get(text)
            text = f"{quoted(text)}\n{turn}".lstrip("\n")
            if text not in id_by_text:
                id_by_text[text], expected[len(rows)] = len(rows), parent
                rows.append((id_by_text[text], id_by_text[text], "user", text))
    actual = collect_rows(link_replies(messages(spark, rows)))
    assert {row["message_id"]: row["parent_id"] for row in actual} == expected


def test_partial_quotes_disambiguate_boilerplate_replies(spark):
    boilerplate = (
        "We have passed your question on. You will hear from us within a week."
    )
    coat_question = "Is the green coat still to be had?"
    boots_question = "Do the brown boots come in my size?"
    texts = [
        f"Hello. {coat_question}",
        f"Good day. {boots_question}",
        f"> Hello. {coat_question}\n{boilerplate}",
        f"> Good day. {boots_question}\n{boilerplate}",
        f"{boilerplate}\n\nKim",
        f"> > {boots_question}\n> You will hear from us within a week.\nboth quotes are trimmed",
        f"> {boilerplate}\n>\n> Kim\nonly the signature differs",
        f"> {boilerplate}\nnothing tells them apart",
        f"> > a message that was lost\n> {boilerplate}\nnor does this",
    ]
    linked_df = link_replies(
        messages(spark, [(n, n, "user", x) for n, x in enumerate(texts)])
    )
    parents = [row["parent_id"] for row in collect_rows(linked_df.orderBy("sent"))]
    assert parents == [None, None, 0, 1, None, 3, 4, 2, 2]


def test_assigns_expected_parents_for_edge_cases(spark):
    rows = [
        (1, None, None, "first words"),
        (2, 5, "user", "first words"),
        (3, 6, "user", "> First, words!\nto the earlier of two equal messages"),
        (3, 6, "user", "> First, words!\nto the earlier of two equal messages"),
        (
            4,
            7,
            "user",
            "> > first words\n> a message that was lost\nto its parent instead",
        ),
        (5, 8, "user", "> pong\nping"),
        (6, 8, "user", "> ping\npong"),
        (7, 9, "user", "> echo\necho"),
        (8, 9, "user", None),
        (None, 9, "user", "> pong"),
    ]
    actual = collect_rows(link_replies(messages(spark, rows)))
    assert len(actual) == 9
    expected = dict.fromkeys([1, 2, 5, 7, 8]) | {3: 1, 4: 1, 6: 5, None: 6}
    assert {row["message_id"]: row["parent_id"] for row in actual} == expected


def test_thread_roots_with_duplicate_or_null_ids_are_not_merged(spark):
    rows = []
    for n, message_id in enumerate([7, 7, None, None]):
        rows += [
            (message_id, 0, "user", f"Item {n}?"),
            (n, 1, "agent", f"> Item {n}?\nYes, {n}"),
        ]
    actual = collect_rows(build_conversations(link_replies(messages(spark, rows))))
    conversations = sorted(
        [turn["content"] for turn in row["messages"]] for row in actual
    )
    assert conversations == [[f"Item {n}?", f"Yes, {n}"] for n in range(4)]


def test_linking_matches_brute_force_for_varied_sentence_lengths(spark):
    rng = random.Random(28)
    bodies = [
        [f"n{n}s{k}" + " word" * rng.randrange(8) for k in range(4)] for n in range(80)
    ]
    rows, expected = [], []
    for n, sentences in enumerate(bodies):
        quote_levels = {
            rng.choice(rng.choice(bodies)): rng.randint(1, 2) for _ in range(3)
        }
        lines = [
            f"{'>' * level} Hello. {sentence}. Lost.\n"
            for sentence, level in quote_levels.items()
        ]
        rows.append(
            (n, n, "user", "\n".join([*lines, ". ".join([*sentences, "Hello"])]))
        )
        candidates = [
            (
                -level,
                sum(len(x) for x in bodies[parent_id] if quote_levels.get(x) == level),
                parent_id,
            )
            for parent_id in range(n)
            for level in (1, 2)
        ]
        expected.append(
            max(
                (candidate for candidate in candidates if candidate[1]), default=[None]
            )[-1]
        )
    actual = collect_rows(link_replies(messages(spark, rows)).orderBy("sent"))
    assert [row["parent_id"] for row in actual] == expected


def test_empty_input_returns_no_conversations(spark):
    assert build_conversations(link_replies(messages(spark, []))).isEmpty()

"""Test that the q-gram filter finds exactly the same matches as a full edit-distance table."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hemline.llm import qgrams
from hemline.llm.decontamination import (
    LeakConfig,
    decontaminate,
    find_leaks,
    flag_contaminated,
    find_skipped_items,
)
from hemline.llm.queries import benchmark_leaks
from hemline.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import frame, only, collect_rows, read_table_rows, work_done

FOLDING_TABLE = qgrams.build_normalisation_table()


def items(spark, rows):
    return frame(
        spark, "item_id long, text string", ({"item_id": n, "text": x} for n, x in rows)
    )


def apply_random_edits(rng, text, n_edits, letters="xyz"):
    for _ in range(n_edits):
        position, (removed, added) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = (
            text[:position] + rng.choice(letters) * added + text[position + removed :]
        )
    return text


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text."""
    codes = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    row = 0 * offsets
    for char in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (codes != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


@settings(deadline=None, max_examples=60)
@given(
    st.integers(),
    st.sampled_from(["ab", "abcd", "abcdefghij"]),
    st.sampled_from([0, 10, 20]),
)
def test_qgram_filter_has_no_false_negatives_or_positives(seed, letters, percent):
    rng = random.Random(seed)

    def generate_noise(max_length):
        return "".join(rng.choices(letters, k=rng.randint(0, max_length)))

    passages = ["".join(rng.choices(letters, k=rng.randint(20, 70))) for _ in range(3)]
    budgets = [len(passage) * percent // 100 for passage in passages]
    texts = [
        generate_noise(max_length)
        + apply_random_edits(rng, passage, rng.randint(0, budget + 2), letters)
        + generate_noise(max_length)
        for passage, budget in zip(passages, budgets)
        for max_length in (0, 90)
    ]
    q = min(
        8, *(len(passage) // (budget + 1) for passage, budget in zip(passages, budgets))
    )
    index = qgrams.PassageIndex(
        [qgrams.fold([x], FOLDING_TABLE).codes[:-1] for x in passages], budgets, q
    )
    actual = {}
    for text, passage, edits, start, end in sorted(
        index.search(qgrams.fold(texts, FOLDING_TABLE))
    ):
        actual.setdefault((text, passage), edits)
        assert (
            min_substring_edit_distance(passages[passage], texts[text][start:end])
            <= edits
        )
    assert actual == {
        (t, p): edits
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
        if (edits := min_substring_edit_distance(passage, text)) <= budgets[p]
    }


def test_detects_exact_fuzzy_and_partial_matches(spark):
    rng = random.Random(3)
    short = generate_text(rng, 20)
    long = generate_text(rng, 120)
    tiny = "what is the capital of peru"
    # Pad so that the benchmark item spans the boundary between two search windows.
    padding = "filler " * (qgrams._WINDOW_CHARS // 7 - 5)
    contaminated = {
        1: f"{generate_text(rng, 50)} {short} {generate_text(rng, 50)}",
        2: short.upper().replace(" ", " !!\n"),
        3: f"{generate_text(rng, 9)} {apply_random_edits(rng, short, 8)}",
        4: f"{generate_text(rng, 30)} {long[200:480]} {generate_text(rng, 30)}",
        5: f"{padding}{short} {padding}",
        6: "So: What is the capitol of Peru?",
        7: short[60:],
        None: short,
    }
    clean = [
        generate_text(rng, 300),
        short[:60],
        short[60:120],
        apply_random_edits(rng, short, 45),
        "42",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*contaminated.items(), (1, contaminated[1]), *enumerate(clean, 10)]
    docs = add_conflicting_columns(
        documents(spark, rows), "item_id", "edits", "contaminated", "unwanted_id"
    )
    too_short = [(4, "42"), (5, None)]
    benchmark = items(
        spark, [(1, short), (1, short), (2, long), (None, tiny), *too_short]
    )
    small_block_config = LeakConfig(block_chars=400, blocks_per_pass=2)

    flags = collect_rows(flag_contaminated(docs, benchmark, small_block_config))
    assert len(flags) == len(rows)
    assert all(
        row["contaminated"] == row["n_items"] == (row["doc_id"] in contaminated)
        for row in flags
    )
    exact = next(row for row in flags if row["doc_id"] == 1)
    assert (exact["edits"], contaminated[1][exact["start"] : exact["end"]]) == (
        0,
        short.rstrip(".,"),
    )

    clean_df = decontaminate(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(row["doc_id"] for row in collect_rows(clean_df)) == list(
        range(10, 10 + len(clean))
    )


def test_detects_excerpts_at_every_item_offset(spark):
    rng = random.Random(21)
    texts = ["".join(rng.choices("abcdefghij", k=length)) for length in (150, 400)]
    excerpts = [text[n : n + 64] for text in texts for n in range(len(text) - 63)]
    # Truncating an excerpt by seven characters exceeds the edit budget by one.
    injected = [*excerpts, *(excerpt[:57] for excerpt in excerpts)]
    docs = documents(
        spark, enumerate(f"{'x' * 30}{text}{'y' * 30}" for text in injected)
    )
    flags = flag_contaminated(
        docs, items(spark, enumerate(texts)), LeakConfig(block_chars=100)
    )
    actual = collect_rows(flags.filter("contaminated"))
    assert {row["doc_id"] for row in actual} == {*range(len(excerpts))}
    assert {(row["edits"], row["start"], row["end"]) for row in actual} == {(0, 30, 94)}


@pytest.mark.parametrize(
    ("letters", "percent"), [("ab", 10), ("abcd", 20), ("abcdefghij", 10)]
)
def test_fuzzy_excerpt_search_matches_brute_force(spark, letters, percent):
    rng = random.Random(22)
    config = LeakConfig(percent, passage_chars=30, excerpt_chars=24)
    item = "".join(rng.choices(letters, k=60))
    texts = []
    for _ in range(40):
        start = rng.randrange(35)
        excerpt = apply_random_edits(
            rng, item[start : start + rng.randint(18, 45)], rng.randint(0, 9), letters
        )
        texts.append(
            excerpt.join(
                "".join(rng.choices(letters, k=rng.randrange(9))) for _ in "lr"
            )
        )
    excerpts = [item[start:end] for start in range(60) for end in range(start + 24, 61)]
    expected = {
        n
        for n, text in enumerate(texts)
        if any(
            min_substring_edit_distance(excerpt, text) <= config.budget(len(excerpt))
            for excerpt in excerpts
        )
    }
    leaks = find_leaks(
        documents(spark, enumerate(texts)), items(spark, [(1, item)]), config
    )
    assert {row["doc_id"] for row in collect_rows(leaks)} == expected
    assert 0 < len(expected) < len(texts)


def test_short_items_are_searched_or_reported_as_skipped(spark, caplog):
    question = "世界上最高的山峰位于哪两个国家的边界"
    docs = documents(spark, [(1, f"请回答{question}？"), (2, "the answer is 42")])
    benchmark = items(spark, [(1, question), (2, "42"), (3, None)])
    assert only(find_leaks(docs, benchmark))["doc_id"] == 1
    assert sorted(
        row["item_id"] for row in collect_rows(find_skipped_items(benchmark))
    ) == [2, 3]
    assert "2 benchmark items are too short" in caplog.text
    assert find_leaks(docs, benchmark, LeakConfig(min_item_bytes=0)).count() == 2


def test_edit_distance_tie_returns_first_occurrence(spark):
    item = "what is the capital of peru"
    near_match = "what is the capitol of peru"
    docs = documents(spark, [(1, f"So {near_match}? {near_match}")])
    leak = only(find_leaks(docs, items(spark, [(1, item)])))
    assert (leak["edits"], leak["start"]) == (1, 3)


def test_large_benchmark_requires_single_corpus_scan(spark):
    letters = np.random.default_rng(25).integers(97, 123, (10_000, 500), np.uint8)
    texts = [row.tobytes().decode() for row in letters]
    contaminated = {n: f"before {texts[n]} after" for n in range(0, 10_000, 1111)}
    docs = materialize(
        documents(spark, [*contaminated.items(), *[(-1, "clean")] * 50_000]).coalesce(1)
    )
    with work_done(spark) as metrics:
        leaks = find_leaks(docs, items(spark, enumerate(texts)))
    assert metrics["rows_read"] < 2 * 50_000
    assert {(row["doc_id"], row["item_id"]) for row in collect_rows(leaks)} == {
        (n, n) for n in contaminated
    }


def test_empty_input_returns_no_leaks(spark):
    text = generate_text(random.Random(4), 30)
    assert find_leaks(documents(spark, [(1, text)]), items(spark, [])).isEmpty()
    assert flag_contaminated(documents(spark, []), items(spark, [(1, text)])).isEmpty()


def test_flags_only_documents_containing_benchmark_items(spark, small_dir):
    def normalise_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    texts = [normalise_text(row) for row in read_table_rows(small_dir, "benchmark")]
    expected = {
        row["doc_id"]: any(map(normalise_text(row).__contains__, texts))
        for row in read_table_rows(small_dir, "documents")
    }
    actual = collect_rows(benchmark_leaks(spark, small_dir))
    assert {row["doc_id"]: row["contaminated"] for row in actual} == expected
    assert any(expected.values())

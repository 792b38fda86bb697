"""Test that the Jaccard join finds exactly the same links as an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hemline.llm import frames, jaccard_join
from hemline.llm.divide_skip import merge_skip
from hemline.llm.jaccard_join import JaccardConfig, drop_near_duplicates, link_documents
from hemline.llm.queries import jaccard_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    add_conflicting_columns,
    replace_random_words,
    split_words,
)
from tests.support import assert_same_rows, configured, collect_rows, run_statement


def make_near_duplicate_groups():
    """Build borderline near-duplicates, a chain of edits, exact duplicates and a shared passage."""
    rng = random.Random(2)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long = generate_text(rng, 30_000)
    texts = [replace_random_words(rng, base, rng.randint(0, 4)) for _ in range(70)]
    texts.append(generate_text(rng, 100))
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 12))}" for _ in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(40)]
    # This pair shares 8 of 10 shingles, so its similarity is exactly at the threshold.
    texts += [" ".join(map(str, range(n))) for n in (12, 14)]
    texts += [
        long,
        replace_random_words(rng, long, 300),
        base.upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (5, texts[5]),
        (None, base),
        (None, "alone without an id"),
    ]


def brute_force_jaccard_components(rows, shingle_size, threshold_pct):
    words = [split_words(text) for _, text in rows]
    shingle_sets = [
        set(zip(*(text[n:] for n in range(min(shingle_size, len(text))))))
        for text in words
    ]
    links = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and (100 + threshold_pct) * len(left & right)
        >= threshold_pct * (len(left) + len(right))
    ]
    roots = find_connected_components(range(len(rows)), links)
    n_links = Counter(sum(links, ()))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[n]),
            "component_id": rows[roots[n]][0],
            "n_links": n_links[n],
        }
        for n, (doc_id, _) in enumerate(rows)
    ]


def test_links_match_brute_force_with_small_tiles_and_no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(jaccard_join, "BUCKET_ENTRIES", 10_000)
    rows = make_near_duplicate_groups()
    docs = add_conflicting_columns(
        documents(spark, rows), "node", "digest", "component_id", "n_links"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_rows(link_documents(docs, JaccardConfig(tile_sets=16)))
    assert_same_rows(actual, brute_force_jaccard_components(rows, 5, 80))
    assert len({row["n_links"] for row in actual}) > 20


def test_components_match_reference_sql(spark, small_dir):
    actual = collect_rows(jaccard_components(spark, small_dir))
    assert_same_rows(actual, run_statement(small_dir, "jaccard_components"))


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([(3, "a B"), (2, "A\nb"), (4, ""), (5, None), (None, "a b")], {2, 4, 5, None}),
        ([], set()),
    ],
)
def test_deduplication_keeps_one_document_per_component(spark, rows, kept):
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows), "unwanted_id")
    )
    assert deduped_df.columns == ["doc_id", "text", "unwanted_id"]
    assert {row["doc_id"] for row in collect_rows(deduped_df)} == kept


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 30)), max_size=8), st.integers(1, 6))
def test_merge_skip_matches_naive_counting(sets, min_count):
    counts = Counter(value for values in sets for value in values)
    actual = dict(zip(*merge_skip([sorted(values) for values in sets], min_count)))
    assert actual == {value: n for value, n in counts.items() if n >= min_count}

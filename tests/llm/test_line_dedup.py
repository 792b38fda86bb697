"""Tests that line deduplication matches a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import pytest

from hemline.llm import frames
from hemline.llm.line_dedup import LineSimilarityConfig, dedup_lines
from hemline.operators import screens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    add_conflicting_columns,
    replace_random_words,
)
from tests.support import (
    assert_native,
    assert_same_rows,
    broadcast_rows,
    configured,
    executed_operators,
    collect_rows,
    shuffled_rows,
)


def shingles(line):
    utf16_bytes = line.strip(" \t\r").lower().encode("utf-16-le")
    return {
        utf16_bytes[start : start + 14]
        for start in range(0, max(len(utf16_bytes) - 13, 1), 2)
    }


def jaccard_similarity(left, right):
    return len(left & right) / (len(left) + len(right) - len(left & right))


def brute_force_line_dedup(rows):
    doc_lines = {doc_id: (text or "").split("\n") for doc_id, text in rows}
    shingle_sets = {
        (-1 if doc_id is None else doc_id, n): shingles(line)
        for doc_id, lines in doc_lines.items()
        for n, line in enumerate(lines)
        if line.strip(" \t\r\x0b\x0c")
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    duplicate_keys = {
        key
        for key, root in find_connected_components(shingle_sets, edges).items()
        if key != root
    }
    for doc_id, text in rows:
        line_keys = (
            (-1 if doc_id is None else doc_id, n) for n in range(len(doc_lines[doc_id]))
        )
        retained_lines = [
            line
            for line, key in zip(doc_lines[doc_id], line_keys)
            if key not in duplicate_keys
        ]
        n_removed = len(doc_lines[doc_id]) - len(retained_lines)
        yield {
            "doc_id": doc_id,
            "text": text and "\n".join(retained_lines),
            "n_removed": n_removed,
        }


@pytest.mark.parametrize("tile_lines", [7, LineSimilarityConfig.tile_lines])
def test_matches_brute_force_with_large_buckets(spark, monkeypatch, tile_lines):
    """Single-row LSH bands put every similar pair in a bucket with many false positives."""
    rng = random.Random(9)
    base_line = generate_text(rng, 40)
    long_line = generate_text(rng, 8_000)
    lines = [
        replace_random_words(rng, base_line, rng.randint(0, 4)) for _ in range(120)
    ] + [base_line[:150]]
    for _ in range(30):
        lines.append(replace_random_words(rng, lines[-1], 1))
    lines += [generate_text(rng, rng.randint(1, 30)) for _ in range(100)] + [
        "Share this page"
    ] * 100
    # The first two lines share 8 of 10 shingles, which is exactly the similarity threshold.
    lines += ["0123456789abcd", "0123456789abcdef", " SHARE THIS PAGE\r", "", "", " "]
    lines += [long_line, replace_random_words(rng, long_line, 100)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, texts[0]]),
        (1, texts[1]),
        (None, lines[50]),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "line", "document", "row", "n_removed", "a.b"
    )

    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = dedup_lines(
            docs, LineSimilarityConfig(bands=8, band_rows=1, tile_lines=tile_lines)
        )
        assert deduped_df.columns == docs.columns
        actual = collect_rows(deduped_df.select("doc_id", "text", "n_removed"))
    assert_same_rows(actual, list(brute_force_line_dedup(rows)))


def test_default_bands_have_high_recall_near_threshold_without_python_udfs(spark):
    rng = random.Random(10)
    originals = [generate_text(rng, rng.randint(12, 30)) for _ in range(1500)]
    pairs = [(line, replace_random_words(rng, line, 1)) for line in originals]
    with executed_operators(spark) as operators:
        actual = collect_rows(
            dedup_lines(documents(spark, enumerate(map("\n".join, pairs))))
        )
    assert_native(operators)
    deduped_ids = {row["doc_id"] for row in actual if row["n_removed"]}
    similar_ids = {
        n
        for n, pair in enumerate(pairs)
        if jaccard_similarity(*map(shingles, pair)) >= 0.8
    }
    assert deduped_ids <= similar_ids
    assert 0.99 * len(similar_ids) <= len(deduped_ids) < 1300


def test_short_lines_meet_expected_lsh_recall(spark):
    rng, n_pairs = random.Random(23), 1000
    # Minimum recall by (line length, characters truncated), for similarities of 0.8 and 0.9.
    min_recalls = {
        (11, 1): 0.97,
        (16, 2): 0.97,
        (26, 4): 0.97,
        (36, 6): 0.97,
        (16, 1): 0.995,
    }
    texts = []
    for length, n_truncated in min_recalls:
        lines = (
            "".join(rng.choices(ascii_lowercase, k=length)) for _ in range(n_pairs)
        )
        texts += [f"{line}\n{line[:-n_truncated]}" for line in lines]
    actual = collect_rows(dedup_lines(documents(spark, enumerate(texts))))
    recalls = [
        sum(
            row["n_removed"] for row in actual if row["doc_id"] // n_pairs == case_index
        )
        / n_pairs
        for case_index in range(len(min_recalls))
    ]
    assert all(
        recall >= minimum for recall, minimum in zip(recalls, min_recalls.values())
    ), recalls


def test_drop_remnants_removes_near_duplicate_but_keeps_short_text_with_long_footer(
    spark,
):
    rng = random.Random(32)
    lines = [generate_text(rng, 20) for _ in range(12)]
    footer = generate_text(rng, 60)
    texts = [
        [*lines, footer],
        [*lines[:5], generate_text(rng, 20), *lines[6:], footer],
        ["A short note.", footer],
        [generate_text(rng, 20)] * 10,
    ]
    deduped_df = dedup_lines(
        documents(spark, enumerate(map("\n".join, texts))), drop_remnants=True
    )
    assert {row["doc_id"]: row["n_removed"] for row in collect_rows(deduped_df)} == {
        0: 0,
        2: 1,
        3: 9,
    }


@pytest.mark.parametrize("screen_bytes", [screens.MAX_SCREEN_BYTES, 0])
def test_duplicate_lines_and_their_buckets_are_not_broadcast(
    spark, monkeypatch, screen_bytes
):
    """Each document has 200 distinct lines, 100 exact duplicates and 10 near-duplicates."""
    rng, n_docs = random.Random(41), 20
    distinct_lines = [
        ["".join(rng.choices(ascii_lowercase, k=60)) for _ in range(200)]
        for _ in range(n_docs)
    ]
    texts = (
        [*lines, *lines[:100], *(line[:-1] for line in lines[-10:])]
        for lines in distinct_lines
    )
    docs = documents(spark, enumerate(map("\n".join, texts)))

    monkeypatch.setattr(screens, "MAX_SCREEN_BYTES", screen_bytes)
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, no_auto_broadcast), broadcast_rows(spark) as row_counts:
        actual = collect_rows(dedup_lines(docs))
    expected = enumerate(map("\n".join, distinct_lines))
    assert_same_rows(
        actual, [{"doc_id": n, "text": text, "n_removed": 110} for n, text in expected]
    )
    assert max(row_counts) <= 10 * n_docs


def test_line_bitmaps_are_not_broadcast(spark, monkeypatch):
    column_counts = []

    def record_broadcast(df):
        column_counts.append(len(df.columns))
        return df.hint("broadcast")

    monkeypatch.setattr("pyspark.sql.functions.broadcast", record_broadcast)
    line = generate_text(random.Random(42), 30)
    actual = collect_rows(
        dedup_lines(documents(spark, [(1, f"{line}\n{line[:-1]}\n{line[1:]}")]))
    )
    assert actual == [{"doc_id": 1, "text": line, "n_removed": 2}]
    # The widest broadcast is a Bloom filter: a block index plus the block's eight words.
    assert max(column_counts) == 9


def test_dissimilar_lines_are_not_reshuffled_per_band(spark):
    rng, n_docs, n_lines = random.Random(50), 20, 200
    lines = [
        "".join(rng.choices(ascii_lowercase, k=40)) for _ in range(n_docs * n_lines)
    ]
    docs = documents(spark, [(n, "\n".join(lines[n::n_docs])) for n in range(n_docs)])
    with shuffled_rows(spark) as stages:
        actual = collect_rows(dedup_lines(docs))
    assert [row["n_removed"] for row in actual] == [0] * n_docs
    assert sum(map(sum, stages.values())) < 2 * len(lines)


def test_duplicate_hash_counts_are_exact_with_hot_key(spark, monkeypatch):
    rng = random.Random(51)
    hashes = [rng.getrandbits(64) - (1 << 63) for _ in range(1000)]
    hashes += [*rng.choices(hashes, k=300), *[hashes[0]] * 2000, None, None]
    hashes_df = spark.createDataFrame([(value,) for value in hashes], "bucket long")

    monkeypatch.setattr(frames, "_HASHES_PER_PART", 200)
    duplicates_df = frames.find_duplicate_hashes(hashes_df, "bucket", len(hashes))
    counts = Counter(value for value in hashes if value is not None)
    expected = [{"bucket": value, "count": n} for value, n in counts.items() if n > 1]
    assert_same_rows(collect_rows(duplicates_df), expected)


def test_lines_with_common_prefix_and_suffix_are_compared_on_all_shingles(spark):
    """A small alphabet repeats shingles, so the middle shares some with the prefix and suffix."""
    rng, pairs = random.Random(52), []
    for n in range(600):
        alphabet = [chr(0x4E00 + 4 * n + k) for k in range(rng.choice([2, 2, 4]))]
        prefix, suffix, old, new = (
            "".join(rng.choices(alphabet, k=rng.choice(lengths)))
            for lengths in [(0, 5, 15, 16, 17, 32, 70)] * 2 + [(1, 2, 7, 16)] * 2
        )
        pairs.append(
            (
                prefix + old + suffix,
                prefix + rng.choice([new, new, old, old * 2]) + suffix + " ",
            )
        )
    docs = documents(spark, enumerate(map("\n".join, pairs)))
    actual = collect_rows(
        dedup_lines(docs, LineSimilarityConfig(bands=16, band_rows=1))
    )
    similar_ids = {
        n
        for n, pair in enumerate(pairs)
        if jaccard_similarity(*map(shingles, pair)) >= 0.8
    }
    assert {row["doc_id"] for row in actual if row["n_removed"]} == similar_ids
    assert 150 < len(similar_ids) < 450


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()

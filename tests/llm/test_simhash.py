"""Tests that SimHash connected components match a brute-force pairwise fingerprint comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from hemline.llm import frames
from hemline.llm.covering_code import COVERING_RADIUS, with_anchors
from hemline.llm.queries import simhash_components
from hemline.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    cluster_by_fingerprint,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    add_conflicting_columns,
    replace_random_words,
    split_words,
)
from tests.support import (
    assert_native,
    assert_same_rows,
    configured,
    executed_operators,
    frame,
    collect_rows,
    read_table_rows,
)


def signed(word):
    return int.from_bytes(word.to_bytes(8), signed=True)


def distance(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


def compute_reference_simhash(text, shingle_size=3):
    words = split_words(text)
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_simhash_components(rows, max_distance=2):
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in set(rows)
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    roots = find_connected_components(fingerprints, edges)
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = (
            n
            for n, other in doc_fingerprints
            if roots[other] == roots[fingerprint] and n is not None
        )
        yield {
            "doc_id": doc_id,
            "fingerprint": fingerprint,
            "component_id": min(member_ids, default=None),
        }


def test_block_anchors_match_codewords_within_covering_radius_plus_margin(spark):
    codewords = [0]
    for shift in range(12):
        codewords += [word ^ (0b1100_0111_0101 << shift) for word in codewords]
    blocks = [0, 1, (1 << 23) - 1, *random.Random(1).sample(range(1 << 23), 40)]
    blocks_df = frame(spark, "word long", [{"word": block} for block in blocks])
    for radius_margin in (0, 2):
        expected = [
            {"word": block, "anchor": codeword >> 11}
            for block in blocks
            for codeword in codewords
            if distance(block, codeword) <= COVERING_RADIUS + radius_margin
        ]
        assert radius_margin or len(expected) == len(blocks)
        assert_same_rows(
            collect_rows(with_anchors(blocks_df, "word", 1, radius_margin)), expected
        )


@pytest.mark.parametrize(
    ("max_distance", "blocks", "crowded"),
    [
        (0, 2, 1024),
        (1, 2, 0),
        (2, 1, 1024),
        (2, 2, 3),
        (2, 3, 1024),
        (3, 2, 1024),
        (3, 1, 8),
    ],
)
def test_finds_all_pairs_within_max_hamming_distance(
    spark, max_distance, blocks, crowded
):
    rng, fingerprints = random.Random(2), {0, 1 << 63, (1 << 64) - 1, (1 << 63) - 1}
    for _ in range(12):
        base_fingerprint, variable_bits = rng.getrandbits(64), rng.sample(range(64), 9)
        for _ in range(40):
            fingerprints.add(
                base_fingerprint
                ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 4)))
            )
    fingerprints = sorted(map(signed, fingerprints))
    fingerprints_df = frame(
        spark,
        "fingerprint long",
        [{"fingerprint": fingerprint} for fingerprint in fingerprints],
    )
    pairs_df = find_near_duplicate_pairs(
        fingerprints_df, SimHashConfig(3, max_distance, blocks, crowded)
    )
    expected = {
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    }
    assert {(row["one"], row["other"]) for row in collect_rows(pairs_df)} == expected


def test_clusters_edge_cases_without_broadcasts_or_python_udfs(spark, monkeypatch):
    rng = random.Random(3)
    edit_chain = [generate_text(rng, 400)]
    long_text = generate_text(rng, 30_000)
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    # With two shingles, about half of the bit votes are tied, and tied bits resolve to 0.
    texts = [
        *edit_chain,
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A\tB  c\nD",
        long_text,
        *["Same old story"] * 40,
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (2, "another text"),
        (None, long_text),
        (None, "alone"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "fingerprint", "words", "anchor", "component_id"
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with executed_operators(spark) as operators:
            actual = collect_rows(cluster_by_fingerprint(docs, SimHashConfig(3, 2)))
    assert_native(operators)
    expected = [
        row | {"fingerprint": signed(row["fingerprint"])}
        for row in brute_force_simhash_components(rows)
    ]
    assert len({x["component_id"] for x in expected}) < len(
        {x["fingerprint"] for x in expected}
    )
    assert_same_rows(actual, expected)


def test_components_match_brute_force_on_documents_table(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    expected = [
        row | {"fingerprint": f"{row['fingerprint']:016x}"}
        for row in brute_force_simhash_components(rows)
    ]
    assert_same_rows(collect_rows(simhash_components(spark, small_dir)), expected)


def test_keeps_lowest_doc_id_per_component(spark):
    docs = documents(spark, [(3, "one two"), (2, "One  two"), (5, "something else")])
    assert sorted(
        row["doc_id"] for row in collect_rows(drop_near_duplicates(docs))
    ) == [2, 5]


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_fingerprint(documents(spark, [])).isEmpty()

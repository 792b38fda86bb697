"""Test word hashing, text slicing, packed shuffles, size-based broadcasts and union-find."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hemline.llm import buckets, frames
from hemline.llm.arrays import text_slices, hash_words
from hemline.llm.union_find import connected_components, find_roots
from tests.llm.support import (
    documents,
    generate_text,
    find_connected_components,
    split_words,
)
from tests.support import configured, frame, get_query_plan, shuffled_rows


@settings(deadline=None)
@given(st.lists(st.text("aAb \t\n\x00é ", max_size=40), min_size=2, max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(texts)[1:])
    words = [split_words(text) for text in texts[1:]]
    assert list(counts) == list(map(len, words))
    flat_words = [word for text in words for word in text]
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_slices_are_bounded_and_never_split_a_text():
    texts = ["x" * n for n in (3, 0, 50, 4, 4, 4, 0)]
    batch = pa.record_batch({"text": texts})
    slices = [
        batch_slice["text"].to_pylist() for batch_slice in text_slices([batch], 8)
    ]
    assert sum(slices, []) == texts
    assert all(sum(map(len, slice_texts[:-1])) < 8 for slice_texts in slices)


def test_lookup_is_broadcast_only_within_size_limit(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for row_bytes, is_broadcast in (
            (0, True),
            (frames.MAX_BROADCAST_BYTES // 5, False),
        ):
            joined = spark.range(100).join(
                frames.materialize_lookup(spark.range(10), row_bytes), "id"
            )
            assert ("BroadcastHashJoin" in get_query_plan(joined)) == is_broadcast


def test_find_roots_resolves_long_chain(spark):
    chain = spark.range(1, 200).selectExpr("id AS node", "id - 1 AS parent")
    assert sorted(map(tuple, find_roots(chain).collect())) == [
        (n, 0, n) for n in range(1, 200)
    ]


def test_connected_components_update_incrementally(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)] + [(7, 7)]

    def make_edges_df(pairs):
        return frame(spark, "a long, b long", ({"a": a, "b": b} for a, b in pairs))

    actual = connected_components(
        make_edges_df(edges[30:]), connected_components(make_edges_df(edges[:40]))
    )
    expected = find_connected_components(range(120), edges)
    assert {row.node: row.root for row in actual.collect()} == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize("n_buckets", [30, 1_000_000])
def test_slice_fan_out_is_bounded_regardless_of_bucket_count(
    spark, monkeypatch, n_buckets
):
    monkeypatch.setattr(buckets, "MAX_FAN_OUT", 16)
    texts = [generate_text(random.Random(n), 300) for n in range(6)]

    def emit_word_counts(batch):
        keys = hash_words(batch)[0]
        return keys, np.ones(len(keys), np.int64)

    def to_columns(bucket, keys, counts):
        return [[bucket] * len(keys), keys.view(np.int64), counts]

    docs = documents(spark, enumerate(texts))
    packed = buckets.scatter_texts(docs, n_buckets, emit_word_counts, np.add.reduceat)
    schema = pa.schema(dict.fromkeys(("bucket", "key", "n"), pa.int64()))
    with shuffled_rows(spark) as stages:
        actual = buckets.gather(packed, np.add.reduceat, to_columns, schema).collect()
    keys, counts = np.unique(hash_words(pa.array(texts))[0], return_counts=True)
    assert set(actual) == {
        *zip(buckets.assign_buckets(keys, n_buckets), keys.view(np.int64), counts)
    }
    _, rows_from_three_slices, *_ = filter(None, map(sum, stages.values()))
    assert rows_from_three_slices <= 3 * 16

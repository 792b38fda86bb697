"""Test Bloom filter language model scores against a dictionary-based reference model."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from hemline.llm import language_model
from hemline.llm.arrays import mix64
from hemline.llm.bloom import build_filter, read_levels
from hemline.llm.language_model import SmoothingConfig, train_language_model
from hemline.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, configured, collect_rows

# Use enough probes that the Bloom filter has no false positives on this small n-gram set.
TRIGRAM_SMOOTHING = SmoothingConfig(order=3, n_probes=30)
END = " "

RNG = random.Random(1)
PHRASES = [generate_text(RNG, 8) for _ in range(30)]
TRAINING_TEXTS = [
    " ".join(RNG.choices(PHRASES, k=6)) for _ in range(60)
] + EDGE_CASE_TEXTS
TRAINING_TEXTS.append(" ".join(RNG.choices(PHRASES, k=25_000)))
FLUENT_TEXT = " ".join(PHRASES[:5])
SHUFFLED_TEXT = " ".join(RNG.sample(FLUENT_TEXT.split(), 40))
DOCS_TO_SCORE = [
    *enumerate([FLUENT_TEXT, SHUFFLED_TEXT, generate_text(RNG, 30), *TRAINING_TEXTS]),
    (None, "one"),
    (0, FLUENT_TEXT),
]


def count_ngrams(texts):
    counts = Counter()
    for text in texts:
        tokens = [END, *split_words(text), END]
        counts.update((token,) for token in tokens[1:])
        counts.update(zip(tokens, tokens[1:]))
        counts.update(zip(tokens, tokens[1:], tokens[2:]))
    return counts


def compute_expected_scores(doc_id, text, counts):
    def get_quantised_count(ngram):
        return 0.75 * 2 ** counts[ngram].bit_length() - 0.5 if counts[ngram] else 0.0

    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    tokens = (END, *split_words(text), END)
    score = 0.0
    for end in range(2, len(tokens) + 1):
        prob = (get_quantised_count(tokens[end - 1 : end]) + 1) / total
        for start in range(end - 2, max(end - 4, -1), -1):
            context_count = get_quantised_count(tokens[start : end - 1])
            weight = (
                TRIGRAM_SMOOTHING.max_weight
                * context_count
                / (context_count + TRIGRAM_SMOOTHING.half_weight_count)
            )
            prob = (
                weight * get_quantised_count(tokens[start:end]) / (context_count or 1)
                + (1 - weight) * prob
            )
        score += math.log10(prob)
    return {
        "doc_id": doc_id,
        "n_tokens": len(tokens) - 1,
        "n_known": sum(counts[token,] > 0 for token in tokens[1:]),
        "base_score": sum(
            math.log10((counts[token,] + 1) / total) for token in tokens[1:]
        ),
        "score": score,
        "perplexity": 10 ** (-score / (len(tokens) - 1)),
    }


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "BUCKET_ENTRIES", 400)
        docs = add_conflicting_columns(
            documents(spark, enumerate(TRAINING_TEXTS)), "bucket", "keys"
        )
        return train_language_model(docs, TRIGRAM_SMOOTHING)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 30, 0], ids=["broadcast", "routed"]
)
def test_scores_match_exact_count_reference(spark, model, max_broadcast_bytes):
    assert model.summary.n_shards > model.shards.count() > 100
    docs = add_conflicting_columns(
        documents(spark, DOCS_TO_SCORE), "score", "block", "count"
    )
    scores = collect_rows(model.score(docs, max_broadcast_bytes))
    counts = count_ngrams(TRAINING_TEXTS)
    assert_same_rows(
        scores,
        [compute_expected_scores(*row, counts) for row in DOCS_TO_SCORE],
        tolerance=1e-9,
    )

    fluent, shuffled = (
        next(row for row in scores if row["doc_id"] == n) for n in (0, 1)
    )
    assert fluent["base_score"] == pytest.approx(shuffled["base_score"])
    assert fluent["score"] > fluent["base_score"] > shuffled["score"]


def test_routed_scores_match_broadcast_with_replicated_shard_groups(
    spark, model, monkeypatch
):
    monkeypatch.setattr(language_model, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 200)
    docs = documents(spark, DOCS_TO_SCORE)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            collect_rows(model.score(docs, 0)),
            collect_rows(model.score(docs)),
            tolerance=1e-9,
        )


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    numbers = np.arange(1, 40_001)
    keys = mix64(numbers.view(np.uint64))
    counts = numbers % 2 * numbers
    bits = np.frombuffer(
        build_filter(keys[counts > 0], counts[counts > 0], 7), np.uint8
    )
    span = np.zeros(len(keys), int), np.full(len(keys), len(bits))
    level_errors = read_levels(bits, *span, keys, 7) - np.frexp(counts)[1]
    assert level_errors.min() == 0
    assert np.mean(level_errors > 0) == pytest.approx(2**-7, rel=0.3)


def test_training_and_scoring_handle_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert model.score(empty_df).isEmpty()
    (row,) = collect_rows(
        train_language_model(empty_df).score(documents(spark, [(1, "a b")]))
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )


def test_held_out_documents_are_scored_but_excluded_from_training(spark, small_dir):
    rows = collect_rows(language_model_scores(spark, small_dir))
    train_rows, held_out_rows = (
        [row for row in rows if row["held_out"] == x] for x in (False, True)
    )
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in train_rows)
    }
    assert all(row["n_known"] == row["n_tokens"] for row in train_rows)
    assert any(row["n_known"] < row["n_tokens"] for row in held_out_rows)

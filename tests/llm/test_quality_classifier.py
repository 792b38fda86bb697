"""Tests for positive-unlabelled (PU) quality classification and class prior estimation."""

import random
import tracemalloc

import numpy as np
import pytest

from hemline.llm.pu_learning import (
    estimate_prior,
    fit_nnpu,
    make_local_aggregator,
    sigmoid,
)
from hemline.llm.quality_classifier import (
    extract_features,
    fit_quality_model,
    train_quality_model,
    unpack_features,
)
from hemline.llm.queries import quality_scores
from hemline.llm.text_features import N_FEATURES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_rows, read_table_rows


def generate_labeled_points(rng, n_positive, n_negative, n_features):
    points = rng.normal(size=(n_positive + n_negative, n_features)).astype(np.float32)
    points[n_positive:, 1] -= 4
    points[:, 0] = 1
    return points


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_recovers_class_prior_and_labels(prior):
    rng = np.random.default_rng(12)
    n_positive = int(4000 * prior)
    positives = generate_labeled_points(rng, 2000, 0, 4)
    unlabelled = generate_labeled_points(rng, n_positive, 4000 - n_positive, 4)
    estimated_prior = estimate_prior(positives, make_local_aggregator(unlabelled), 1e-3)
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    margins = unlabelled @ fit_nnpu(
        positives, make_local_aggregator(unlabelled), estimated_prior, 1e-3
    )
    assert np.mean((margins > 0) == (np.arange(4000) < n_positive)) > 0.95


def test_nnpu_risk_stays_non_negative_when_model_can_overfit():
    rng = np.random.default_rng(13)
    positives = generate_labeled_points(rng, 40, 0, 300)
    unlabelled = generate_labeled_points(rng, 50, 50, 300)
    weights = fit_nnpu(positives, make_local_aggregator(unlabelled), 0.5, 0.0)
    assert (
        sigmoid(unlabelled @ weights).mean() - 0.5 * sigmoid(positives @ weights).mean()
        > -0.05
    )


def test_predicts_held_out_labels_without_leakage(spark, typical_dir, tmp_path):
    scores = collect_rows(quality_scores(spark, typical_dir))
    held_out = {row["doc_id"]: row["predicted"] for row in scores if row["held_out"]}
    labels = read_table_rows(typical_dir, "labels")
    for quality in (0, 1):
        eval_ids = held_out.keys() & {
            row["doc_id"] for row in labels if row["quality"] == quality
        }
        assert np.mean([held_out[doc_id] == quality for doc_id in eval_ids]) >= 0.9

    flipped_labels = [
        x | {"quality": x["quality"] ^ (x["doc_id"] in held_out)} for x in labels
    ]
    frame(spark, "doc_id long, quality int", flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = spark.read.parquet(f"{typical_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        collect_rows(quality_scores(spark, str(tmp_path))), scores, tolerance=1e-9
    )


def test_trusted_set_defines_positive_class_and_edge_cases_are_scored(spark):
    rng = random.Random(14)
    # Uppercase texts are the positive class in this test.
    texts = [
        generate_text(rng, 80).upper() if n % 3 else generate_text(rng, 80)
        for n in range(600)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(rng, 200_000)]),
        (1, texts[1]),
        (None, texts[2]),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "features", "is_trusted", "score"
    )
    trusted_df = documents(
        spark, [(n, None) for n in [*range(1, 600, 3), 1, None, 9999]]
    )
    model = train_quality_model(docs, trusted_df, max_examples=400)
    assert model.prior == pytest.approx(2 / 3, abs=0.1)

    scores = collect_rows(docs.select("text", model.score().alias("value")))
    assert len(scores) == len(rows)
    assert all(0 <= row["value"] <= 1 for row in scores)
    filtered_df = model.keep_good(docs)
    assert filtered_df.columns == docs.columns
    rejected_ids = {*range(600)} - {row["doc_id"] for row in collect_rows(filtered_df)}
    assert rejected_ids == {*range(0, 600, 3)}


def test_prior_and_risk_use_all_documents_with_small_trusted_set(spark):
    rng = random.Random(24)
    texts = [
        generate_text(rng, 40) if n % 5 else generate_text(rng, 40).upper()
        for n in range(3000)
    ]
    docs = documents(spark, enumerate(texts))
    trusted_ids = range(1, 3000, 5)
    model = train_quality_model(
        docs, documents(spark, zip(trusted_ids, texts)), len(trusted_ids)
    )

    features = unpack_features(
        extract_features(docs).toArrow().sort_by("doc_id")["features"]
    )
    expected = fit_quality_model(
        features[trusted_ids], make_local_aggregator(features), penalty=0.5
    )
    assert pytest.approx(expected.prior) == model.prior == pytest.approx(0.8, abs=0.03)
    assert model.weights == pytest.approx(expected.weights, abs=1e-8)
    leave_one_out_model = fit_quality_model(
        features[trusted_ids], make_local_aggregator(features[1:]), penalty=0.5
    )
    assert model.prior != pytest.approx(leave_one_out_model.prior)


def test_training_peak_memory_is_bounded_by_trusted_set_size(spark):
    rng, n_docs = random.Random(25), 10_000
    docs = documents(spark, [(n, generate_text(rng, 8)) for n in range(n_docs)])
    tracemalloc.start()
    try:
        model = train_quality_model(docs, docs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.prior == pytest.approx(1)
    assert peak_bytes < 1.5 * n_docs * N_FEATURES * np.dtype(float).itemsize


def test_empty_trusted_set_keeps_all_documents(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(empty_df, empty_df)
    assert model.keep_good(documents(spark, enumerate(EDGE_CASE_TEXTS))).count() == len(
        EDGE_CASE_TEXTS
    )
    assert model.keep_good(empty_df).isEmpty()

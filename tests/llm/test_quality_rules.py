"""Tests that text metrics match the reference query and outliers are detected per group."""

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest

from hemline.llm.mcd import (
    PRIOR_PSEUDO_COUNT,
    chi_square_quantile,
    with_robust_distances,
    fit_mcd,
)
from hemline.llm.quality_rules import evaluate_quality_rules
from hemline.llm.queries import quality_outliers
from hemline.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_native,
    assert_same_rows,
    executed_operators,
    frame,
    collect_rows,
    run_statement,
    read_table_rows,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def drop_verdict_columns(rows):
    return [
        {name: row[name] for name in row if name not in ("kept", "distance")}
        for row in rows
    ]


def compute_expected_metrics(doc_id, text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_separates_low_and_high_quality_documents_without_python_udfs(
    spark, typical_dir
):
    with executed_operators(spark) as operators:
        actual = collect_rows(quality_outliers(spark, typical_dir))
    assert_native(operators)
    assert_same_rows(
        drop_verdict_columns(actual), run_statement(typical_dir, "text_statistics")
    )

    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(typical_dir, "labels")
    }
    outcomes = [
        (labels.get(row["doc_id"]), row["kept"])
        for row in actual
        if not row["base_failed"]
    ]
    assert np.mean([is_kept for label, is_kept in outcomes if label == 1]) >= 0.99
    assert np.mean([is_kept for label, is_kept in outcomes if label == 0]) <= 0.15


def test_detects_outliers_per_group_and_handles_edge_cases(spark, tmp_path):
    rng = random.Random(6)

    def generate_table_text():
        return generate_text(rng, 200).replace(" ", " | ")

    rows = [(generate_text(rng, 200), None, None, True) for _ in range(20)]
    rows.append((generate_table_text(), None, None, False))
    rows += [(generate_table_text(), "en", None, True) for _ in range(20)]
    rows.append((generate_text(rng, 200), "en", None, False))
    rows += [
        (generate_table_text(), "de", "alone", True),
        (generate_text(rng, 40_000), "en", "long", True),
    ]
    # 10 repeated words out of 50 is exactly at the limit and passes; 10 out of 49 fails.
    for n_filler_words, is_kept in ((40, True), (39, False)):
        text = " ".join(["a b c d e", *map(str, range(n_filler_words)), "a b c d e"])
        rows.append((text, "en", "tie", is_kept))
    rows += [
        (text, "en", "odd", False)
        for text in [*EDGE_CASE_TEXTS, "x " * 30, "l\n \nl\n \nl\r\nl"]
    ]
    records = [
        dict(zip(("doc_id", "text", "lang", "source"), (n, *x)))
        for n, x in enumerate(rows)
    ]
    docs = frame(spark, SCHEMA, [*records, records[0], records[1] | {"doc_id": None}])
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    actual = collect_rows(
        evaluate_quality_rules(
            add_conflicting_columns(docs, "group", "words", "kept", "n")
        )
    )
    assert_same_rows(
        drop_verdict_columns(actual), run_statement(str(tmp_path), "text_statistics")
    )
    expected_metrics = [
        compute_expected_metrics(row["doc_id"], row["text"])
        for row in collect_rows(docs)
    ]
    assert_same_rows(drop_verdict_columns(actual), expected_metrics)
    expected_verdicts = {n: row[-1] for n, row in enumerate(rows)} | {None: True}
    assert {row["doc_id"]: row["kept"] for row in actual} == expected_verdicts


def test_robust_distances_resist_masking_at_one_third_contamination(spark):
    rng = np.random.default_rng(7)
    covariance = np.array([[400, 380], [380, 400]])
    inliers = rng.multivariate_normal([50, -20], covariance, 2000)
    # The outliers are in range on each axis and are extreme only given the correlation.
    points = np.concatenate(
        [inliers, rng.multivariate_normal([85, -55], covariance, 1000)]
    )
    records = ({"n": n, "group": 1, "x": x, "y": y} for n, (x, y) in enumerate(points))
    points_df = frame(
        spark, "n int, group int, x double, y double", records
    ).withColumnRenamed("n", "id")
    actual = collect_rows(
        with_robust_distances(materialize(points_df), {"x": 1.0, "y": 1.0}).orderBy(
            "id"
        )
    )

    def compute_squared_mahalanobis(mean, cov):
        return ((points - mean) @ np.linalg.inv(cov) * (points - mean)).sum(axis=1)

    robust_distances = np.array([row["distance"] for row in actual])
    assert robust_distances == pytest.approx(
        compute_squared_mahalanobis([50, -20], covariance + np.eye(2)), rel=0.2, abs=0.3
    )
    classical_distances = compute_squared_mahalanobis(
        points.mean(axis=0), np.cov(points.T)
    )
    assert (
        classical_distances[2000:].max()
        < chi_square_quantile(0.999, 2)
        < robust_distances[2000:].min()
    )


def test_only_low_variance_group_rejects_long_words_when_medians_match(spark):
    rng = random.Random(26)

    def make_text(word_length):
        lengths = (int(word_length + rng.random()) for _ in range(300))
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=length)) for length in lengths
        )

    records, long_word_text = [], make_text(8)
    for source, sigma in (("tight", 0.02), ("loose", 0.15)):
        texts = (make_text(6 * rng.lognormvariate(0, sigma)) for _ in range(200))
        records += [{"text": x, "source": source} for x in texts]
        records.append(
            {"doc_id": len(records), "text": long_word_text, "source": source}
        )
    verdicts_df = evaluate_quality_rules(frame(spark, SCHEMA, records)).dropna(
        subset="doc_id"
    )
    assert [row["kept"] for row in collect_rows(verdicts_df.orderBy("doc_id"))] == [
        False,
        True,
    ]


def test_mcd_determinant_matches_brute_force_for_small_groups(spark):
    rng = np.random.default_rng(27)
    records = []
    min_log_dets = []
    for group in range(30):
        inliers = rng.multivariate_normal([0, 0], [[100, 90], [90, 100]], 7)
        points = np.concatenate([inliers, rng.uniform(-200, 200, (5, 2))])
        records += [{"group": group, "x": x, "y": y} for x, y in points]
        covariances = np.array(
            [np.cov(np.array(x).T, bias=True) for x in combinations(points, 7)]
        )
        min_log_dets.append(
            np.log(
                np.linalg.det(covariances + np.eye(2) * PRIOR_PSEUDO_COUNT / 7)
            ).min()
        )
    points_df = materialize(frame(spark, "group int, x double, y double", records))
    fits = collect_rows(fit_mcd(points_df, {"x": 0.0, "y": 0.0}).orderBy("group"))
    optimality_gaps = np.array([fit["log_det"] for fit in fits]) - min_log_dets
    # Concentration steps (C-steps) can converge to a local minimum.
    assert optimality_gaps.min() > -1e-9 and np.mean(optimality_gaps < 1e-9) >= 0.9


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_rules(frame(spark, SCHEMA, [])).isEmpty()

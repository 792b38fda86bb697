"""A quality classifier trained on trusted documents and unlabelled text, with no negative labels."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from hemline.llm.arrays import text_slices
from hemline.llm.frames import select_id_and_text, text_or_empty
from hemline.llm.pu_learning import SumOver, estimate_prior, fit_nnpu, sigmoid
from hemline.llm.text_features import N_FEATURES, N_STYLE, text_features
from hemline.sources.workspace import materialize, release

MIN_SCORE = 0.3
_MIN_STYLE_VARIANCE = 0.02**2
_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 2000
_SUM_CHUNKS = 64
_SUMS_SCHEMA = pa.schema([("piece", pa.int32()), ("sums", pa.list_(pa.float64()))])


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``text_features``, with the estimated fraction of high-quality documents."""

    weights: np.ndarray
    intercept: float
    prior: float

    def score(self, text_col: str = "text") -> Column:
        """Return a quality score from 0 to 1 for the full text. Null text is treated as empty."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            margins = [
                features @ self.weights for features in _iter_feature_batches(texts)
            ]
            return pa.array(sigmoid(np.concatenate([[], *margins]) + self.intercept))

        return quality(text_or_empty(text_col))

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``min_score``, preserving all columns."""
        return docs.where(self.score() >= min_score)


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    max_examples: int = 10_000,
    penalty: float = 0.5,
) -> QualityModel:
    """Train a model using the ``docs`` whose ``doc_id`` is in ``trusted`` as positive examples.

    At most ``max_examples`` trusted documents are sampled, by a hash of their id. Every row of
    ``docs`` is an unlabelled example: the class prior and each training step are aggregations over
    a materialized feature table. Features are derived from the text only. ``penalty`` is the L2
    regularisation strength, in units of trusted examples.

    Null texts are treated as empty, and long texts are not truncated. Unlabelled rows are not
    deduplicated. Positives are deduplicated by id, taking the minimum packed features if the texts
    differ, and a null id is never trusted. With no trusted documents, every text scores 0.5. Other
    columns are ignored.
    """
    trusted_ids = docs.select("doc_id").distinct().join(trusted, "doc_id", "left_semi")
    sampled_ids = materialize(
        trusted_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    if sampled_ids.isEmpty():
        return QualityModel(np.zeros(N_FEATURES), 0.0, 0.0)
    examples = materialize(extract_features(docs))
    trusted_features = (
        examples.join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    positives = unpack_features(trusted_features.toArrow().column(1), np.float16)
    model = fit_quality_model(
        positives, partial(_aggregate_statistic, examples), penalty
    )
    release(sampled_ids, examples)
    return model


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``features``, a float16 vector packed as binary."""

    @arrow_udf("binary")
    def pack_features(texts: pa.Array) -> pa.Array:
        blocks = (
            features.astype(np.float16) for features in _iter_feature_batches(texts)
        )
        return pa.array(
            [row.tobytes() for block in blocks for row in block], pa.binary()
        )

    return select_id_and_text(docs).select(
        "doc_id", pack_features("text").alias("features")
    )


def unpack_features(
    features: pa.Array | pa.ChunkedArray, dtype: type = float
) -> np.ndarray:
    """Unpack features into a design matrix with a leading column of ones for the intercept."""
    design_matrix = np.ones((len(features), 1 + N_FEATURES), dtype)
    for start in range(0, len(features), _SLICE_ROWS):
        rows = slice(start, start + _SLICE_ROWS)
        values = np.frombuffer(b"".join(features[rows].to_pylist()), np.float16)
        design_matrix[rows, 1:] = values.reshape(-1, N_FEATURES)
    return design_matrix


def fit_quality_model(
    positives: np.ndarray, unlabelled: SumOver, penalty: float
) -> QualityModel:
    """Estimate the class prior and minimise the nnPU risk.

    The L2 penalty on each style feature is scaled by that feature's variance.
    """
    moment_sums = unlabelled(
        lambda block: np.concatenate([block.sum(0), (block * block).sum(0)])
    )
    means, mean_squares = np.split(moment_sums / moment_sums[0], 2)
    is_style = np.arange(len(means)) <= N_STYLE
    variances = np.where(
        is_style, np.maximum(mean_squares - means**2, _MIN_STYLE_VARIANCE), 1
    )
    l2_penalties = penalty / len(positives) * variances
    prior = estimate_prior(positives, unlabelled, l2_penalties)
    intercept, *weights = fit_nnpu(positives, unlabelled, prior, l2_penalties)
    return QualityModel(np.array(weights), float(intercept), prior)


def _aggregate_statistic(
    examples: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``statistic`` within each partition, then merge the partial sum vectors chunk by chunk."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                partial_sum = statistic(
                    unpack_features(batch["features"].slice(start, _SLICE_ROWS))
                )
                total = partial_sum if total is None else total + partial_sum
        if total is not None:
            chunks = np.array_split(total.astype(float), _SUM_CHUNKS)
            yield pa.record_batch([range(_SUM_CHUNKS), chunks], schema=_SUMS_SCHEMA)

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            partial_sum.values.to_numpy()
            for batch in batches
            for partial_sum in batch["sums"]
        )
        yield pa.record_batch([[key[0].as_py()], [total]], schema=_SUMS_SCHEMA)

    schema = from_arrow_schema(_SUMS_SCHEMA)
    grouped_sums = (
        examples.select("features").mapInArrow(sum_partition, schema).groupBy("piece")
    )
    totals = (
        grouped_sums.applyInArrow(merge_partial_sums, schema).toArrow().sort_by("piece")
    )
    return np.concatenate(totals["sums"].to_numpy())


def _iter_feature_batches(texts: pa.Array) -> map:
    batches = pa.table({"text": texts}).to_batches(_SLICE_ROWS)
    return map(
        text_features, (batch["text"] for batch in text_slices(batches, _SLICE_BYTES))
    )

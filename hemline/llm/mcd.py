"""Per-group minimum covariance determinant (MCD) estimation using only native Spark expressions.

Starting from the coordinate-wise median, each concentration step (C-step; Rousseeuw and Van
Driessen, 1999) computes the mean and covariance of the half of a group closest to the previous
estimate. This lowers the determinant until convergence. As with any MCD estimate, a very tight
cluster containing a third of a group may be mistaken for inliers.

Covariances are regularised (Boudt et al., 2020) only where they would be singular or unreliable.
Each column has a minimum standard deviation to handle groups in which it is constant. A prior of a
few unit-variance pseudo-observations stabilises small groups, so columns should be scaled such that
a difference of 1 is within normal variation. The prior's weight decreases as the group grows.

Each C-step is one aggregation by group and narrow distance bin, so no task processes a whole group.
The estimates are stored in a DataFrame, so there can be as many groups as rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, length, lit, log

from hemline.llm.frames import materialize_lookup
from hemline.operators.relational import lookup_join

_BANDS_PER_LOG_UNIT = 64
_REWEIGHTING_SHARE = 0.975
PRIOR_PSEUDO_COUNT = 4


def with_robust_distances(df: DataFrame, min_stddevs: Mapping[str, float]) -> DataFrame:
    """Add ``distance``, each row's squared robust Mahalanobis distance within its ``group``.

    ``df`` should be materialized and have no nulls in the columns named in ``min_stddevs``.
    A reweighting step refits the raw MCD estimate on all inliers to improve its precision.
    """
    columns = list(min_stddevs)
    n_features = len(min_stddevs)
    # The closest half of a normal sample underestimates the covariance by a known consistency factor.
    raw_fit = fit_mcd(df, min_stddevs)
    fit = _materialize_fit(
        _estimate_mean_and_covariance(
            raw_fit, min_stddevs, _consistency_factor(0.5, n_features)
        )
    )
    cutoff = chi_square_quantile(_REWEIGHTING_SHARE, n_features)
    inliers = _with_distance(df, fit, columns).filter(col("distance") <= cutoff)
    sums = _aggregate_sums(inliers, columns, "group")
    fit = _materialize_fit(
        _estimate_mean_and_covariance(
            sums, min_stddevs, _consistency_factor(_REWEIGHTING_SHARE, n_features)
        )
    )
    return _with_distance(df, fit, columns).select(*df.columns, "distance")


def fit_mcd(
    df: DataFrame, min_stddevs: Mapping[str, float], tolerance: float = 0.02
) -> DataFrame:
    """Return the sums, means and ``log_det`` of the lowest-determinant half found per ``group``.

    Runs C-steps until no group improves on its lowest log determinant by more than ``tolerance``.
    """
    columns = list(min_stddevs)
    # Rounding reduces cardinality, so exact medians need little memory.
    medians = (
        f"median(round({name}, 1)) AS mean_{i}" for i, name in enumerate(columns)
    )
    identity = (
        f"{float(i == j)}D AS factor_{i}_{j}"
        for j, i in _upper_triangle_indices(len(columns))
    )
    initial_log_dets = (
        f"double('inf') AS {name}" for name in ("log_det", "least_log_det")
    )
    group_medians = df.groupBy("group").agg(*map(expr, medians))
    fit = _materialize_fit(group_medians.selectExpr("*", *identity, *initial_log_dets))
    while True:
        support_sums = _aggregate_closest_half(
            _with_distance(df, fit, columns), columns
        )
        fit = _materialize_fit(_estimate_mean_and_covariance(support_sums, min_stddevs))
        if fit.filter(col("least_log_det") - col("log_det") > tolerance).isEmpty():
            return fit


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series for the lower incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in range(1000)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _consistency_factor(support_fraction: float, n_features: int) -> float:
    return support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_features), n_features + 2
    )


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _sum_column_names(n_features: int) -> list[str]:
    return [
        "n",
        *(f"sum_{i}" for i in range(n_features)),
        *(f"sum_{i}_{j}" for j, i in _upper_triangle_indices(n_features)),
    ]


def _materialize_fit(fit: DataFrame) -> DataFrame:
    return materialize_lookup(
        fit, 8 * len(fit.columns) + length(col("group").cast("string"))
    )


def _aggregate_sums(df: DataFrame, columns: Sequence[str], *keys: str) -> DataFrame:
    terms = [
        "1D",
        *columns,
        *(
            f"{columns[i]} * {columns[j]}"
            for j, i in _upper_triangle_indices(len(columns))
        ),
    ]
    sums = (
        f"sum({term}) AS {name}"
        for term, name in zip(terms, _sum_column_names(len(columns)))
    )
    min_log_det = F.min(least("log_det", "least_log_det")).alias("least_log_det")
    return df.groupBy(*keys).agg(*map(expr, sums), min_log_det)


def _aggregate_closest_half(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum over each group's closest ``n div 2 + 1`` rows, weighting the boundary bin fractionally."""
    distance_bin = floor(_BANDS_PER_LOG_UNIT * log(col("distance") + 1e-3))
    bin_sums = _aggregate_sums(
        df.withColumn("band", distance_bin), columns, "group", "band"
    )
    group_window = Window.partitionBy("group")
    support_size = floor(F.sum("n").over(group_window) / 2) + 1
    n_preceding = F.sum("n").over(group_window.orderBy("band")) - col("n")
    weighted_bins = bin_sums.withColumn(
        "share", least((support_size - n_preceding) / col("n"), lit(1.0))
    )
    sums = (
        expr(f"sum(share * {name}) AS {name}")
        for name in _sum_column_names(len(columns))
    )
    return (
        weighted_bins.filter("share > 0").groupBy("group", "least_log_det").agg(*sums)
    )


def _estimate_mean_and_covariance(
    sums: DataFrame, min_stddevs: Mapping[str, float], correction: float = 1.0
) -> DataFrame:
    """Compute each group's mean and the Cholesky factor of its regularised covariance from sums."""
    ridges = [
        f"{stddev**2}D + {PRIOR_PSEUDO_COUNT} / n" for stddev in min_stddevs.values()
    ]
    n_features = len(ridges)
    means = [f"sum_{i} / n AS mean_{i}" for i in range(n_features)]
    cholesky_exprs = []
    for j, i in _upper_triangle_indices(n_features):
        ridge = ridges[i] if i == j else 0
        covariance = (
            f"{correction}D * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n + {ridge}"
        )
        residual = " - ".join(
            [covariance, *(f"factor_{i}_{k} * factor_{j}_{k}" for k in range(j))]
        )
        entry = f"sqrt({residual})" if i == j else f"({residual}) / factor_{j}_{j}"
        cholesky_exprs.append(f"{entry} AS factor_{i}_{j}")
    log_det = " + ".join(f"2 * ln(factor_{i}_{i})" for i in range(n_features))
    sums = sums.select("group", "least_log_det", *_sum_column_names(n_features))
    return sums.selectExpr("*", *means, *cholesky_exprs, f"{log_det} AS log_det")


def _with_distance(df: DataFrame, fit: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Whiten each row by forward substitution and add its squared norm as ``distance``."""
    whitened = []
    for i, name in enumerate(columns):
        solved_terms = (f"factor_{i}_{k} * white_{k}" for k in range(i))
        residual = " - ".join([name, f"mean_{i}", *solved_terms])
        whitened.append(f"({residual}) / factor_{i}_{i} AS white_{i}")
    distance = " + ".join(f"white_{i} * white_{i}" for i in range(len(columns)))
    joined = lookup_join(df, fit, "group", how="inner")
    return joined.selectExpr("*", *whitened, f"{distance} AS distance")

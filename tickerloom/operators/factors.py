"""Principal component factors of asset returns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.kernels.moments import align_series
from tickerloom.operators.arrow import Columns, map_slices
from tickerloom.operators.correlation import MIN_SHARED_DAYS
from tickerloom.operators.series import pack_series
from tickerloom.operators.spectrum import distributed_matmul, compute_eigenpairs
from tickerloom.runtime import materialize

_LOADINGS_SCHEMA = "symbol string, factor int, loading double, variance_share double"
_MIN_VARIANCE_SHARE = 1e-12


def factor_loadings(
    returns: DataFrame, n_factors: int = 3, min_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Compute PCA loadings per symbol: the leading eigenvectors of Z'Z, for standardized returns Z (days x symbols).

    Z'Z grows quadratically with the number of symbols. ZZ' has the same nonzero eigenvalues and one row per day,
    so the collected and broadcast vectors are bounded by the number of trading days. Each symbol's loadings
    are then computed from its own return series.
    """
    values = F.col("series.values")
    is_valid = (F.size(values) >= min_days) & (
        F.array_min(values) < F.array_max(values)
    )
    packed = materialize(pack_series(returns).filter(is_valid))
    dates = packed.select(F.explode("series.dates").alias("date")).distinct().toArrow()
    calendar = np.sort(dates["date"].to_numpy())
    if not len(calendar):
        return returns.sparkSession.createDataFrame([], _LOADINGS_SCHEMA)
    # The sum of squares of a standardized series of length n is n - 1.
    total_variance = packed.agg(F.sum(F.size(values) - 1)).first()[0]

    def standardize(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        days, series = align_series(batch["series"])
        deviations = series - np.nanmean(series, axis=1, keepdims=True)
        z_scores = deviations / np.nanstd(deviations, axis=1, ddof=1, keepdims=True)
        return np.searchsorted(calendar, days), np.nan_to_num(z_scores)

    def accumulate_product(
        batch: pa.Table, vectors: np.ndarray, acc: np.ndarray
    ) -> None:
        day_idx, z_scores = standardize(batch)
        acc[day_idx] += z_scores.T @ (z_scores @ vectors[day_idx])

    top_idx = range(-1, -1 - min(n_factors, len(calendar)), -1)
    variances, eigenvectors = compute_eigenpairs(
        lambda block: distributed_matmul(packed, accumulate_product, block),
        len(calendar),
        top_idx,
    )
    rank = np.count_nonzero(variances > _MIN_VARIANCE_SHARE * total_variance)
    projection = eigenvectors[:, :rank] / np.sqrt(variances[:rank])

    def compute_loadings(batch: pa.Table) -> Columns:
        day_idx, z_scores = standardize(batch)
        symbol_idx, factor_idx = np.indices((len(batch), rank)).reshape(2, -1)
        return {
            "symbol": batch["symbol"].take(symbol_idx),
            "factor": factor_idx + 1,
            "loading": (z_scores @ projection[day_idx]).ravel(),
            "variance_share": variances[factor_idx] / total_variance,
        }

    loadings = materialize(map_slices(packed, compute_loadings, _LOADINGS_SCHEMA))
    signs = loadings.groupBy("factor").agg(
        F.when(F.sum("loading") < 0, -1).otherwise(1).alias("sign")
    )
    sign_adjusted = loadings.join(F.broadcast(signs), "factor").withColumn(
        "loading", F.col("sign") * F.col("loading")
    )
    return sign_adjusted.select(loadings.columns)

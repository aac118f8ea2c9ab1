"""Cluster return series around centroids and bound the correlation of other series with cluster members.

Correlation is the cosine of an angle, and angles obey the triangle inequality, so a series that is far enough from
a centroid can be pruned for the whole cluster. The bound accounts for any days a member may be missing, so it holds
for the correlation computed over each pair's overlapping days.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tickerloom.kernels.moments import cross_correlations, row_moments

# Maximum fraction of a cluster's days that a member may be missing.
_SLACK_FRACTION = 0.01
# Minimum correlation and overlap (as a fraction of each series' days) for sampled series to seed a cluster.
_KINSHIP, _LIKE_DAYS = 0.6, 0.9
_MIN_SEED_MEMBERS = 4
# The centroid is fitted to the seed members, so other members lie somewhat further from it than a typical seed.
_RADIUS_MARGIN = 1.5
_ROUNDING_TOLERANCE = 1e-6


class Cluster(NamedTuple):
    """A zero-mean, unit-norm centroid (``centre``) over ``days``. Members satisfy ``1 - corr**2 <= radius``."""

    days: np.ndarray
    centre: np.ndarray
    radius: float

    @property
    def spare_days(self) -> int:
        """Maximum number of days a member may be missing."""
        return math.ceil(_SLACK_FRACTION * len(self.days))

    def holds(self, calendar: np.ndarray, returns: np.ndarray) -> np.ndarray:
        """Flag members: series near the centroid or its negation that cover almost all its days and no others."""
        n_days, _, corr = row_moments(*self._beside_centre(calendar, returns))
        days_match = (n_days == (~np.isnan(returns)).sum(axis=1)) & (
            n_days >= len(self.days) - self.spare_days
        )
        return days_match & (1 - corr**2 <= self.radius)

    def highest_correlation(
        self, calendar: np.ndarray, returns: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each series' absolute correlation with any possible member."""
        aligned, centroid = self._beside_centre(calendar, returns)
        n_days, _, corr = row_moments(aligned, centroid)
        is_missing = np.isnan(aligned)
        min_overlap = np.maximum(n_days - self.spare_days, 0)

        def compute_sum_sq_and_loss(
            values: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return the centered sum of squares and the largest fraction lost by dropping ``spare_days`` days."""
            means = np.where(is_missing, 0, values).sum(axis=1) / n_days
            squares = np.where(is_missing, 0, values - means[:, None]) ** 2
            largest = np.sort(squares, axis=1)[:, -self.spare_days :].sum(axis=1)
            total = squares.sum(axis=1)
            return total, np.minimum(largest / total * n_days / min_overlap, 1)

        with np.errstate(divide="ignore", invalid="ignore"):
            (_, series_loss), (sum_sq, centroid_loss) = compute_sum_sq_and_loss(
                aligned
            ), compute_sum_sq_and_loss(centroid)
            cosine = (np.abs(corr) + np.sqrt(series_loss * centroid_loss)) / np.sqrt(
                (1 - series_loss) * (1 - centroid_loss)
            )
            min_angle = np.arccos(cosine) - np.arcsin(
                np.sqrt(self.radius / (sum_sq * (1 - centroid_loss)))
            )
        return np.where(min_angle > 0, np.cos(min_angle), 1) + _ROUNDING_TOLERANCE

    def _beside_centre(
        self, calendar: np.ndarray, returns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        _, calendar_idx, centroid_idx = np.intersect1d(
            calendar, self.days, return_indices=True
        )
        return np.broadcast_arrays(returns[:, calendar_idx], self.centre[centroid_idx])


def find_clusters(
    calendar: np.ndarray, sample: np.ndarray, threshold: float, max_clusters: int
) -> list[Cluster]:
    """Find the largest clusters in a sample, keeping those tight enough to rule out a correlation of ``threshold``."""
    n_days, corr = cross_correlations(sample, sample)
    lengths = np.diag(n_days)
    adjacency = (np.abs(corr) >= _KINSHIP) & (
        n_days >= _LIKE_DAYS * np.maximum.outer(lengths, lengths)
    )
    clusters = []
    for _ in range(max_clusters):
        leader = adjacency.sum(axis=1).argmax()
        seeds = np.flatnonzero(adjacency[leader])
        if len(seeds) < _MIN_SEED_MEMBERS:
            break
        adjacency[seeds] = adjacency[:, seeds] = False

        day_mask = np.isnan(sample[seeds]).mean(axis=0) < 0.5
        rows = sample[seeds][:, day_mask] * np.sign(corr[leader, seeds, None])
        centroid = np.nanmean(
            rows / np.nanstd(sample[seeds], axis=1, keepdims=True), axis=0
        )
        centroid -= centroid.mean()
        unexplained = 1 - row_moments(*np.broadcast_arrays(rows, centroid)).corr ** 2
        radius = (
            _RADIUS_MARGIN * np.median(unexplained) * (len(rows) + 1) / (len(rows) - 1)
            + _ROUNDING_TOLERANCE
        )
        if radius < threshold**2:
            clusters.append(
                Cluster(calendar[day_mask], centroid / np.linalg.norm(centroid), radius)
            )
    return clusters

"""Change point detection on the daily differences between a station and its reference stations.

Differencing cancels the shared weather signal. This leaves each reference's offset and seasonality, which are fitted
and removed, and level shifts where either station moved. The median across references isolates the target station's
shifts. Binary segmentation with a low threshold proposes candidate change points; the least supported candidate is
then removed repeatedly until a majority of references confirm each remaining one.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# With a single reference, a shift cannot be attributed to either station.
MIN_REFERENCE_STATIONS = 2
# Minimum segment length, in compared days.
MIN_LEVEL_DAYS = 30
# A shift must reach both this many degrees and this many standard errors.
MIN_SHIFT = 0.8
MIN_STANDARD_ERRORS = 8.0
# Shift size is estimated from at most this many days on either side, so a reference rarely moves within the window.
SHIFT_WINDOW_DAYS = 365
# A difference further than this from its reference's median is treated as a data entry error.
OUTLIER_THRESHOLD = 8.0

# Shrinks the seasonal terms towards zero with the weight of this many days, so short records get no seasonality.
_SEASONAL_RIDGE_PENALTY = 10.0
_NOISE_FLOOR = 0.1


class Shift(NamedTuple):
    """A level shift of ``size`` degrees starting on ``day``, estimated over ``compared_days``."""

    day: int
    size: float
    compared_days: int


def find_shifts(days: np.ndarray, differences: np.ndarray) -> list[Shift] | None:
    """Detect shifts from one row of differences per reference (NaN if missing). Return None if too few days overlap."""
    differences = differences[np.isfinite(differences).sum(axis=1) >= MIN_LEVEL_DAYS]
    if len(differences) < MIN_REFERENCE_STATIONS:
        return None
    offsets = np.nanmedian(differences, axis=1, keepdims=True)
    is_inlier = np.abs(differences - offsets) <= OUTLIER_THRESHOLD
    is_comparable = is_inlier.sum(axis=0) >= MIN_REFERENCE_STATIONS
    if is_comparable.sum() < 2 * MIN_LEVEL_DAYS:
        return None
    days, differences = (
        days[is_comparable],
        np.where(is_inlier, differences, np.nan)[:, is_comparable],
    )

    # A shift can be mistaken for seasonality, so always remove candidate shifts before fitting the seasonal terms.
    residuals = differences - offsets
    splits, sizes = _find_candidate_change_points(
        _compute_prefix_sums(_compute_medians(residuals))
    ), np.zeros(0)
    for _ in range(2):
        residuals = _remove_seasonality(
            days, differences, _levels(days, _compute_medians(residuals), splits)
        )
        splits, sizes = _confirm_change_points(residuals)
    # Skip splits that hit the minimum segment length: the limit set their position, so date and size would be wrong.
    return [
        Shift(int(days[split]), round(float(size), 1), int(end - start))
        for (start, split, end), size in zip(
            _get_window_bounds(splits, len(days)).T, sizes
        )
        if np.isfinite(size) and min(split - start, end - split) > MIN_LEVEL_DAYS
        if not _references_disagree(
            differences[:, start:split], differences[:, split:end], size
        )
    ]


def _references_disagree(before: np.ndarray, after: np.ndarray, size: float) -> bool:
    """Check whether half of the references show no shift and the rest a larger one, meaning the latter moved.

    Uses the raw differences because the seasonal fit absorbs this disagreement in short records.
    """
    has_coverage = (
        np.minimum(*(np.isfinite(side).sum(axis=1) for side in (before, after)))
        >= MIN_LEVEL_DAYS / 2
    )
    observed_shifts = np.nanmean(after[has_coverage], axis=1) - np.nanmean(
        before[has_coverage], axis=1
    )
    lower, upper = _get_middle_values(np.sign(size) * observed_shifts[:, None]).ravel()
    return lower < MIN_SHIFT / 2 and upper > abs(size)


def _season_terms(days: np.ndarray) -> np.ndarray:
    angle = 2 * np.pi * days / 365.25
    return np.stack([np.ones(len(days)), np.cos(angle), np.sin(angle)])


def _levels(days: np.ndarray, values: np.ndarray, splits: list[int]) -> np.ndarray:
    """Return a step function with steps at ``splits``, fitted jointly with the seasonal terms."""
    steps = np.arange(len(days)) >= np.c_[splits]
    weights, *_ = np.linalg.lstsq(np.vstack([steps, _season_terms(days)]).T, values)
    return weights[: len(splits)] @ steps


def _remove_seasonality(
    days: np.ndarray, differences: np.ndarray, level: np.ndarray
) -> np.ndarray:
    terms = _season_terms(days)
    gram_matrices = (np.isfinite(differences)[:, None] * terms) @ terms.T + np.diag(
        [1e-9, _SEASONAL_RIDGE_PENALTY, _SEASONAL_RIDGE_PENALTY]
    )
    coefficients = np.linalg.solve(
        gram_matrices, (np.nan_to_num(differences - level) @ terms.T)[..., None]
    )
    return differences - coefficients[..., 0] @ terms


def _confirm_change_points(residuals: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Return the confirmed change points and shift sizes. The size is NaN where no reference covers both sides."""
    prefix_sums = _compute_prefix_sums(_compute_medians(residuals))
    noise = _estimate_noise(prefix_sums)
    length = residuals.shape[1]
    sums = _compute_prefix_sums(np.nan_to_num(residuals))
    counts = _compute_prefix_sums(np.isfinite(residuals))

    def compute_means(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        valid_counts = counts[:, ends] - counts[:, starts]
        return (sums[:, ends] - sums[:, starts]) / np.where(
            valid_counts >= MIN_LEVEL_DAYS / 2, valid_counts, np.nan
        )

    splits = _find_candidate_change_points(prefix_sums)
    while splits:
        for i in range(len(splits)):
            splits[i], _ = _find_best_split(
                prefix_sums, *[0, *splits, length][i : i + 3 : 2]
            )
        starts, split_indices, ends = _get_window_bounds(splits, length)
        observed_shifts = compute_means(split_indices, ends) - compute_means(
            starts, split_indices
        )
        lower, upper = _get_middle_values(observed_shifts)
        # The largest shift magnitude that more than half of the references support.
        majority_shift = np.where(
            np.isfinite(observed_shifts).sum(axis=0) >= MIN_REFERENCE_STATIONS,
            np.maximum(lower, -upper),
            -np.inf,
        )
        standard_error = noise * np.sqrt(
            1 / (split_indices - starts) + 1 / (ends - split_indices)
        )
        support = majority_shift / np.maximum(
            MIN_SHIFT, MIN_STANDARD_ERRORS * standard_error
        )
        support[np.isnan(observed_shifts).all(axis=0)] = np.inf
        if support.min() >= 1:
            return splits, (lower + upper) / 2
        del splits[support.argmin()]
    return [], np.zeros(0)


def _find_candidate_change_points(prefix_sums: np.ndarray) -> list[int]:
    return _run_binary_segmentation(
        prefix_sums,
        0,
        len(prefix_sums) - 1,
        _estimate_noise(prefix_sums) * MIN_STANDARD_ERRORS / 2,
    )


def _run_binary_segmentation(
    prefix_sums: np.ndarray, start: int, end: int, min_contrast: float
) -> list[int]:
    """Run binary segmentation. Also search short intervals, since a brief shift is hard to detect in long ones."""
    intervals, width = [], end - start
    while width >= 2 * MIN_LEVEL_DAYS:
        intervals += [
            (left, left + width) for left in range(start, end - width + 1, width // 2)
        ]
        width //= 4
    split, contrast = max(
        (_find_best_split(prefix_sums, *bounds) for bounds in intervals),
        key=lambda result: result[1],
        default=(0, 0),
    )
    if contrast < min_contrast:
        return []
    return [
        *_run_binary_segmentation(prefix_sums, start, split, min_contrast),
        split,
        *_run_binary_segmentation(prefix_sums, split, end, min_contrast),
    ]


def _find_best_split(
    prefix_sums: np.ndarray, start: int, end: int
) -> tuple[int, float]:
    """Return an interval's best split and its CUSUM contrast: the difference in means, scaled to single-day noise."""
    splits = np.arange(start + MIN_LEVEL_DAYS, end - MIN_LEVEL_DAYS + 1)
    n_before, n_after = splits - start, end - splits
    mean_diff = (prefix_sums[end] - prefix_sums[splits]) / n_after - (
        prefix_sums[splits] - prefix_sums[start]
    ) / n_before
    contrast = np.abs(mean_diff) * np.sqrt(n_before * n_after / (end - start))
    return int(splits[contrast.argmax()]), contrast.max()


def _estimate_noise(prefix_sums: np.ndarray) -> float:
    """Estimate the standard deviation of an n-day sum divided by sqrt(n), using blocks to allow for autocorrelation."""
    block = MIN_LEVEL_DAYS // 2
    block_diffs = (
        prefix_sums[2 * block :]
        - 2 * prefix_sums[block:-block]
        + prefix_sums[: -2 * block]
    )
    return max(
        1.4826 * np.median(np.abs(block_diffs)) / np.sqrt(2 * block), _NOISE_FLOOR
    )


def _get_window_bounds(splits: list[int], length: int) -> np.ndarray:
    """Return the start, split and end indices of the window used to estimate each shift's size."""
    segments = list(pairwise([0, *splits, length]))
    bounds = [(start, split, end) for (start, split), (_, end) in pairwise(segments)]
    windows = [
        (
            max(start, split - SHIFT_WINDOW_DAYS),
            split,
            min(end, split + SHIFT_WINDOW_DAYS),
        )
        for start, split, end in bounds
    ]
    return np.array(windows, int).reshape(-1, 3).T


def _get_middle_values(values: np.ndarray) -> np.ndarray:
    """Return the lower and upper median of each column, ignoring NaNs."""
    counts = np.isfinite(values).sum(axis=0)
    return np.take_along_axis(
        np.sort(values, axis=0), np.stack([(counts - 1) // 2, counts // 2]), axis=0
    )


def _compute_medians(values: np.ndarray) -> np.ndarray:
    return _get_middle_values(values).mean(axis=0)


def _compute_prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.insert(np.cumsum(values, axis=-1), 0, 0, axis=-1)

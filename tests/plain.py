"""Simple, unoptimized Python reference implementations used to verify the library."""

import re
from collections.abc import Iterable, Sequence
from datetime import datetime

import numpy as np

_ASCII_SPACE = " \t\n\v\f\r"


def to_number(text: str | None) -> float | None:
    """Parse a decimal string as a float, or return None if it is invalid."""
    match = re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", (text or "").strip(_ASCII_SPACE))
    return float(match[0]) if match else None


def to_int(text: str | None) -> int | None:
    """Parse a decimal string, truncating toward zero; return None if invalid or outside int32."""
    if to_number(text) is None:
        return None
    integer_part = int(text.strip(_ASCII_SPACE).partition(".")[0])
    return integer_part if -(2**31) <= integer_part < 2**31 else None


def to_time(text: str | None) -> datetime | None:
    """Parse a date or timestamp string, or return None if it is invalid."""
    pattern = (
        r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?"
    )
    match = re.fullmatch(pattern, (text or "").strip(_ASCII_SPACE))
    try:
        return datetime(*map(int, match.groups("0"))) if match else None
    except ValueError:
        return None


def roc_area(score_counts: Iterable[tuple[float, int, int]]) -> float:
    """Compute ROC AUC from (score, row count, late count), with late as the positive class."""
    counts_by_score: dict[float, tuple[int, int]] = {}
    for score, n_rows, n_late in score_counts:
        late, on_time = counts_by_score.get(score, (0, 0))
        counts_by_score[score] = (late + n_late, on_time + n_rows - n_late)
    u_statistic, cumulative_on_time = 0.0, 0
    for _, (late, on_time) in sorted(counts_by_score.items()):
        u_statistic += late * (cumulative_on_time + on_time / 2)
        cumulative_on_time += on_time
    return u_statistic / (
        cumulative_on_time * sum(late for late, _ in counts_by_score.values())
    )


def fit_ridge_effects(
    factors: tuple[str, str], rows: Sequence[tuple[str, str, float]], penalty: float
) -> list[tuple[str, str, int, float]]:
    """Fit a one-hot ridge regression and return (factor, level, row count, adjusted mean) rows."""
    if not rows:
        return []
    levels = sorted({level for row in rows for level in zip(factors, row)})
    design = np.array(
        [[level in zip(factors, row) for level in levels] for row in rows], float
    )
    y = np.array([row[2] for row in rows])
    normal_matrix = design.T @ design + penalty * np.eye(len(levels))
    effects = np.linalg.solve(normal_matrix, design.T @ (y - y.mean()))
    return [
        (*level, int(n), y.mean() + e)
        for level, n, e in zip(levels, design.sum(axis=0), effects)
    ]

"""Naive reference implementations used to verify the library's results."""

import csv
import io
import math
import zipfile

import numpy as np
import pandas as pd

from tests.support import WEATHER


def read_archive_members(content: bytes) -> dict[str, bytes] | None:
    """Return a ZIP archive's contents by file name, or ``None`` if it is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            member.filename: archive.read(member)
            for member in archive.infolist()
            if not member.is_dir()
        }
    except zipfile.BadZipFile:
        return None


def parse_csv_rows(content: bytes) -> list[list[str]]:
    """Return the non-blank rows of a CSV file, including the header."""
    return [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ]


def iter_csv_records(content: bytes):
    """Yield the member name, record number and field dict (``None`` if malformed) of each record in an archive."""
    for name, csv_bytes in (read_archive_members(content) or {}).items():
        if name.endswith(".csv") and parse_csv_rows(csv_bytes):
            header, *records = parse_csv_rows(csv_bytes)
            for record_no, fields in enumerate(records, 1):
                yield name, record_no, (
                    dict(zip(header, fields)) if len(fields) == len(header) else None
                )


def number(text: str | None) -> float | None:
    """Parse a finite float, returning ``None`` for any other input."""
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def build_design_matrix(df: pd.DataFrame, *calendar_fields: str) -> np.ndarray:
    """Build a matrix of the weather columns followed by the one-hot encoded calendar fields."""
    levels = {"hour": range(24), "month": range(1, 13), "weekday": range(7)}
    indicators = [
        getattr(df.local_ts.dt, field) == value
        for field in calendar_fields
        for value in levels[field]
    ]
    return np.column_stack([df[WEATHER], *indicators]).astype(float)


def ridge(x: np.ndarray, y: np.ndarray, scaler: str = "standard"):
    """Fit ridge regression and return the coefficients on the scaled features and a prediction function."""
    non_constant = np.ptp(x, axis=0) > 0
    scale = np.where(
        non_constant,
        {"standard": x.std(axis=0), "minmax": np.ptp(x, axis=0), "none": 1}[scaler],
        1,
    )
    x_augmented = np.vstack(
        [(x - x.mean(axis=0)) / scale * non_constant, np.eye(x.shape[1])]
    )
    coefficients = np.linalg.lstsq(
        x_augmented, np.append(y - y.mean(), np.zeros(x.shape[1]))
    )[0]
    return (
        coefficients,
        lambda x_new: y.mean() + (x_new - x.mean(axis=0)) / scale @ coefficients,
    )


def r2(y_true: np.ndarray, y_pred: np.ndarray) -> float:
    """Return the R2 score, or 0 if ``y_true`` is constant."""
    return (
        1 - np.mean((y_true - y_pred) ** 2) / np.var(y_true) if np.ptp(y_true) else 0.0
    )


def cross_validated_r2(x: np.ndarray, y: np.ndarray, scaler: str) -> float:
    """Return the mean R2 of ridge regression over five contiguous folds."""
    scores = []
    for fold in np.array_split(range(len(y)), 5):
        _, predict = ridge(np.delete(x, fold, axis=0), np.delete(y, fold), scaler)
        scores.append(r2(y[fold], predict(x[fold])))
    return np.mean(scores)


def best_split_gain(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, min_leaf: int
) -> float:
    """Return the largest reduction in weighted squared error over all features and thresholds."""
    splits = (column <= threshold for column in x.T for threshold in np.unique(column))
    return max(
        (
            split_gain(left, y, weights)
            for left in splits
            if min(left.sum(), (~left).sum()) >= min_leaf
        ),
        default=0,
    )


def split_gain(left: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    """Return the reduction in weighted squared error from a single split."""

    def weighted_sse(mask: np.ndarray) -> float:
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    return weighted_sse(left | ~left) - weighted_sse(left) - weighted_sse(~left)


def sample_wind_posterior(df: pd.DataFrame, steps: int = 6000) -> np.ndarray:
    """Draw Gibbs samples of a, b, c and eps, expressing the half-Cauchy prior as an inverse-gamma mixture."""
    rng = np.random.default_rng(1)
    y = df.target.to_numpy()
    x = np.column_stack([np.ones(len(df)), df.wind_dir, df.wind_speed])
    variance, draws = y.var(), []
    for _ in range(steps):
        covariance = np.linalg.inv(x.T @ x / variance + np.eye(3) / 100**2)
        beta = covariance @ (x.T @ y) / variance + np.linalg.cholesky(
            covariance
        ) @ rng.normal(size=3)
        mixing = rng.gamma(1) / (1 / 5**2 + 1 / variance)
        variance = (np.sum((y - x @ beta) ** 2) / 2 + mixing) / rng.gamma(
            (len(y) + 1) / 2
        )
        draws.append([*beta, math.sqrt(variance)])
    return np.array(draws[100:])

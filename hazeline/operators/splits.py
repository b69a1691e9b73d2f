"""Train, test and holdout splits with exact sizes per series, and folds for cross-validation.

Every split adds ``split``, the series size ``n``, the training row count ``n_train``, and a ``row_no`` that
orders the training rows first. Fractions are written into the SQL as decimal literals, so
``floor(0.8 * n)`` has no rounding error.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazeline.functions.sql import with_columns
from hazeline.operators.series import add_row_numbers
from hazeline.vocabulary import SEED, SERIES_KEYS

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"
IS_HOLDOUT = "split = 'holdout'"


def _label(numbered_df: DataFrame, n_train: str) -> DataFrame:
    n_train = f"CAST({n_train} AS BIGINT)"
    return with_columns(
        numbered_df, n_train=n_train, split=f"IF(row_no <= {n_train}, 'train', 'test')"
    )


def chronological_split(
    df: DataFrame, train: float = 0.8, by: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Assign the earliest ``floor(train * n)`` rows of each series to the training set and the rest to the test set."""
    return _label(add_row_numbers(df, by), f"floor({train} * n)")


def random_split(
    df: DataFrame, test: float = 0.25, seed: int = SEED, by: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Assign ``ceil(test * n)`` random rows of each series to the test set and the rest to the training set."""
    return _label(add_row_numbers(df, by, seed), f"n - ceil({test} * n)")


def holdout_split(
    df: DataFrame,
    mode: str,
    keep: float = 0.9,
    train: float = 0.8,
    test: float = 0.25,
    seed: int = SEED,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Flag the rows after the earliest ``floor(keep * n)`` as ``is_holdout`` and split the rest into train and test.

    Mode ``time`` trains on the earliest ``floor(train * n)`` rows; mode ``random`` tests on a random ``test`` fraction.
    """
    if mode not in ("time", "random"):
        raise ValueError(f"mode must be 'time' or 'random', not {mode!r}")
    split_df = with_columns(
        chronological_split(df, train, by), is_holdout=f"row_no > floor({keep} * n)"
    )
    if mode == "random":
        split_df = random_split(
            split_df.withColumnRenamed("n", "_n"), test, seed, [*by, "is_holdout"]
        )
        n_train_test = f"floor({keep} * _n)"
        split_df = with_columns(
            split_df,
            n="_n",
            n_train=f"CAST({n_train_test} - ceil({test} * {n_train_test}) AS BIGINT)",
            row_no=f"row_no + IF(is_holdout, CAST({n_train_test} AS BIGINT), 0)",
        ).drop("_n")
    return with_columns(split_df, split="IF(is_holdout, 'holdout', split)")


def assign_folds(df: DataFrame, k: int) -> DataFrame:
    """Assign the training rows of a split to folds ``0`` to ``k - 1`` in ``row_no`` order; other rows get null.

    The first ``n_train mod k`` folds have one extra row.
    """
    fold_size = f"(n_train DIV {k})"
    remainder = f"(n_train % {k})"
    fold = f"""CASE
        WHEN row_no <= {remainder} * ({fold_size} + 1) THEN (row_no - 1) DIV ({fold_size} + 1)
        WHEN row_no <= n_train THEN (row_no - 1 - {remainder}) DIV {fold_size}
    END"""
    return with_columns(df, fold=f"CAST({fold} AS INT)")

"""Quality rules with cutoffs calibrated to statistically bound the false rejection rate.

All rules share a fixed sequence of increasingly strict levels. For each stratum, an exact binomial test on labelled
good documents checks whether a level's false rejection rate is at most ``risk``. Levels use fixed-sequence testing
from lenient to strict, which needs no multiple-testing correction, and a Bonferroni correction is applied across
strata. The bound therefore holds for all certified levels of all strata simultaneously, at the stated confidence.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil, exp, lgamma, log, log1p

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hazeline.functions.sql import literal, lookup, with_columns
from hazeline.llm.frames import nest, unnest
from hazeline.sources.workspace import collect_metadata, materialize

N_LEVELS = 20

# Rejects documents too short or repetitive to use. These rules are fixed and not covered by the statistical guarantee.
_BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document when ``measure``, a SQL expression over its statistics, crosses the cutoff for a level.

    The cutoff is linearly interpolated from ``lenient`` at level 1 to ``strict`` at the last level.
    """

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoff(self, level: int) -> float:
        """Return the cutoff for a level from 1 to :data:`N_LEVELS`."""
        return self.lenient + (self.strict - self.lenient) * (level - 1) / (
            N_LEVELS - 1
        )

    def first_failing_level(self) -> str:
        """Return SQL for the lowest level that rejects a document, or ``N_LEVELS + 1`` if none does."""
        normalized = f"(({self.measure}) - {literal(float(self.lenient))}) / {literal(float(self.strict - self.lenient))}"
        return f"int(least(greatest(coalesce(floor({normalized} * {N_LEVELS - 1}) + 2, {N_LEVELS + 1}), 1), {N_LEVELS + 1}))"


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 2.0, 0.1),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    QualityRule("stutter", "try_divide(n_stutters, n_words)", 0.9, 0.2),
    QualityRule("capitals", "try_divide(n_upper, n_upper + n_lower)", 0.95, 0.5),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.9, 0.4),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 40.0, 12.0),
    QualityRule("short_words", "try_divide(word_chars, n_words)", 1.2, 2.5),
)


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Return the exact probability of at most ``k`` successes in ``n`` trials, summing over the nearer tail."""
    if k < 0 or k >= n:
        return float(k >= n)
    if k > n * p:
        return 1 - binomial_cdf(n - k - 1, n, 1 - p)
    total = 0.0
    term = exp(
        lgamma(n + 1)
        - lgamma(k + 1)
        - lgamma(n - k + 1)
        + k * log(p)
        + (n - k) * log1p(-p)
    )
    while total + term > total:
        total = total + term
        term = term * k / (n - k + 1) * (1 - p) / p
        k = k - 1
    return total


@dataclass(frozen=True)
class StratumCalibration:
    """The selected level for a stratum, with its label counts and p-value. Level 0 means that no rule applies."""

    level: int
    n_good: int
    good_rejected: int
    n_bad: int
    bad_rejected: int
    p_value: float


def calibrate_stratum(
    good_counts: np.ndarray, bad_counts: np.ndarray, risk: float, alpha: float
) -> StratumCalibration:
    """Select a level from the counts of good and bad documents by first failing level.

    Among the levels that pass the binomial test, select the one that misclassifies the fewest labelled documents.
    Ties go to the most lenient level.
    """
    good_rejected = np.cumsum(good_counts).tolist()
    bad_rejected = np.cumsum(bad_counts).tolist()
    p_values = [0.0] + [
        binomial_cdf(k, good_rejected[-1], risk) for k in good_rejected[1:-1]
    ]
    n_certified = next(
        (level for level, p_value in enumerate(p_values) if p_value > alpha),
        N_LEVELS + 1,
    )
    level = max(
        range(n_certified), key=lambda level: bad_rejected[level] - good_rejected[level]
    )
    label_counts = (
        good_rejected[-1],
        good_rejected[level],
        bad_rejected[-1],
        bad_rejected[level],
    )
    return StratumCalibration(level, *label_counts, p_values[level])


@dataclass(frozen=True)
class CalibratedCutoffs:
    """Rules with a calibration for each stratum that has enough labels, and a pooled calibration for the rest."""

    rules: tuple[QualityRule, ...]
    stratum: str
    strata: dict[str, StratumCalibration]
    others: StratumCalibration


def _evaluate_rules(
    docs: DataFrame, statistics: Column, stratum: str, rules: Sequence[QualityRule]
) -> DataFrame:
    df = nest(docs, stratum=col(stratum).cast("string"), statistics=statistics)
    failures = ", ".join(
        f"struct({rule.first_failing_level()} level, {literal(rule.name)} name)"
        for rule in rules
    )
    df = df.select("row", "stratum", "statistics.*")
    return with_columns(
        df, base_failed=_BASE_FAILED, worst=f"array_min(array({failures}))"
    )


def calibrate_cutoffs(
    docs: DataFrame,
    statistics: Column,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> CalibratedCutoffs:
    """Select cutoffs that reject at most ``risk`` of each stratum's good documents that pass the base rules.

    ``statistics`` is the :func:`~hazeline.llm.text_statistics.text_statistics` of ``docs``. ``labels`` has ``doc_id``
    and ``quality`` (1 good, 0 bad) for a random holdout. The full holdout is used, and only counts are collected.
    The null stratum and strata with too few good labels to pass any test are pooled. Null labels are ignored, and
    labels are deduplicated by ``doc_id``: a document is good if any of its labels is. Without labels no rule applies.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie strictly between 0 and 1")
    graded = _evaluate_rules(
        docs.select("doc_id", stratum, statistics.alias("counts")),
        col("counts"),
        stratum,
        rules,
    )
    graded = graded.selectExpr(
        "row.doc_id", "if(base_failed, NULL, struct(worst.level, stratum)) AS grade"
    )
    graded = (
        graded.groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .filter("grade IS NOT NULL")
    )
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("quality"))
    )
    counts = materialize(
        graded.join(doc_labels, "doc_id")
        .groupBy("grade.stratum", "grade.level", "quality")
        .count()
    )

    sample_sizes = (
        counts.filter("quality = 1")
        .groupBy("stratum")
        .agg(F.sum("count").alias("n_good"))
    )
    min_samples = ceil(
        log((1 - confidence) / (sample_sizes.count() + 1)) / log1p(-risk)
    )
    pooled = with_columns(
        counts.join(sample_sizes, "stratum", "left"),
        stratum=f"if(n_good >= {min_samples}, stratum, NULL)",
    )
    pooled = pooled.groupBy("stratum", "quality", "level").agg(
        F.sum("count").alias("n")
    )
    histograms = {None: np.zeros((2, N_LEVELS + 2), np.int64)}
    for name, bins in collect_metadata(
        pooled.groupBy("stratum").agg(expr("collect_list((quality, level, n))"))
    ):
        histograms[name] = np.zeros_like(histograms[None])
        for quality, level, n in bins:
            histograms[name][quality, level] = n
    calibrations = {
        name: calibrate_stratum(good, bad, risk, (1 - confidence) / len(histograms))
        for name, (bad, good) in histograms.items()
    }
    pooled_calibration = calibrations.pop(None)
    return CalibratedCutoffs(tuple(rules), stratum, calibrations, pooled_calibration)


def apply_rules(
    docs: DataFrame, statistics: Column, cutoffs: CalibratedCutoffs
) -> DataFrame:
    """Add ``base_failed``, ``failed_rule`` (the most severely violated rule, if any) and ``kept``, without a shuffle.

    Null, empty and blank texts fail the base rules. A measure passes if it is undefined or equal to its cutoff.
    Null and unseen strata use the pooled cutoffs. Existing columns with the same names are replaced.
    """
    levels = {name: calibration.level for name, calibration in cutoffs.strata.items()}
    level = lookup("stratum", levels, str(cutoffs.others.level))
    df = _evaluate_rules(docs, statistics, cutoffs.stratum, cutoffs.rules)
    df = with_columns(df, failed_rule=f"if(worst.level <= {level}, worst.name, NULL)")
    df = with_columns(df, kept="NOT base_failed AND failed_rule IS NULL")
    return unnest(df, ("base_failed", "failed_rule", "kept"))


def filter_by_quality(
    docs: DataFrame, statistics: Column, cutoffs: CalibratedCutoffs
) -> DataFrame:
    """Return the rows that pass :func:`apply_rules`, with only their original columns."""
    df = nest(docs, stratum=col(cutoffs.stratum), counts=statistics)
    return (
        apply_rules(df, col("counts"), replace(cutoffs, stratum="stratum"))
        .filter("kept")
        .select("row.*")
    )

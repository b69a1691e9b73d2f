"""Score document quality with boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from hazeline.llm.frames import map_texts
from hazeline.llm.text_statistics import (
    STATISTIC_NAMES,
    compute_text_statistics,
    text_statistics,
)
from hazeline.llm.training import labelled_sample

_SIZE_FEATURES = ("n_words", "n_lines", "longest_word")

# Ratio features, as (numerator, denominator) pairs.
_RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_stutters", "n_words"),
    ("n_short_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_stops", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_upper", "word_chars"),
    ("n_lower", "word_chars"),
    ("n_digits", "word_chars"),
)


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    log_sizes = [np.log1p(counts[name]) for name in _SIZE_FEATURES]
    return np.column_stack(
        log_sizes
        + [counts[num] / np.maximum(counts[denom], 1) for num, denom in _RATIO_FEATURES]
    )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
    text: str = "text",
) -> BoostedTrees:
    """Train a classifier for ``labels.quality`` (1 good, 0 bad) on the statistics of at most ``max_rows`` texts.

    Only the statistics are collected to the driver. Null labels are ignored and rows are deduplicated by ``doc_id``.
    With no labels, every score is 0.5. The model does not depend on row order or partitioning.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows, text).withColumn(
        "counts", text_statistics()
    )
    train_df = (
        sample.groupBy("doc_id", "label")
        .agg(F.max("counts").alias("counts"))
        .select("doc_id", "label", "counts.*")
    )
    table = train_df.toArrow().sort_by("doc_id")
    features = _features({name: table[name].to_numpy() for name in STATISTIC_NAMES})
    return fit_boosted_trees(features, table["label"].to_numpy(), settings)


def quality_score(model: BoostedTrees, text: str | Column = "text") -> Column:
    """Return the probability that each whole text is high quality.

    Nulls are scored as empty strings, and identical texts get identical scores. The expression requires no shuffle
    and reads no other column.
    """
    return map_texts(
        text,
        lambda texts: pa.array(
            model.predict(_features(compute_text_statistics(texts)))
        ),
        "double",
    )

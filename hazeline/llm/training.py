"""Bounded, deterministic sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from hazeline.sources.workspace import broadcast_if_small, materialize


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, label, text`` for up to ``max_rows`` labelled documents with the lowest id hashes.

    Labels other than 0 and 1 are ignored, and conflicting labels for an id resolve to the maximum. Duplicate
    documents in ``docs`` are preserved. Only ids are shuffled.
    """
    doc_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    n_labelled = doc_labels.count()
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    if n_labelled > max_rows:
        # Pre-filter to about twice the sample size to avoid sorting the whole table.
        doc_labels = (
            doc_labels.filter(sample_key < (2 * max_rows + 100) / n_labelled)
            .orderBy(sample_key, "doc_id")
            .limit(max_rows)
        )
    texts = docs.select("doc_id", col(text_col).alias("text"))
    return texts.join(
        broadcast_if_small(doc_labels, min(n_labelled, max_rows)), "doc_id"
    )

"""Convert raw documents into packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage takes a SparkSession, the previous stage's output, and the input directory, which also contains the
``labels`` table. All stages except the last preserve the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hazeline.llm.jaccard import drop_near_duplicates
from hazeline.llm.mixing import cyclic_weights, resample_documents, word_count
from hazeline.llm.quality_rules import calibrate_cutoffs, filter_by_quality
from hazeline.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    fit_quality_with_holdout,
    pack_documents,
)
from hazeline.llm.tables import load, spread
from hazeline.llm.text_statistics import text_statistics
from hazeline.session import build_session
from hazeline.sources.workspace import materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a boosted-tree score below ``MIN_QUALITY``. Keep all documents if there are no labels."""
    docs = spread(docs)
    _, quality_score = fit_quality_with_holdout(docs, load(spark, sf_dir, "labels"))
    return docs.filter(quality_score >= MIN_QUALITY)


def enforce_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or per-language cutoffs, including null and empty documents."""
    docs = spread(docs)
    return filter_by_quality(
        docs,
        text_statistics(),
        calibrate_cutoffs(docs, text_statistics(), load(spark, sf_dir, "labels")),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the lowest document ID in each group."""
    return drop_near_duplicates(spread(docs), threshold=0.8, width=5)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each document appears zero to three times with its original ID."""
    return resample_documents(docs, word_count("text"), cyclic_weights(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token IDs into sequences. The ``copy`` column distinguishes copies of the same document."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", enforce_rules),
    ("near_duplicates", deduplicate),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="new Parquet folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)

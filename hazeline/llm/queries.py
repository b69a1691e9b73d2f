"""Jobs that run each corpus operator with production settings on a full table from the input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from hazeline.llm.embedding_dedup import find_near_duplicate_vectors
from hazeline.llm.jaccard import cluster_near_duplicates
from hazeline.llm.main_text import extract_main_text
from hazeline.llm.mixing import cyclic_weights, mix_sources, word_count
from hazeline.llm.packing import SequenceLimits, pack_examples
from hazeline.llm.quality_classifier import fit_quality_classifier, quality_score
from hazeline.llm.quality_rules import apply_rules, calibrate_cutoffs
from hazeline.llm.tables import load, load_embeddings, spread
from hazeline.llm.text_statistics import text_statistics
from hazeline.llm.tokens import BytePairEncoder, count_tokens, tokenizer_path
from hazeline.llm.toxicity import fit_toxicity_model, toxicity_score
from hazeline.llm.training import in_fold
from hazeline.llm.url_filter import classify_urls, create_rule_table
from hazeline.sources.workspace import materialize

VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7

# The URL policy, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than ``limit`` tokens."""
    encoder = BytePairEncoder(tokenizer_path(VOCABULARY, tokenizer_dir))
    counts = count_tokens(spread(load(spark, data_dir, "documents")), encoder)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return the near-duplicate cluster and link count for each embedding."""
    return find_near_duplicate_vectors(load_embeddings(spark, data_dir), threshold)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(spread(load(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the sampled word count per document, using source weights 1, 2, 3, 1, ... and at most three repeats."""
    doc_sizes = load(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mix = mix_sources(doc_sizes, col("size"), cyclic_weights(SOURCE_WEIGHTS), seed=seed)
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shard",
        "shard_blocks",
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.8,
    width: int = 5,
    count_links: bool = False,
) -> DataFrame:
    """Return the shingle count, near-duplicate cluster and, optionally, link count for each document."""
    return cluster_near_duplicates(
        spread(load(spark, data_dir, "documents")),
        threshold,
        width,
        count_links=count_links,
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, risk: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """Check each document against the base rules and the per-language cutoffs calibrated from the labels."""
    docs = spread(load(spark, data_dir, "documents"))
    doc_stats = materialize(
        docs.select("doc_id", "lang", text_statistics().alias("counts"))
    )
    cutoffs = calibrate_cutoffs(
        doc_stats,
        col("counts"),
        load(spark, data_dir, "labels"),
        "lang",
        risk,
        confidence,
    )
    stat_cols = (
        f"counts.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    return apply_rules(doc_stats, col("counts"), cutoffs).select(
        "doc_id", *stat_cols, "base_failed", "kept", "failed_rule"
    )


def _classify_documents(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = MIN_TOXICITY
) -> DataFrame:
    """Score each document for toxicity. One third of the documents is ``held_out`` from training."""
    docs = spread(load(spark, data_dir, "documents"))
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(docs, load(spark, data_dir, "labels").filter(~held_out))
    return _classify_documents(docs, held_out, toxicity_score(model), threshold)


def fit_quality_with_holdout(
    docs: DataFrame, labels: DataFrame
) -> tuple[Column, Column]:
    """Fit the quality classifier with one fifth of the documents held out, and return the holdout flag and score."""
    held_out = in_fold(5, 0)
    return held_out, quality_score(
        fit_quality_classifier(docs, labels.filter(~held_out))
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Score each document for quality. One fifth of the documents is ``held_out`` from training."""
    docs = spread(load(spark, data_dir, "documents"))
    return _classify_documents(
        docs,
        *fit_quality_with_holdout(docs, load(spark, data_dir, "labels")),
        threshold,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the rule that matches its URL or an alias."""
    classified = classify_urls(
        load(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "inherited_from"
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token ``ids`` and their checksum."""
    encoder = BytePairEncoder(tokenizer_path(VOCABULARY, tokenizer_dir))
    pieces = pack_examples(
        docs,
        encoder,
        END_OF_DOCUMENT,
        SequenceLimits(tokens=2048, segments=128, loss_tokens=2048),
    )
    placement_cols = "doc_tokens", "sequence_id", "offset", "copy", "loss_tokens"
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *placement_cols,
        "ids",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return pack_documents(load(spark, data_dir, "documents"), tokenizer_dir).drop("ids")

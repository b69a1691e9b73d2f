"""Score toxicity with a factorization machine over hashed terms.

Each term has a weight and a small latent vector, and every pair of terms in a text adds the dot product of their
vectors. The model can therefore learn that an insult combined with a mention of a group is toxic even if neither is
alone, which a linear model cannot express. Scoring remains linear in the length of the text.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc

from hazeline.functions.sql import exprs
from hazeline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    text_bytes,
)
from hazeline.llm.factorization import (
    FactorizationMachine,
    FactorSettings,
    fit_factorization_machine,
)
from hazeline.llm.frames import map_texts
from hazeline.llm.terms import extract_hashed_terms, positions_in
from hazeline.llm.training import labelled_sample
from hazeline.llm.words import Words
from hazeline.sources.workspace import scratch_tables

# Minimum feature scale, so a frequent term that is uninformative alone can still contribute through interactions.
_MIN_SCALE = "0.15D * n / (n + 200)"


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and the hashed term for each of its features."""

    terms: np.ndarray
    machine: FactorizationMachine


def _g_statistic(n_docs: int, n_toxic: int) -> str:
    """Build SQL for the G-test of independence between the label and a term that occurs in ``n`` documents."""
    cells = (
        "toxic",
        "n - toxic",
        f"{n_toxic} - toxic",
        f"{n_docs - n_toxic} - n + toxic",
        n_docs,
    )
    margins = ("n", f"{n_docs} - n", n_toxic, n_docs - n_toxic)
    cell_sum, margin_sum = (
        " + ".join(f"({x}) * ln(greatest({x}, 1))" for x in counts)
        for counts in (cells, margins)
    )
    return f"2 * ({cell_sum} - ({margin_sum}))"


def _select_terms(
    sample: DataFrame, n_informative: int, n_frequent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most informative and the most frequent terms, along with their feature scales.

    A term's scale grows with its precision and with how far its G-statistic exceeds the maximum expected by chance
    across all terms. Without scaling, the model could overfit to rare words in a few toxic documents.
    """
    n_docs, n_toxic = sample.selectExpr("count(*)", "count_if(label = 1)").first()
    counts = sample.selectExpr("label", "explode(terms) AS term").groupBy("term")
    counts = counts.agg(*exprs("count(*) AS n", "sum(label) AS toxic")).filter("n > 1")
    with scratch_tables(sample.sparkSession) as store:
        counts = store(counts.selectExpr("*", f"{_g_statistic(n_docs, n_toxic)} AS g"))
        informative = counts.orderBy(desc("g"), "term").limit(n_informative)
        frequent = counts.orderBy(desc("n"), "term").limit(n_frequent)
        odds = f"pow(g / {2 * log(counts.count() + 2)}D, 4)"
        precision = f"if(toxic * {n_docs} > n * {n_toxic}, toxic / (n + 1), 0)"
        scale = f"greatest({odds} / (1 + {odds}) * {precision}, {_MIN_SCALE}) AS scale"
        selected = informative.union(frequent).selectExpr("term", scale).toArrow()
    terms, first_idx = np.unique(selected["term"].to_numpy(), return_index=True)
    return terms, selected["scale"].to_numpy()[first_idx]


def _feature_bits(vocabulary: np.ndarray) -> Column:
    """Encode each row's ``terms`` as a bitmap with one bit per vocabulary term."""

    def pack_bits(term_lists: pa.Array) -> pa.Array:
        indices = positions_in(
            Words(
                term_lists.flatten().to_numpy(),
                lengths_to_offsets(term_lists.value_lengths().to_numpy()),
            ),
            vocabulary,
        )
        present = np.zeros((len(term_lists), len(vocabulary)), bool)
        present[parent_indices(indices.bounds), indices.values] = True
        bits = np.packbits(present, axis=1)
        return to_binary_array(
            bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1]
        ).cast(pa.binary())

    return arrow_udf(pack_bits, "binary")("terms")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    n_informative: int = 1024,
    n_frequent: int = 256,
    settings: FactorSettings = FactorSettings(),
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model predicting ``labels.toxic`` (1 or 0) from the full texts of at most ``max_rows`` labelled documents.

    Spark counts the terms and selects the ``n_informative`` most informative and ``n_frequent`` most frequent; one bit
    per document and selected term is collected. Null labels are ignored and a duplicate ``doc_id`` counts once.
    Without labels every score is 0.5. The model does not depend on row order or partitioning.
    """

    def extract_term_lists(texts: pa.Array) -> pa.Array:
        hashed_terms = extract_hashed_terms(texts)
        return to_list_array(hashed_terms.values, hashed_terms.bounds)

    sample = labelled_sample(docs, labels, "toxic", max_rows, text_col)
    sample = sample.select(
        "doc_id",
        "label",
        map_texts("text", extract_term_lists, "array<int>").alias("terms"),
    )
    with scratch_tables(docs.sparkSession) as store:
        sample = store(
            sample.groupBy("doc_id", "label").agg(F.max("terms").alias("terms"))
        )
        terms, scales = _select_terms(sample, n_informative, n_frequent)
        rows = (
            sample.select("doc_id", "label", _feature_bits(terms).alias("bits"))
            .toArrow()
            .sort_by("doc_id")
        )
    bits = text_bytes(rows["bits"].combine_chunks())[0].reshape(
        len(rows), (len(terms) + 7) // 8
    )
    return ToxicityModel(
        terms,
        fit_factorization_machine(bits, rows["label"].to_numpy(), scales, settings),
    )


def toxicity_score(model: ToxicityModel, text_col: str | Column = "text") -> Column:
    """Return a column with the probability that each full text is toxic.

    Null and empty texts are scored from the model's bias alone, and identical texts get identical scores.
    Requires no shuffle and does not affect other columns.
    """

    def score(texts: pa.Array) -> pa.Array:
        indices = positions_in(extract_hashed_terms(texts), model.terms)
        return pa.array(model.machine.predict(indices.values, indices.bounds))

    return map_texts(text_col, score, "double")

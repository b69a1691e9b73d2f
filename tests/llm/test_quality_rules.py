"""Test text statistics against a pure Python reference and verify the risk bound of the calibrated cutoffs."""

import random
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import queries
from hazeline.llm.quality_rules import (
    N_LEVELS,
    RULES,
    apply_rules,
    binomial_cdf,
    calibrate_cutoffs,
    calibrate_stratum,
    filter_by_quality,
)
from hazeline.llm.text_statistics import compute_text_statistics, text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    base_counts,
    documents,
    prose,
    read_table_rows,
)
from tests.support import create_df, collect_sorted_rows

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id long, quality int"


def base_failed(text: str | None) -> bool:
    n_words, *_, n_repeat_words = base_counts(text)
    return n_words < 10 or 100 * n_repeat_words > 20 * n_words


@settings(max_examples=120, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a a a ", "é\n", "\n", "|", "\r", "\xa0", "\x1f"])
        ).map("".join)
    )
)
def test_counts_match_python_reference(texts):
    counts = compute_text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in BASE_METRICS))) == list(
        map(base_counts, texts)
    )


@pytest.mark.parametrize(
    "k, n", [(0, 1), (0, 90), (3, 200), (10, 200), (40, 200), (200, 200), (80, 2_000)]
)
def test_binomial_cdf_matches_exact_value(k, n):
    p = Fraction(1, 20)
    exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    assert binomial_cdf(k, n, 0.05) == pytest.approx(float(exact), rel=1e-9)


def test_calibrated_level_meets_risk_bound_with_required_confidence():
    # Each level rejects 0.6% more of the good documents and far more bad ones, so stricter always looks better.
    rng = np.random.default_rng(8)
    probabilities = [0] + [0.006] * N_LEVELS + [1 - 0.006 * N_LEVELS]
    bad_counts = np.array([0] + [100] * N_LEVELS + [0])
    levels = np.array(
        [
            calibrate_stratum(
                rng.multinomial(600, probabilities), bad_counts, 0.05, 0.1
            ).level
            for _ in range(1_000)
        ]
    )
    assert np.mean(0.006 * levels > 0.05) <= 0.1 and np.median(levels) >= 5


def test_calibrates_cutoff_per_stratum_from_labels(spark):
    rng = random.Random(9)

    def make_text(symbol_ratio: float) -> str:
        return prose(rng, 50) + "#" * round(50 * symbol_ratio)

    cases = (
        [("prose", 0.0, 1)] * 150 + [("prose", 0.5, 0)] * 20 + [("code", 0.7, 1)] * 150
    )
    cases += (
        [("code", 0.5, 0)] * 400
        + [("code", 1.5, 0)] * 20
        + [("rare", 0.0, 1), ("rare", 3.0, 0), (None, 3.0, 0)]
    )
    rows = [
        (i, make_text(symbol_ratio), lang)
        for i, (lang, symbol_ratio, _) in enumerate(cases)
    ]
    docs = create_df(spark, rows, "doc_id long, text string, lang string")
    labels = create_df(
        spark,
        [(i, case[-1]) for i, case in enumerate(cases)] * 2 + [(0, None), (None, 1)],
        LABELS_SCHEMA,
    )
    cutoffs = calibrate_cutoffs(docs.union(docs), text_statistics(), labels)
    assert {
        name: (stratum.n_good, stratum.good_rejected)
        for name, stratum in cutoffs.strata.items()
    } == {
        "prose": (150, 0),
        "code": (150, 0),
    }
    assert (
        RULES[0].cutoff(cutoffs.strata["prose"].level) < 0.5
        and cutoffs.others.level == 0
    )
    rejected = (
        apply_rules(docs, text_statistics(), cutoffs)
        .filter("NOT kept")
        .select("doc_id", "failed_rule")
    )
    failing_cases = [("prose", 0.5, 0), ("code", 1.5, 0)]
    assert collect_sorted_rows(rejected) == [
        (i, "symbols") for i, case in enumerate(cases) if case in failing_cases
    ]


def test_applies_only_base_rules_to_edge_case_rows_without_labels(spark):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(0), 30)] * 2
    docs = documents(spark, texts, [None] * len(texts))
    labels = create_df(spark, [], LABELS_SCHEMA)
    counts = docs.select(text_statistics().alias("counts")).select(
        [f"counts.{name}" for name in BASE_METRICS]
    )
    assert collect_sorted_rows(counts) == sorted(map(base_counts, texts))
    cutoffs = calibrate_cutoffs(docs, text_statistics(), labels)
    filtered = filter_by_quality(docs, text_statistics(), cutoffs)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered.select("text")) == sorted(
        (text,) for text in texts if not base_failed(text)
    )
    assert apply_rules(docs, text_statistics(), cutoffs).columns.count("kept") == 1
    assert calibrate_cutoffs(docs.limit(0), text_statistics(), labels) == cutoffs


def test_quality_verdicts_job_keeps_good_and_rejects_bad_documents(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus_dir).collect()
    }
    for doc in read_table_rows(corpus_dir, "documents"):
        row = rows_by_id[doc["doc_id"]]
        assert tuple(row[1:7]) == (*base_counts(doc["text"]), base_failed(doc["text"]))
        assert row.kept == (not row.base_failed and row.failed_rule is None)
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_table_rows(corpus_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_good, row in labelled_rows
                if is_good and not row.base_failed
            ]
        )
        > 0.95
    )
    assert np.mean([row.kept for is_good, row in labelled_rows if not is_good]) < 0.1

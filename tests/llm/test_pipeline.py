"""Test that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import numpy as np

import corpus_pipeline
from hazeline.llm.tables import SCHEMAS
from hazeline.sources.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows
from tests.llm.test_jaccard import brute_force_pairs


def test_pipeline_applies_every_stage(spark, corpus_dir, library_ids, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, sf_dir):
            assert docs.schema == spark.createDataFrame([], SCHEMAS["documents"]).schema
            stage_inputs[name] = docs.collect()
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    raw, classified, filtered, deduplicated, mixed = stage_inputs.values()
    assert set(raw) > set(classified) > set(filtered) > set(deduplicated) > set(mixed)

    retained_ids = {doc.doc_id for doc in filtered}
    for quality, (low, high) in ((0, (0, 0.05)), (1, (0.9, 1))):
        labelled_ids = [
            row["doc_id"]
            for row in read_table_rows(corpus_dir, "labels")
            if row["quality"] == quality
        ]
        assert (
            low <= np.mean([doc_id in retained_ids for doc_id in labelled_ids]) <= high
        )
    component_ids = {
        component_id
        for *_, component_id in brute_force_pairs(
            {doc.doc_id: doc.text for doc in filtered}
        )
    }
    assert sorted(doc.doc_id for doc in deduplicated) == sorted(component_ids)
    assert 1 < max(Counter(mixed).values()) <= 3
    expected_tokens = Counter()
    packed_tokens = Counter()
    for doc in mixed:
        expected_tokens[doc.doc_id] += len(library_ids(doc.text)) + 1
    for chunk in chunks:
        packed_tokens[chunk.doc_id] += chunk.length
    assert packed_tokens == expected_tokens


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir):
    docs = materialize(
        documents(
            spark, EDGE_CASE_TEXTS * 2, [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
        )
    )
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, corpus_dir)
        if name == "packing":
            assert result.filter("start = 0").count() == docs.count()
        else:
            assert result.columns == docs.columns and set(result.collect()) <= set(
                docs.collect()
            )
        assert stage(spark, docs.limit(0), corpus_dir).collect() == []

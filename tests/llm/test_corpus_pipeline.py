from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from deskmart.llm.corpus import Corpus, resolve_tokenizer_path
from deskmart.llm.piece_model import PieceModel
from deskmart.llm.queries import SENTENCEPIECE_MODEL
from deskmart.sources import scratch
from tests.llm import brute_force
from tests.llm.made_up import (
    awkward,
    make_documents_df,
    sort_rows,
    collect_checked_rows,
)


def expected_downstream_output(documents: list, location: str) -> list[tuple]:
    """Return the expected (doc_id, token ids) output for documents that pass the toxicity filter."""
    fingerprints = [
        (doc_id, brute_force.simhash(text))
        for doc_id, text in documents
        if doc_id is not None
    ]
    component_ids = brute_force.connected_components(fingerprints, 3)
    documents = [
        (doc_id, text)
        for doc_id, text in documents
        if component_ids.get(doc_id) == doc_id
    ]
    deduped = brute_force.remove_repeated_spans(documents, 50)
    documents = [
        (doc_id, kept.decode(errors="ignore"))
        for doc_id, spans, kept in deduped
        if kept or not spans
    ]
    items = pq.read_table(f"{location}/benchmark.parquet").to_pydict()
    hits = brute_force.contamination(documents, list(zip(*items.values())))
    processor = PieceModel.from_file(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    ).processor()
    uncontaminated = [
        row for row, (_, _, hit_words, _) in zip(documents, hits) if not hit_words
    ]
    return sort_rows(
        (doc_id, processor.encode(text)) for doc_id, text in uncontaminated
    )


def test_pipeline_applies_every_stage_to_sample(spark, sample_tables, sample_texts):
    docs = Corpus(spark, sample_tables).read("documents")
    non_toxic = corpus_pipeline.drop_toxic(spark, docs, sample_tables).select(
        "doc_id", "text"
    )
    documents = list(map(tuple, non_toxic.collect()))
    assert 0.8 < len(documents) / len(sample_texts) < 0.95

    result = corpus_pipeline.run(spark, sample_tables).toArrow().to_pydict()
    assert all(result["round_trip"])
    actual = sort_rows(zip(result["doc_id"], result["ids"]))
    assert actual == expected_downstream_output(documents, sample_tables)


@pytest.mark.parametrize("count", [None, 0], ids=["awkward", "none"])
def test_stages_handle_edge_cases_and_preserve_columns(spark, sample_tables, count):
    # The final characters share their first UTF-8 byte, so deduplication splits the character.
    split_char_docs = [
        (2**40, f"one {'z' * 60}é"),
        (2**41, f"and two more {'z' * 60}è"),
    ]
    documents = (awkward() + split_char_docs)[:count]
    docs = make_documents_df(spark, documents).selectExpr(
        "*", "1 AS kept", "2 AS fingerprint", "3 AS n_words"
    )
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = scratch.materialize(stage(spark, docs, sample_tables))
    assert collect_checked_rows(docs, "doc_id", "ids") == expected_downstream_output(
        documents, sample_tables
    )
    assert set(collect_checked_rows(docs, "kept", "fingerprint", "n_words")) <= {
        (1, 2, 3)
    }

from __future__ import annotations

import shutil
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from deskmart.llm.features import SparseRows, Tokens, sigmoid
from deskmart.llm.frames import sample_labelled_docs
from deskmart.llm.quality import Ftrl, train_quality
from deskmart.llm.queries import quality_scores, toxicity_scores
from deskmart.llm.toxicity import NonNegativeRisk, train_toxicity
from tests.llm.made_up import (
    awkward,
    make_documents_df,
    generate_text,
    collect_checked_rows,
)


@pytest.mark.parametrize(
    ("query", "label", "least_recall", "least_specificity"),
    [(quality_scores, "quality", 0.97, 0.9), (toxicity_scores, "toxic", 0.65, 0.97)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_tables, tmp_path, query, label, least_recall, least_specificity
):
    labels = pd.read_parquet(f"{sample_tables}/labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    flipped_labels = labels.assign(
        **{label: labels[label].mask(held_out, 1 - labels[label])}
    )
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copyfile(
        f"{sample_tables}/documents.parquet", tmp_path / "documents.parquet"
    )

    scores = query(spark, str(tmp_path)).toPandas()
    eval_set = scores[scores.held_out].merge(labels)
    assert scores.score.between(0, 1).all() and len(eval_set) == held_out.sum()
    recall_by_class = (
        (eval_set.predicted == eval_set[label]).groupby(eval_set[label]).mean()
    )
    assert (
        recall_by_class[1] >= least_recall and recall_by_class[0] >= least_specificity
    )


def test_quality_model_trains_across_shards_regardless_of_partitioning(spark):
    # Documents with odd ids have deliberately corrupted text.
    documents = [
        (100 + n, generate_text(40, n).replace(" ", " ~~ " if n % 2 else " "))
        for n in range(120)
    ]
    docs = make_documents_df(spark, awkward() + documents)
    label_rows = [(100 + n, 1 - n % 2) for n in range(80)] + [
        (100, 1),
        (None, 1),
        (5, None),
        (999, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, label int")
    model, repartitioned_model = (
        train_quality(df, labels, shard_examples=30)
        for df in (docs, docs.repartition(5))
    )
    assert np.allclose(model.weights, repartitioned_model.weights)

    scores = collect_checked_rows(
        docs.withColumn("score", model.score()), "doc_id", "score"
    )
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert all(
        (scores_by_id[doc_id] > 0.5) == (doc_id % 2 == 0) for doc_id in range(180, 220)
    )
    assert scores_by_id[5] == scores_by_id[6] == pytest.approx(sigmoid(model.bias))


def test_sample_has_requested_size_with_duplicate_ids_and_orphan_labels(spark):
    docs = make_documents_df(spark, [(n % 4, f"text {n:03d}") for n in range(200)])
    labels = spark.range(1000).selectExpr("id AS doc_id", "1 AS label")
    sample = sample_labelled_docs(docs, labels, 3).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 3
    assert all(row.text == b"text %03d" % row.doc_id for row in sample)


def test_detects_unlabelled_toxic_documents(spark):
    # "Qwrtz" with any suffix is a synthetic toxic term.
    documents = [
        (
            100 + n,
            generate_text(60, n) + (f" Qwrtz{n} and qwrtz{-n}" if n % 5 == 0 else ""),
        )
        for n in range(400)
    ]
    docs = make_documents_df(spark, awkward() + documents)
    positives = make_documents_df(spark, documents[:100:5] * 2 + [(None, None)])
    model = train_toxicity(docs, positives, 0.19, shard_documents=150)
    flagged = collect_checked_rows(docs.where(model.score() >= 0.7), "doc_id")
    assert flagged == [(100 + n,) for n in range(0, 400, 5)]


def test_learns_toxic_term_despite_single_mentions_in_long_clean_documents(spark):
    # "Qwrtz" is a synthetic toxic term.
    toxic = [(100 + n, f"qwrtz {generate_text(60, n)} qwrtz qwrtz") for n in range(40)]
    clean = [
        (200 + n, generate_text(900, 50 + n) + " qwrtz" * (n % 2)) for n in range(360)
    ]
    docs = make_documents_df(spark, toxic + clean)
    model = train_toxicity(docs, make_documents_df(spark, toxic[:15]), 0.1)
    assert collect_checked_rows(docs.where(model.score() >= 0.7), "doc_id") == [
        (n,) for n, _ in toxic
    ]


def test_duplicates_of_long_toxic_document_do_not_reduce_recall(spark):
    # "Qwrtz" and "vrmpf" are synthetic toxic terms.
    toxic = [
        (n, generate_text(60, n) + (" qwrtz" if n % 2 else " vrmpf") * 3)
        for n in range(40)
    ]
    clean = [(100 + n, generate_text(60, 100 + n)) for n in range(360)]
    long_text = generate_text(4000, 999) + " qwrtz" * 200
    duplicates = [(1000 + n, long_text) for n in range(200)]
    docs = make_documents_df(spark, toxic + clean + duplicates)
    model = train_toxicity(
        docs, make_documents_df(spark, toxic[:20] + duplicates[100:]), 0.4
    )
    flagged = collect_checked_rows(docs.where(model.score() >= 0.7), "doc_id")
    assert sorted(flagged) == [(n,) for n, _ in toxic + duplicates]

    deduped_docs = make_documents_df(spark, toxic + clean + duplicates[:1])
    deduped_model = train_toxicity(
        deduped_docs, make_documents_df(spark, toxic[:20] + duplicates[:1]), 41 / 401
    )
    assert np.array_equal(model.vocabulary.terms, deduped_model.vocabulary.terms)


def test_learns_all_predictive_terms_in_large_vocabulary(spark):
    # The numbers below 3000 act as synthetic toxic terms.
    toxic_texts = [" ".join(map(str, range(n, 3000, 30))) for n in range(30)]
    # Make texts unique with dots, since extra words could have hash collisions with toxic terms.
    toxic = [(n, toxic_texts[n % 30] + "." * n) for n in range(150)]
    clean = [(200 + n, "fine" + "." * n) for n in range(1350)]
    docs = make_documents_df(spark, toxic + clean)
    model = train_toxicity(docs, make_documents_df(spark, toxic[:120]), 0.1)
    densities = model.vocabulary.densities([b"%d" % n for n in range(3000)])
    assert len(densities.row) == 3000
    assert sorted(collect_checked_rows(docs.where(model.score() >= 0.7), "doc_id")) == [
        (n,) for n, _ in toxic
    ]


@pytest.mark.parametrize("documents", [awkward(), []], ids=["awkward", "none"])
def test_models_return_baseline_scores_without_labels(spark, documents):
    docs = make_documents_df(spark, documents)
    labels = make_documents_df(spark, []).withColumn("label", lit(1))
    models = train_quality(docs, labels), train_toxicity(docs, labels, 0)
    rows = docs.select(*(model.score() for model in models)).collect()
    assert len(rows) == len(documents)
    assert all(quality == 0.5 and toxicity < 0.1 for quality, toxicity in rows)


def test_token_hashes_are_equal_iff_tokens_are_equal():
    words = [
        *generate_text(3000, 1).split(),
        "a" * 8,
        "a" * 16,
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    hashes = Tokens([word.encode() for word in words], symbols=True).hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_ftrl_keeps_weights_at_zero_below_l1_threshold():
    examples = [(np.array([n % 2, 2]), np.ones(2)) for n in range(100)]
    weights = Ftrl(alpha=0.5, l1=3, epochs=1).fit(examples, np.arange(100) % 2, 4)
    assert weights[0] < -1 and weights[1] > 1 and weights[2] == weights[3] == 0


@pytest.mark.parametrize(("prior", "corrected"), [(0.1, False), (0.9, True)])
def test_non_negative_risk_gradient_matches_finite_differences(prior, corrected):
    toxic = SparseRows(2, np.array([0, 1]), np.array([0, 0]), np.array([2.0, 3.0]))
    unlabelled = SparseRows(9, np.array([4]), np.array([0]), np.array([2.5]))

    def objective(params: np.ndarray) -> float:
        mean_toxic_score = sigmoid(toxic.dot(params) + params[1]).mean()
        mean_unlabelled_score = sigmoid(unlabelled.dot(params) + params[1]).mean()
        negative_class_risk = mean_unlabelled_score - prior * mean_toxic_score
        assert (negative_class_risk < 0) == corrected
        return (
            -negative_class_risk
            if corrected
            else prior * (1 - mean_toxic_score) + negative_class_risk
        )

    params = np.array([1.0, -1.0])
    steps = np.eye(2) * 1e-6
    numerical_gradient = [
        (objective(params + step) - objective(params - step)) / 2e-6 for step in steps
    ]
    assert NonNegativeRisk().gradient(
        params, toxic, unlabelled, prior
    ) == pytest.approx(numerical_gradient)

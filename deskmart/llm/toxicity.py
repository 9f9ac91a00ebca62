"""A toxicity classifier trained only on confirmed toxic and unlabelled texts (PU learning).

It minimises the non-negative risk estimator of Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017). The unlabelled corpus also contains toxic texts, so its
negative-class loss is corrected by the class prior times the same loss on the confirmed positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, first, lit, md5, pmod, unhex

from deskmart.llm.arrays import iter_texts, iter_text_batches
from deskmart.llm.features import (
    SparseRows,
    Tokens,
    predict_probability,
    sigmoid,
    sum_weights_by_index,
)
from deskmart.llm.frames import doc_id, select_ids_and_bytes
from deskmart.sources import scratch

_BITS = 22
_STEM_BYTES = (4, 5, 6)

# Added to each text's word count so that one word cannot dominate the score of a very short text.
_SMOOTHING_WORDS = 100

# Feature selection thresholds: a term's log-likelihood ratio (about 7 times likelier than chance),
# and the fraction of texts containing it that are toxic, as estimated from the prior.
_MIN_EVIDENCE = 2.0
_MIN_TOXIC_FRACTION = 1 / 3

# Initially any selected term marks a text as toxic; training then down-weights the benign terms.
_START_WEIGHT, _START_BIAS = 8.0, -3.0


def _extract_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each lowercased word and stem, and word counts per text."""
    tokens = Tokens([text.lower() for text in texts], symbols=False)
    rows, hashes = zip(
        (tokens.text, tokens.hashes()), *map(tokens.stem_hashes, _STEM_BYTES)
    )
    return np.concatenate(rows), np.concatenate(hashes), tokens.per_text


def _term_densities(counts: SparseRows, word_counts: np.ndarray) -> np.ndarray:
    return 100 * counts.value / (word_counts[counts.row] + _SMOOTHING_WORDS)


class Vocabulary:
    """The hashed words and stems used as model features."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self._known = np.zeros(1 << _BITS, bool)
        self._known[terms] = True

    def densities(self, texts: Sequence[bytes]) -> SparseRows:
        """Return the square root of each term's smoothed frequency per 100 words in each text."""
        rows, hashes, word_counts = _extract_terms(texts)
        in_vocab = np.flatnonzero(self._known[(hashes >> 64 - _BITS).view(np.int64)])
        counts = SparseRows.counting(
            len(texts), rows[in_vocab], hashes[in_vocab], _BITS
        )
        density = np.sqrt(_term_densities(counts, word_counts))
        return SparseRows(
            counts.size, counts.row, self.terms.searchsorted(counts.index), density
        )


@dataclass(frozen=True)
class NonNegativeRisk:
    """Minimises the non-negative PU risk under the sigmoid loss using Adam."""

    steps: int = 200
    rate: float = 0.05
    l1: float = 2e-6

    def fit(
        self,
        toxic: SparseRows,
        unlabelled: SparseRows,
        prior: float,
        init_params: np.ndarray,
    ) -> np.ndarray:
        """Return the fitted weights followed by the bias.

        Weights are clipped at zero so that no term can offset a toxic one.
        """
        params = init_params.copy()
        m = np.zeros_like(init_params)
        v = np.zeros_like(init_params)
        for step in range(1, self.steps + 1):
            gradient = self.gradient(params, toxic, unlabelled, prior)
            gradient[:-1] += self.l1
            m = 0.9 * m + 0.1 * gradient
            v = 0.999 * v + 0.001 * gradient**2
            denominator = np.sqrt(v / (1 - 0.999**step)) + 1e-8
            params -= self.rate * m / (1 - 0.9**step) / denominator
            params[:-1] = params[:-1].clip(min=0)
        return params

    def gradient(
        self,
        params: np.ndarray,
        toxic: SparseRows,
        unlabelled: SparseRows,
        prior: float,
    ) -> np.ndarray:
        """Compute the gradient of the false-negative risk plus the false-positive risk.

        A false-positive risk estimate below zero indicates overfitting. In that case, return only
        that term's negated gradient to push the estimate back up.
        """
        toxic_score, toxic_grad = _mean_score_and_gradient(params, toxic)
        unlabelled_score, unlabelled_grad = _mean_score_and_gradient(params, unlabelled)
        false_positive_grad = unlabelled_grad - prior * toxic_grad
        if unlabelled_score - prior * toxic_score < 0:
            return -false_positive_grad
        return false_positive_grad - prior * toxic_grad


def _mean_score_and_gradient(
    params: np.ndarray, features: SparseRows
) -> tuple[float, np.ndarray]:
    """Return the mean score over `features` and its gradient with respect to `params`."""
    scores = sigmoid(features.dot(params) + params[-1])
    grads = scores * (1 - scores) / features.size
    return scores.mean(), np.append(
        features.weighted_sum(grads, len(params) - 1), grads.sum()
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per vocabulary term, bounded only by the hash space."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1, higher if more likely toxic. Null or empty scores lowest."""
        return predict_probability(
            text,
            lambda texts: self.vocabulary.densities(texts).dot(self.weights)
            + self.bias,
        )


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    risk: NonNegativeRisk = NonNegativeRisk(),
    max_confirmed: int = 10_000,
    shard_documents: int = 20_000,
) -> ToxicityModel:
    """Train on `docs`, given the ids of `confirmed` toxic documents and the toxic class `prior`.

    Texts are deduplicated, since duplicates add no evidence; `prior` is still a fraction of all
    rows. At most `max_confirmed` texts are used as positives, but every text counts as unlabelled.
    Each task fits a classifier on all positives and about `shard_documents` unlabelled texts, and
    the classifiers are averaged. Without confirmed documents, no text is classified as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior is a share, not {prior}")
    texts = select_ids_and_bytes(docs).withColumn("digest", unhex(md5("text")))
    with scratch.temporary(docs.sparkSession):
        digest_counts = scratch.materialize(_count_by_digest(texts, confirmed))
        corpus_size, prior = _estimate_size_and_prior(digest_counts, prior)
        corpus = _deduplicate_texts(texts, digest_counts)
        toxic_digests = (
            digest_counts.where("confirmed > 0").select("digest").orderBy("digest")
        )
        sample = corpus.join(
            broadcast(toxic_digests.limit(max_confirmed)), "digest", "left_semi"
        )
        toxic = scratch.materialize(sample.drop("digest"))
        return _fit_model(
            toxic, corpus.drop("digest"), corpus_size, prior, risk, shard_documents
        )


def _count_by_digest(texts: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Count the total rows (`copies`) and the `confirmed` rows for each `digest`."""
    ids = (
        confirmed.select(doc_id().alias("doc_id"))
        .distinct()
        .withColumn("confirmed", lit(1))
    )
    return (
        texts.join(ids, "doc_id", "left")
        .groupBy("digest")
        .agg(count("*").alias("copies"), count("confirmed").alias("confirmed"))
    )


def _estimate_size_and_prior(
    digest_counts: DataFrame, prior: float
) -> tuple[int, float]:
    """Return the number of distinct texts and the row-level `prior` adjusted for deduplication.

    Assumes confirmed rows are representative of all toxic rows, and weights each of n copies 1/n.
    """
    n_texts, n_rows, n_pos, pos_weight = digest_counts.selectExpr(
        "count(*)", "sum(copies)", "sum(confirmed)", "sum(confirmed / copies)"
    ).first()
    return n_texts, (
        min(prior * n_rows * pos_weight / n_pos / n_texts, 1.0) if n_pos else prior
    )


def _deduplicate_texts(texts: DataFrame, digest_counts: DataFrame) -> DataFrame:
    """Return one row per digest. Only duplicated texts are aggregated and materialized."""
    duplicates = scratch.materialize(digest_counts.where("copies > 1").select("digest"))
    deduped = (
        texts.join(duplicates, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("text").alias("text"))
    )
    return texts.join(duplicates, "digest", "left_anti").unionByName(
        scratch.materialize(deduped)
    )


def _fit_model(
    toxic: DataFrame,
    corpus: DataFrame,
    corpus_size: int,
    prior: float,
    risk: NonNegativeRisk,
    shard_documents: int,
) -> ToxicityModel:
    vocabulary = _select_discriminative_terms(toxic, corpus, corpus_size, prior)
    init_params = np.append(np.full(len(vocabulary.terms), _START_WEIGHT), _START_BIAS)
    if not len(vocabulary.terms):
        return ToxicityModel(vocabulary, init_params[:-1], init_params[-1])
    toxic_features = _to_sparse_matrix(
        _with_term_densities(toxic, vocabulary).toArrow()
    )
    num_shards = math.ceil(corpus_size / shard_documents)

    def fit_shard(shard: pa.Table) -> pa.Table:
        params = risk.fit(toxic_features, _to_sparse_matrix(shard), prior, init_params)
        return pa.table(
            {
                "index": np.arange(len(params)),
                "weight": params * len(shard) / corpus_size,
            }
        )

    weighted_params = (
        _with_term_densities(corpus, vocabulary)
        .withColumn("shard", pmod(F.hash("doc_id"), num_shards))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "index bigint, weight double")
    )
    params = sum_weights_by_index(weighted_params, len(init_params))
    return ToxicityModel(vocabulary, params[:-1], params[-1])


def _select_discriminative_terms(
    toxic: DataFrame, corpus: DataFrame, corpus_size: int, prior: float
) -> Vocabulary:
    """Select the terms that are significantly more frequent in toxic texts than in the corpus.

    There are few confirmed texts, so a model with a weight for every word would overfit.
    """
    toxic_size = toxic.count()
    toxic_freq = _document_frequencies(toxic, np.ones(1 << _BITS, bool))
    corpus_freq = _document_frequencies(corpus, toxic_freq > 1)
    terms = np.flatnonzero(corpus_freq)
    p_toxic = toxic_freq[terms] / (toxic_size + 1)
    p_corpus = corpus_freq[terms] / (corpus_size + 1)
    # Binomial log-likelihood ratio against the null hypothesis of equal rates in both sets.
    log_likelihood_ratio = toxic_size * (
        p_toxic * np.log(p_toxic / p_corpus)
        + (1 - p_toxic) * np.log((1 - p_toxic) / (1 - p_corpus))
    )
    is_predictive = (p_toxic > p_corpus) & (
        prior * p_toxic > _MIN_TOXIC_FRACTION * p_corpus
    )
    return Vocabulary(terms[is_predictive & (log_likelihood_ratio > _MIN_EVIDENCE)])


def _document_frequencies(texts: DataFrame, term_mask: np.ndarray) -> np.ndarray:
    """Compute document frequencies for the terms in `term_mask`, pre-aggregating in each task.

    Long texts contain almost any term by chance, so a term with a density below one per 100 words
    counts fractionally. Weights are multiples of 1/256, which makes sums exact in any order.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BITS)
        for batch in batches:
            for text_batch in iter_text_batches(iter_texts(batch["text"])):
                rows, hashes, word_counts = _extract_terms(text_batch)
                term_counts = SparseRows.counting(len(text_batch), rows, hashes, _BITS)
                weights = (
                    np.ceil(256 * _term_densities(term_counts, word_counts).clip(max=1))
                    / 256
                )
                np.add.at(counts, term_counts.index, weights)
        indices = np.flatnonzero(term_mask & (counts > 0))
        yield pa.record_batch({"index": indices, "weight": counts[indices]})

    partial_counts = texts.select("text").mapInArrow(
        count_terms, "index bigint, weight double"
    )
    return sum_weights_by_index(partial_counts, 1 << _BITS)


def _with_term_densities(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each `doc_id` with its vocabulary `terms` and `densities`, empty for most texts."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = map(
                vocabulary.densities, iter_text_batches(iter_texts(batch["text"]))
            )
            matrix = SparseRows.stacked(list(chunks))
            terms = pa.ListArray.from_arrays(
                matrix.offsets(), matrix.index.astype(np.int32)
            )
            densities = pa.ListArray.from_arrays(
                matrix.offsets(), matrix.value.astype(np.float32)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "terms": terms, "densities": densities}
            )

    return texts.mapInArrow(
        featurize, "doc_id bigint, terms array<int>, densities array<float>"
    )


def _to_sparse_matrix(table: pa.Table) -> SparseRows:
    terms = table["terms"].combine_chunks()
    densities = table["densities"].combine_chunks()
    coo_arrays = (terms.value_parent_indices(), terms.flatten(), densities.flatten())
    return SparseRows(len(table), *(array.to_numpy() for array in coo_arrays))

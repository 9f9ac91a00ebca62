"""A quality classifier: logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013). Each task trains on one shard of the examples, and Spark averages the shards' weights.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from deskmart.llm.arrays import iter_texts, iter_text_batches
from deskmart.llm.features import (
    SparseRows,
    Tokens,
    combine_hashes,
    predict_probability,
    sigmoid,
    sum_weights_by_index,
)
from deskmart.llm.frames import sample_labelled_docs


@dataclass(frozen=True)
class Ngrams:
    """N-gram features of one to `longest` tokens, hashed to `bits` bits."""

    longest: int = 2
    bits: int = 20

    @property
    def width(self) -> int:
        return 1 << self.bits

    def of(self, texts: Sequence[bytes]) -> SparseRows:
        """Return the square root of each n-gram's relative frequency, giving rows of unit L2 norm.

        All n-grams that end in a repeated token share one feature, so a model can detect
        repetition even in words not seen during training.
        """
        tokens = Tokens(texts, symbols=True)
        ngram_hashes = unigram_hashes = tokens.hashes()
        rows, hashes = [tokens.text], [unigram_hashes]
        for offset in range(1, self.longest):
            ngram_hashes = combine_hashes(ngram_hashes[:-1], unigram_hashes[offset:])
            within_text = tokens.text[offset:] == tokens.text[:-offset]
            is_repeat = unigram_hashes[offset:] == unigram_hashes[offset - 1 : -1]
            rows.append(tokens.text[offset:][within_text])
            hashes.append(np.where(is_repeat, np.uint64(0), ngram_hashes)[within_text])
        rows = np.concatenate(rows)
        hashes = np.concatenate(hashes)
        counts = SparseRows.counting(len(texts), rows, hashes, self.bits)
        totals = np.bincount(rows, minlength=len(texts))
        return replace(counts, value=np.sqrt(counts.value / totals[counts.row]))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-feature learning rates."""

    alpha: float = 4.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.001
    epochs: int = 5

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        num_features: int,
    ) -> np.ndarray:
        """Fit and return weights for `examples`, given as sparse (indices, values) pairs."""
        z_sums = np.zeros(num_features)
        squared_grad_sums = np.zeros(num_features)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_index in rng.permutation(len(examples)):
                indices, values = examples[example_index]
                z, n = z_sums[indices], squared_grad_sums[indices]
                weights = self._weights(z, n)
                gradient = (
                    sigmoid((weights * values).sum()) - labels[example_index]
                ) * values
                updated_n = n + gradient**2
                z_sums[indices] = (
                    z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
                )
                squared_grad_sums[indices] = updated_n
        return self._weights(z_sums, squared_grad_sums)

    def _weights(self, z_sums: np.ndarray, squared_grad_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = z_sums - z_sums.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """One weight per hashed n-gram. Model size depends on `ngrams`, not on the training data."""

    ngrams: Ngrams
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1. Null or empty text is scored using only the bias."""
        return predict_probability(
            text, lambda texts: self.ngrams.of(texts).dot(self.weights) + self.bias
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    ngrams: Ngrams = Ngrams(),
    ftrl: Ftrl = Ftrl(),
    max_examples: int = 50_000,
    shard_examples: int = 5_000,
) -> QualityModel:
    """Train a quality classifier on the text of `docs` and `labels` (`doc_id`, `label` 0 or 1).

    Uses at most `max_examples` labelled documents, about `shard_examples` per task. The model is
    independent of input partitioning. With no examples, it scores every document 0.5.
    """
    num_shards = max(math.ceil(min(labels.count(), max_examples) / shard_examples), 1)
    bias_index = ngrams.width

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        examples = []
        for texts in iter_text_batches(iter_texts(shard["text"])):
            features = ngrams.of(texts)
            split_points = features.offsets()[1:-1]
            examples += [
                (
                    np.append(indices, bias_index).astype("i4"),
                    np.append(values, 1).astype("f4"),
                )
                for indices, values in zip(
                    np.split(features.index, split_points),
                    np.split(features.value, split_points),
                )
            ]
        weights = ftrl.fit(examples, shard["label"].to_numpy(), bias_index + 1)
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {"index": nonzero_indices, "weight": weights[nonzero_indices] / num_shards}
        )

    partial_weights = (
        sample_labelled_docs(docs, labels, max_examples)
        .withColumn("shard", pmod(F.hash("doc_id"), num_shards))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "index bigint, weight double")
    )
    weights = sum_weights_by_index(partial_weights, bias_index + 1)
    return QualityModel(
        ngrams, weights[:bias_index].astype(np.float32), weights[bias_index]
    )

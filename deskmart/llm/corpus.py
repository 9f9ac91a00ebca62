"""Corpus access: a folder of the Parquet tables `documents`, `labels`, `benchmark` and `pages`."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32, expr, regexp_extract

from deskmart.llm.quality import QualityModel, train_quality
from deskmart.llm.toxicity import ToxicityModel, train_toxicity
from deskmart.operators.joins import join_lookup

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5


def held_out() -> Column:
    """Return a predicate for the holdout set, a deterministic third of all document ids.

    Their labels are excluded from training so that models can be evaluated on them.
    """
    return crc32(col("doc_id").cast("string")) % 3 == 1


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    location: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{table}.parquet")

    def training_labels(self, label_col: str) -> DataFrame:
        """Return `doc_id` and `label` from one column of `labels`, excluding held-out ids."""
        labels = self.read("labels").select("doc_id", col(label_col).alias("label"))
        return labels.where(~held_out()).dropna()

    def quality_model(self, docs: DataFrame) -> QualityModel:
        return train_quality(docs, self.training_labels("quality"))

    def toxicity_model(self, docs: DataFrame) -> ToxicityModel:
        """Train on the positive (toxic) labels, using the rest only to estimate the class prior."""
        labels = self.training_labels("toxic")
        prior = labels.agg(avg("label")).first()[0] or 0.0
        return train_toxicity(docs, labels.where("label = 1"), prior)

    def page_outcomes(self) -> DataFrame:
        """Return each page's `url` and a `bad` flag: toxic or low quality, or null if unknown.

        Pages are joined to labels on the document id at the end of the URL path.
        """
        url_doc_id = regexp_extract(
            "url", r"://[^?#]*/(\d+)(?:\.html|/)?(?:[?#]|\z)", 1
        )
        pages = self.read("pages").select(
            "url", url_doc_id.try_cast("bigint").alias("doc_id")
        )
        labels = (
            self.read("labels")
            .groupBy("doc_id")
            .agg(expr("bool_or(greatest(toxic = 1, quality = 0)) AS bad"))
        )
        return join_lookup(pages, labels, ["doc_id"], spread_by=["url"]).select(
            "url", "bad"
        )

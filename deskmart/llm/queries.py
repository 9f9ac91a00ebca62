"""Per-document reports that run each operator on a whole corpus with its default settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from deskmart.llm import sentence_pieces, spans
from deskmart.llm.chunk_dedup import remove_repeated_chunks
from deskmart.llm.corpus import (
    QUALITY_THRESHOLD,
    TOXICITY_THRESHOLD,
    Corpus,
    held_out,
    resolve_tokenizer_path,
)
from deskmart.llm.decontamination import find_contamination
from deskmart.llm.frames import utf8
from deskmart.llm.piece_model import PieceModel
from deskmart.llm.simhash import group_near_duplicates
from deskmart.llm.suffix_dedup import remove_repeated_substrings
from deskmart.llm.token_files import read_token_documents, write_token_files
from deskmart.llm.url_filter import Rule, host_reputation, classify_urls
from deskmart.sources import scratch

WORD_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
EOS_ID = 1

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def token_file_index(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read them back and return a per-document index."""
    output_dir = output or scratch.new_scratch_path(spark)
    docs = Corpus(spark, location).read("documents")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizers),
        end_id=EOS_ID,
    )
    token_docs = read_token_documents(spark, output_dir)
    return token_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    corpus = Corpus(spark, location)
    docs = corpus.read("documents")
    return _predictions(docs, corpus.quality_model(docs).score(), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    corpus = Corpus(spark, location)
    docs = corpus.read("documents")
    return _predictions(docs, corpus.toxicity_model(docs).score(), TOXICITY_THRESHOLD)


def url_verdicts(
    spark: SparkSession, location: str, rules: Sequence[Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    corpus = Corpus(spark, location)
    pages = corpus.read("pages").select("page_id", "url")
    classified = classify_urls(pages, host_reputation(corpus.page_outcomes()), rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "lower_bound"
    )


def repeated_chunks(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's text after removing chunk sequences found in earlier documents."""
    deduplicated = remove_repeated_chunks(Corpus(spark, location).read("documents"))
    return deduplicated.select(
        *_removal_counts(), spans.decode_complete_characters(col("kept")).alias("text")
    )


def repeated_substrings(spark: SparkSession, location: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte substrings of earlier documents."""
    deduplicated = remove_repeated_substrings(Corpus(spark, location).read("documents"))
    return deduplicated.select(
        *_removal_counts(), sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Report how many words of each document match benchmark passages, and from which items."""
    corpus = Corpus(spark, location)
    return find_contamination(
        corpus.read("documents"), corpus.read("benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def piece_ids(
    spark: SparkSession, location: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to its exact text."""
    docs = Corpus(spark, location).read("documents").select("doc_id", "text")
    encoded = sentence_pieces.encode(docs, load_piece_model(tokenizers))
    return encoded.withColumn("n_pieces", size("ids").cast("bigint"))


def load_piece_model(tokenizers: str | None = None) -> PieceModel:
    return PieceModel.from_file(resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizers))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return group_near_duplicates(Corpus(spark, location).read("documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _removal_counts() -> list[Column]:
    return [
        col("doc_id"),
        length(utf8()).cast("bigint").alias("n_bytes"),
        col("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
    ]

"""Five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage
except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from deskmart.llm import sentence_pieces, spans
from deskmart.llm.corpus import TOXICITY_THRESHOLD, Corpus
from deskmart.llm.decontamination import find_contamination
from deskmart.llm.queries import load_piece_model
from deskmart.llm.simhash import group_near_duplicates
from deskmart.llm.suffix_dedup import remove_repeated_substrings
from deskmart.sources import scratch

# Executor memory is tight after four stages. Smaller blocks produce the same token IDs with less
# memory, at the cost of somewhat more shuffling.
_PIECE_BLOCK_BYTES = 6 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on `docs` and the corpus's toxic labels.

    Null and empty texts are kept. If there are no toxic labels, nothing is dropped.
    """
    return docs.where(
        Corpus(spark, sf_dir).toxicity_model(docs).score() < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group, plus all rows with a null ID.

    Texts with no words form a single group. Rows that share an ID are kept or dropped together.
    """
    groups_df = group_near_duplicates(_pack_metadata_columns(docs))
    return _unpack_metadata_columns(groups_df.where("doc_id <=> component_id"), docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, and drop fully duplicated documents.

    A character split by a span boundary is removed entirely. Rows with no removals are unchanged.
    """
    deduped_df = remove_repeated_substrings(_pack_metadata_columns(docs))
    is_modified = col("n_removed") > 0
    remaining_df = deduped_df.where(
        ~is_modified | (col("n_removed") < octet_length("text"))
    ).withColumn(
        "text",
        when(is_modified, spans.decode_complete_characters(col("kept"))).otherwise(
            col("text")
        ),
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("others.n_chars"))
        remaining_df = remaining_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_metadata_columns(remaining_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the corpus's benchmark. Empty texts are kept."""
    contamination_df = find_contamination(
        _pack_metadata_columns(docs), Corpus(spark, sf_dir).read("benchmark")
    )
    return _unpack_metadata_columns(contamination_df.where("size(hit_words) = 0"), docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece `ids` and a `round_trip` (lossless decode) flag."""
    return sentence_pieces.encode(
        docs, load_piece_model(), block_bytes=_PIECE_BLOCK_BYTES
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, materializing each result before the next stage."""
    docs = Corpus(spark, sf_dir).read("documents")
    with scratch.temporary(spark) as keep:
        for _, stage in STAGES[:-1]:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        _, final_stage = STAGES[-1]
        return keep(final_stage(spark, docs, sf_dir))


def _pack_metadata_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into the `others` struct so operators can't overwrite them."""
    return docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")


def _unpack_metadata_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    text, metadata = col("text"), col("others")
    return packed_df.select(
        *(text if c == "text" else metadata[c].alias(c) for c in original_df.columns)
    )

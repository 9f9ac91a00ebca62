"""Fuzzy matching of names within an edit distance of 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length


def match_within_one_edit(
    words_df: DataFrame, vocabulary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match each `word` to every `known_word` with equal `keys` and Levenshtein `distance` <= 1.

    Uses the symmetric delete algorithm: matching words become equal after deleting at most one
    character from each, so comparing only words that share a deletion variant misses no matches.
    """
    max_length = vocabulary_df.agg(F.max(length("known_word"))).scalar()
    candidates_df = words_df.where(length("word") <= max_length + 1)
    return (
        _hash_deletion_variants(candidates_df, keys, "word")
        .join(
            _hash_deletion_variants(vocabulary_df, keys, "known_word"), [*keys, "form"]
        )
        .selectExpr(
            *keys, "word", "known_word", "levenshtein(word, known_word) AS distance"
        )
        .where("distance <= 1")
        .distinct()
    )


def _hash_deletion_variants(
    df: DataFrame, keys: Sequence[str], word_col: str
) -> DataFrame:
    """Hash each single-character deletion of a word, plus the word itself (position length + 1)."""
    variant_hashes = f"""transform(sequence(1, length({word_col}) + 1),
        cut -> xxhash64(substr({word_col}, 1, cut - 1) || substr({word_col}, cut + 1)))"""
    return df.selectExpr(
        *keys, word_col, f"explode(array_distinct({variant_hashes})) AS form"
    )

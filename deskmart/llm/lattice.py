"""Optimal subword segmentation using built-in Spark SQL functions.

Every substring up to the maximum piece length is joined to the piece table. The matches form the
edges of the word's lattice, and a single higher-order `aggregate` runs Viterbi over them.
"""

from __future__ import annotations

from functools import partial

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    broadcast,
    col,
    collect_list,
    conv,
    element_at,
    exists,
    expr,
    first,
    flatten,
    get,
    greatest,
    ifnull,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from deskmart.llm.frames import let
from deskmart.llm.piece_model import (
    HEAD_BEFORE,
    HEAD_WHILE,
    TAIL_BEFORE,
    TAIL_WHILE,
    PieceModel,
)
from deskmart.operators.projection import with_expensive_columns


def with_best_path_ids(
    words: DataFrame, model: PieceModel, *, keys: list[str]
) -> DataFrame:
    """Add token `ids` for each non-empty `word`. Rows must be unique on `word` and `keys`."""
    piece_table = model.piece_table()
    max_piece_length = pc.max(pc.utf8_length(piece_table["piece"])).as_py()
    pieces = broadcast(words.sparkSession.createDataFrame(piece_table))
    passthrough_cols = [name for name in words.columns if name not in ("word", *keys)]
    edges = (
        words.selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(stop - {max_piece_length}, 0), stop - 1)) AS start",
        )
        .withColumn("piece", expr("substring(word, start + 1, stop - start)"))
        .join(pieces, "piece", "left")
        # Keep out-of-vocabulary characters as edges so that every word has a path.
        .where("id IS NOT NULL OR stop - start = 1")
    )
    weight_fields = ["rank", "history"] if model.is_bpe else ["score"]
    edge_fields = ["stop", "start", "id", *weight_fields]
    # Populate the passthrough columns only on each word's first edge.
    passthrough_exprs = {
        f"_{name}": when(col("stop") == 1, col(name)) for name in passthrough_cols
    }
    lattices = (
        with_expensive_columns(edges, edge=struct(*edge_fields), **passthrough_exprs)
        .groupBy("word", *keys)
        .agg(
            sort_array(collect_list("edge")).alias("edges"),
            *(
                first(f"_{name}", ignorenulls=True).alias(name)
                for name in passthrough_cols
            ),
        )
    )
    indexed_edges = transform(
        "edges",
        lambda edge, index: struct(
            index.alias("number"), *(edge[n].alias(n) for n in edge_fields)
        ),
    )
    ids = let(
        indexed_edges,
        lambda edges: let(_viterbi(edges, model), partial(_backtrack, edges, model)),
    )
    return lattices.withColumn("ids", ids).drop("edges")


def _viterbi(edges: Column, model: PieceModel) -> Column:
    """Return backpointers: for each position, the last edge index of the best path ending there.

    `edges` must be sorted by `stop`, then `start`. For a unigram model, a path's score is the sum
    of its edge scores. For a BPE model, a transition is invalid if its piece would have merged
    with the previous piece, and has zero cost otherwise.
    """

    def make_state(total_score: Column, last_edge: Column) -> Column:
        return struct(total_score.alias("total"), last_edge.alias("last"))

    def relax_unigram_edge(best: Column, edge: Column) -> Column:
        total_score = best[edge["start"]]["total"] + ifnull(edge["score"], lit(0.0))
        updated = array_append(
            F.slice(best, 1, edge["stop"]), make_state(total_score, edge["number"])
        )
        return when(get(best, edge["stop"])["total"] >= total_score, best).otherwise(
            updated
        )

    def relax_bpe_edge(best: Column, edge: Column) -> Column:
        # The single-character edge is tried last, and must be valid if no longer edge ends here.
        needs_check = (edge["stop"] - edge["start"] > 1) & (edge["start"] > 0)
        prev_edge = array(edges[best[edge["start"]]])
        is_invalid = needs_check & exists(
            prev_edge, lambda left: _would_merge(edges, left, edge)
        )
        is_reached = size(best) > edge["stop"]
        return when(is_reached | is_invalid, best).otherwise(
            array_append(best, edge["number"])
        )

    if model.is_bpe:
        return aggregate(edges, array(lit(-1)), relax_bpe_edge)
    return aggregate(edges, array(make_state(lit(0.0), lit(-1))), relax_unigram_edge)[
        "last"
    ]


def _backtrack(edges: Column, model: PieceModel, last_edges: Column) -> Column:
    """Return the token ids on the best path by backtracking from the end of the word."""

    def prepend_previous_edge(path: Column, _: Column) -> Column:
        prev_index = last_edges[edges[path[0]]["start"]]
        return when(prev_index < 0, path).otherwise(array_prepend(path, prev_index))

    def get_token_ids(edge_index: Column) -> Column:
        edge = edges[edge_index]
        return when(edge["id"].isNull(), _fallback_ids(edge, model)).otherwise(
            array(edge["id"])
        )

    path = aggregate(
        last_edges, array(element_at(last_edges, -1)), prepend_previous_edge
    )
    return flatten(transform(path, get_token_ids))


def _would_merge(edges: Column, left: Column, right: Column) -> Column:
    """Check whether BPE would merge across the boundary of two adjacent edges; null means false.

    A merge occurs if some edge spans a suffix of `left` and a prefix of `right` that exist as
    symbols at the same time, and takes priority over the merges that would otherwise consume them.
    Rank ties go to the leftmost merge. Any such edge sorts between `left` and `right`.
    """
    boundary = right["start"]

    def has_merge_priority(candidate: Column) -> Column:
        tail_length = boundary - candidate["start"]
        head_length = candidate["stop"] - boundary
        tail_before, tail_while = (
            _get_merge_event(left, tail_length, field)
            for field in (TAIL_BEFORE, TAIL_WHILE)
        )
        head_before, head_while = (
            _get_merge_event(right, head_length, field)
            for field in (HEAD_BEFORE, HEAD_WHILE)
        )
        return (
            (candidate["start"] < boundary)
            & (candidate["stop"] > boundary)
            & (candidate["start"] >= left["start"])
            & (candidate["rank"] < tail_while)
            & (candidate["rank"] <= head_while)
            & (tail_before <= greatest(head_before, head_while))
            & (head_before < greatest(tail_before, tail_while))
        )

    candidates = F.slice(
        edges, left["number"] + 2, right["number"] - left["number"] - 1
    )
    return exists(candidates, has_merge_priority)


def _get_merge_event(edge: Column, num_chars: Column, field: int) -> Column:
    return get(edge["history"], 4 * num_chars + (field - 4))


def _fallback_ids(edge: Column, model: PieceModel) -> Column:
    """Encode an out-of-vocabulary character with byte fallback if available, else as unknown."""
    byte_ids = model.byte_ids()
    if not byte_ids:
        return array(lit(model.processor().unk_id()))
    id_by_byte = expr(f"array({', '.join(map(str, byte_ids))})")
    hex_bytes = regexp_extract_all(
        F.hex(substring("word", edge["stop"], 1)), lit(".."), 0
    )
    return transform(hex_bytes, lambda byte: id_by_byte[conv(byte, 16, 10).cast("int")])

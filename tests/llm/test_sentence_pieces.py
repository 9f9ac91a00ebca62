from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import lit

from deskmart.llm.corpus import resolve_tokenizer_path
from deskmart.llm.lattice import with_best_path_ids
from deskmart.llm.piece_model import PieceModel
from deskmart.llm.queries import SENTENCEPIECE_MODEL, piece_ids
from deskmart.llm.sentence_pieces import decode, encode
from tests.llm.made_up import (
    awkward,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_checked_rows,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.from_file(resolve_tokenizer_path(SENTENCEPIECE_MODEL))


def test_sample_matches_sentencepiece_and_round_trips(
    spark, sample_tables, sample_texts, model
):
    result = piece_ids(spark, sample_tables).toArrow().sort_by("doc_id").to_pydict()
    assert result["doc_id"] == list(sample_texts) and all(result["round_trip"])
    assert result["ids"] == model.processor().encode(list(sample_texts.values()))


def test_edge_cases_and_random_pieces_match_sentencepiece(spark, model):
    rng = random.Random(0)
    pieces = model.piece_table()["piece"].to_pylist()
    documents = awkward() + [(30, "a▁b"), (31, "x".join(" " * n for n in range(40)))]
    documents += [(100 + n, "".join(rng.choices(pieces, k=100))) for n in range(100)]
    documents += [(200 + n, "".join(rng.choices(" -=*.", k=9)) * n) for n in range(20)]
    documents += [(300 + n, " ".join(char * n for char in "-=*.a_")) for n in range(40)]
    encoded = encode(make_documents_df(spark, documents), model, block_bytes=150_000)
    processor = model.processor()
    expected = sort_rows(
        (doc_id, processor.encode(text or "")) for doc_id, text in documents
    )
    assert collect_checked_rows(encoded, "doc_id", "ids") == expected


def test_oversized_word_is_split_and_round_trips(spark, model):
    text = "éé" * 5000 + "ab" * 50_000
    encoded = encode(make_documents_df(spark, [(1, text)]), model, max_word_bytes=301)
    assert encoded.select(decode("ids", model)).first()[0] == text


def test_oversized_words_match_sentencepiece(spark, model):
    texts = [
        "the" * 3000,
        "a " + "=" * 5001,
        " " * 2001 + "x",
        "ationé" * 999,
        "語龘中" * 700,
    ]
    texts.append(generate_text(900, 3).replace(" ", ""))
    encoded = encode(
        make_documents_df(spark, enumerate(texts)), model, max_word_bytes=101
    )
    assert collect_checked_rows(encoded, "doc_id", "ids") == list(
        enumerate(model.processor().encode(texts))
    )


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]], ids=["none", "empty"])
def test_empty_input_produces_no_tokens(spark, model, documents):
    encoded = encode(make_documents_df(spark, documents), model)
    assert collect_checked_rows(encoded, "doc_id", "ids") == [
        (doc_id, []) for doc_id, _ in documents
    ]


def test_decoding_special_tokens_and_invalid_bytes_matches_sentencepiece(spark, model):
    id_lists = [[], [1, 272, 0, 272, 2], [272, 3 + 0xE8, 272], None]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [row[0] for row in ids_df.select(decode("ids", model)).collect()]
    assert decoded == [*map(model.processor().decode, id_lists[:-1]), None]


def test_best_path_is_optimal_for_unigram_scores(spark, model):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    proto = model_pb2.ModelProto.FromString(model.serialised)
    proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(proto.pieces):
        piece.score = -math.log(10 * piece_id + 10)
    unigram = PieceModel(proto.SerializeToString())
    processor = unigram.processor()

    words = spark.createDataFrame(
        [(f" {word}",) for word in set(generate_text(500, 1).split())], ["word"]
    )
    paths = with_best_path_ids(
        words.withColumn("group", lit(0)), unigram, keys=["group"]
    )
    for row in paths.collect():
        best_score = sum(map(processor.get_score, processor.encode(row.word[1:])))
        assert processor.decode(row.ids) == row.word[1:]
        assert sum(map(processor.get_score, row.ids)) == pytest.approx(best_score)

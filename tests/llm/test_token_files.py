from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from deskmart.llm.corpus import resolve_tokenizer_path
from deskmart.llm.queries import WORD_TOKENIZER, token_file_index
from deskmart.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_documents,
    write_token_files,
)
from tests.llm.made_up import awkward, make_documents_df, sort_rows


def reference_token_ids(tokenizer_name: str, texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def test_token_file_index_matches_reference_tokenizer(
    spark, sample_tables, sample_texts
):
    ids = reference_token_ids(WORD_TOKENIZER, list(sample_texts.values()))
    counts = [len(token_bytes) // 4 for token_bytes in ids]
    expected = list(
        zip(sample_texts, accumulate(counts, initial=0), counts, map(zlib.crc32, ids))
    )
    assert (
        sorted(map(tuple, token_file_index(spark, sample_tables).collect())) == expected
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_token_files(
    large_scale_spark, tmp_path, name
):
    spark, output_dir, (doc_ids, texts) = (
        large_scale_spark,
        f"{tmp_path}/a b",
        zip(*awkward()),
    )
    write_token_files(
        make_documents_df(spark, awkward()),
        output_dir,
        resolve_tokenizer_path(name),
        end_id=1,
        pad_id=7,
        sequence_length=16,
        text_bytes_per_file=250_000,
    )
    stored = sorted(
        read_token_documents(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert sort_rows((row.doc_id, row.ids) for row in stored) == sort_rows(
        zip(doc_ids, reference_token_ids(name, texts))
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]

    files = [
        TokenFile(row.path)
        for row in read_manifest(spark, output_dir).sort("part").collect()
    ]
    assert len(files) > 1
    unpadded = []
    for file in files:
        assert np.shares_memory(file[-1][0], np.frombuffer(file.buffer, np.uint8))
        ids, mask = (
            np.array([np.asarray(seq) for seq in sequences]) for sequences in zip(*file)
        )
        assert ids.shape == mask.shape == (len(file), 16)
        assert mask[:-1].all() and (ids[~mask] == 7).all()
        unpadded.append(ids[mask].astype("<u4").tobytes())
    assert b"".join(unpadded) == b"".join(row.ids for row in stored)


def test_empty_input_writes_no_documents_and_overwrite_raises(spark, tmp_path):
    args = (
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
    )
    write_token_files(*args, end_id=1)
    assert read_token_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args, end_id=1)

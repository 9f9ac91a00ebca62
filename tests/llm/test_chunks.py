from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from deskmart.llm.chunk_dedup import PASSAGE_CHUNKS, remove_repeated_chunks
from deskmart.llm.chunking import Chunker, gear_hashes
from deskmart.llm.fingerprints import (
    NORMALISED_CHUNKS,
    fingerprint_to_hex,
    containment,
    fingerprint,
)
from deskmart.llm.queries import repeated_chunks
from tests.llm.made_up import (
    awkward,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_checked_rows,
)


def split_into_chunks(text: str | None, chunker: Chunker) -> list[bytes]:
    return next(chunker.split([(text or "").encode()]))


def test_gear_hash_matches_rolling_implementation():
    data = generate_text(50, 1).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(gear_hashes(bytes([byte]))[0])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


@pytest.mark.parametrize("chunker", [PASSAGE_CHUNKS, NORMALISED_CHUNKS])
def test_chunking_is_lossless_and_independent_of_batching(chunker):
    texts = [text or "" for _, text in awkward()]
    for text, chunks in zip(texts, chunker.split(text.encode() for text in texts)):
        assert chunks == split_into_chunks(text, chunker)
        assert b"".join(chunks) == text.encode()
        assert all(
            chunker.shortest <= len(chunk) <= chunker.longest for chunk in chunks[:-1]
        )


@pytest.mark.parametrize("chunker", [PASSAGE_CHUNKS, NORMALISED_CHUNKS])
def test_insertion_changes_only_nearby_chunks(chunker):
    text = generate_text(3000, 1)
    edited_chunks = split_into_chunks(f"{text[:200]}inserted{text[200:]}", chunker)
    assert len(set(split_into_chunks(text, chunker)) - set(edited_chunks)) <= 5


def test_normalisation_reduces_chunk_length_variance():
    plain_std, normalised_std = (
        np.std(
            [len(chunk) for chunk in split_into_chunks(generate_text(9000, 1), chunker)]
        )
        for chunker in (PASSAGE_CHUNKS, NORMALISED_CHUNKS)
    )
    assert normalised_std < 0.8 * plain_std


@pytest.mark.parametrize("documents", [awkward(), []], ids=["awkward", "none"])
def test_keeps_each_chunk_only_in_first_document(spark, documents):
    chunked_docs = [
        (doc_id, split_into_chunks(text, PASSAGE_CHUNKS)) for doc_id, text in documents
    ]
    first_doc_ids: dict[bytes, int] = {}
    for doc_id, chunks in sorted(row for row in chunked_docs if row[0] is not None):
        first_doc_ids = dict.fromkeys(chunks, doc_id) | first_doc_ids
    expected = [
        (
            doc_id,
            b"".join(
                chunk for chunk in chunks if doc_id in (None, first_doc_ids.get(chunk))
            ),
        )
        for doc_id, chunks in chunked_docs
    ]
    deduped = remove_repeated_chunks(make_documents_df(spark, documents), min_bytes=1)
    assert collect_checked_rows(deduped, "doc_id", "kept") == sort_rows(expected)


def test_detects_duplicate_fifty_word_passages_at_any_offset(spark):
    originals = [
        (
            n,
            f"{generate_text(30, 1000 + n)} {generate_text(50, n)} {generate_text(9, 2000 + n)}",
        )
        for n in range(200)
    ]
    duplicates = [
        (200 + n, f"{generate_text(n, 3000 + n)}\n{generate_text(50, n)}.")
        for n in range(200)
    ]
    deduped = remove_repeated_chunks(make_documents_df(spark, originals + duplicates))
    assert all(
        (n > 0) == (doc_id >= 200)
        for doc_id, n in collect_checked_rows(deduped, "doc_id", "n_removed")
    )


def test_removes_short_duplicate_only_if_it_spans_whole_document(spark):
    short_text = generate_text(12, 1)
    longer_text = f"{short_text} {generate_text(40, 2)}"
    assert (
        len(short_text.encode()) < 100
        and len(split_into_chunks(short_text, PASSAGE_CHUNKS)) > 1
    )
    documents = [
        (1, short_text),
        (2, short_text),
        (3, longer_text),
        (4, "a"),
        (5, "a"),
        (None, short_text),
    ]
    expected = [(n, b"" if n in (2, 5) else text.encode()) for n, text in documents]
    deduped = remove_repeated_chunks(make_documents_df(spark, documents))
    assert collect_checked_rows(deduped, "doc_id", "kept") == sort_rows(expected)


def test_removes_duplicates_and_preserves_unique_text_in_sample(
    spark, sample_tables, sample_texts
):
    first_doc_ids = {text: doc_id for doc_id, text in reversed(sample_texts.items())}
    rows = repeated_chunks(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in rows) == list(sample_texts)
    for row in rows:
        text = sample_texts[row.doc_id]
        assert (row.text == text) == (row.n_removed == 0)
        assert row.text == "" or first_doc_ids[text] == row.doc_id


def test_containment_weights_shared_chunks_by_length(spark):
    texts = [text for _, text in awkward()]
    pairs = [*zip(texts, texts[1:]), *zip(texts[1:], texts), *zip(texts, texts)]
    expected = []
    for part, whole in pairs:
        part_chunks, whole_chunks = (
            set(split_into_chunks(text, NORMALISED_CHUNKS)) for text in (part, whole)
        )
        shared_bytes = sum(map(len, part_chunks & whole_chunks))
        part_bytes = sum(map(len, part_chunks))
        expected.append(
            (
                shared_bytes / part_bytes if part_bytes else float(not whole_chunks),
                part_chunks == whole_chunks,
            )
        )

    part, whole = fingerprint("part"), fingerprint("whole")
    fingerprints = spark.createDataFrame(pairs, "part string, whole string").select(
        part, whole
    )
    a, b = col("a"), col("b")
    actual = fingerprints.toDF("a", "b").select(
        containment(a, b), fingerprint_to_hex(a) == fingerprint_to_hex(b)
    )
    assert list(map(tuple, actual.collect())) == expected
    assert make_documents_df(spark, []).select(fingerprint()).collect() == []


def test_containment_is_asymmetric_for_quoted_text(spark):
    quoted = generate_text(400, 1)
    texts = spark.createDataFrame(
        [(quoted, f"{generate_text(777, 2)} {quoted} {generate_text(400, 3)}")]
    )
    fingerprints = texts.select(
        fingerprint("_1").alias("part"), fingerprint("_2").alias("whole")
    )
    part = fingerprints["part"]
    whole = fingerprints["whole"]
    part_in_whole, whole_in_part = fingerprints.select(
        containment(part, whole), containment(whole, part)
    ).first()
    assert part_in_whole > 0.9 and 0.2 < whole_in_part < 0.3

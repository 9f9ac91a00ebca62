"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import re
from collections.abc import Sequence

import xxhash

from tests.llm.made_up import Document


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def remove_repeated_spans(documents: Sequence[Document], length: int) -> list[tuple]:
    """Return (doc_id, removed spans, remaining bytes) for each document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    first_doc_ids: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"\1" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
            )
        )
    return results


def simhash(text: str | None) -> int:
    """Return the SimHash fingerprint as an unsigned integer."""
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def connected_components(
    fingerprints: Sequence[tuple[int, int]], radius: int
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component, given (id, fingerprint) pairs."""
    edges = [
        (src, dst)
        for src, src_bits in fingerprints
        for dst, dst_bits in fingerprints
        if (src_bits ^ dst_bits).bit_count() <= radius
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in fingerprints}
    while updates := [
        (src, dst) for src, dst in edges if component_ids[dst] < component_ids[src]
    ]:
        for src, dst in updates:
            component_ids[src] = min(component_ids[src], component_ids[dst])
    return component_ids


def contamination(
    documents: Sequence[Document], items: Sequence[Document]
) -> list[tuple]:
    """Return (doc_id, word count, matched word positions, matched item ids) for each document."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index: dict[tuple[str, ...], set] = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    results = []
    for doc_id, text in documents:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions |= set(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results

"""SentencePiece vocabulary and path scoring data for the segmentation lattice.

A unigram model scores each piece. A BPE model has no such scores, but its encoding is still a best
path: the only one in which no two adjacent pieces would have merged across their boundary
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). This can be checked from the
merge histories of the two pieces, which are precomputed here for the whole vocabulary.

The model's word boundary marker is represented as a space throughout.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from deskmart.llm.arrays import sliding_byte_view, lengths_to_offsets

WORD_BOUNDARY_MARKER = "▁"

# A BPE piece's `history` stores four values per length, describing its prefix (HEAD) and suffix
# (TAIL) of that length. BEFORE is the maximum merge rank before those characters become a single
# symbol. WHILE is the maximum rank from then until that symbol is merged again, or -1 if they
# never form a single symbol.
HEAD_BEFORE, HEAD_WHILE, TAIL_BEFORE, TAIL_WHILE = range(4)
_MAX_RANK = 2**31 - 1

# `normalizer_spec { add_dummy_prefix: false remove_extra_whitespaces: false }` as a protocol
# buffer. Appending it to a serialised model overrides these two settings.
_PRESERVE_WHITESPACE_SPEC = bytes.fromhex("1a04 1800 2000")


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model without user-defined symbols. Size is bounded by the vocabulary."""

    serialised: bytes

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        return cls(Path(path).read_bytes())

    def processor(self) -> SentencePieceProcessor:
        """Create a processor for listing pieces, normalising text and splitting long words."""
        return SentencePieceProcessor(model_proto=self.serialised)

    @cached_property
    def is_bpe(self) -> bool:
        """Whether the scores are negated ranks (BPE) rather than log probabilities (unigram)."""
        return all(score.is_integer() for _, _, score in self._ordinary_pieces())

    def piece_table(self) -> pa.Table:
        """Return each usable `piece` with its `id` and either `score` or `rank` and `history`."""
        ids, pieces, scores = zip(*self._ordinary_pieces())
        columns = {"piece": pieces, "id": pa.array(ids, pa.int32())}
        if not self.is_bpe:
            return pa.table(columns | {"score": scores})
        ranks = np.unique(np.negative(scores), return_inverse=True)[1].astype(np.int32)
        rank_by_piece = dict(zip(pieces, ranks.tolist()))
        histories = [merge_history(piece, rank_by_piece) for piece in pieces]
        columns |= {"rank": ranks, "history": pa.array(histories, pa.list_(pa.int32()))}
        return pa.table(columns).drop_null()

    def byte_ids(self) -> list[int]:
        """Return byte fallback ids indexed by byte value, or an empty list if there are none."""
        processor = self.processor()
        ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if all(map(processor.is_byte, ids)) else []

    def word_borders(self) -> np.ndarray:
        """Return a mask of the byte pairs that no piece spans, indexed as little-endian uint16."""
        is_boundary = np.arange(1 << 16) >> 14 != 0b10
        for _, piece, _ in self._ordinary_pieces():
            is_boundary[sliding_byte_view(piece.encode(), "<u2")] = False
        return is_boundary

    def piece_borders(self, word: bytes) -> np.ndarray:
        """Return the byte offsets in a normalised `word` where both a piece and a character start.

        Splitting at any of these and concatenating the parts' best paths gives the word's best path.
        """
        processor = self._word_processor
        pieces = processor.encode(word, out_type=str)
        byte_lengths = {
            piece: len(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
            for piece in set(pieces)
        }
        byte_lengths |= {
            piece: 1
            for piece in byte_lengths
            if processor.is_byte(processor.piece_to_id(piece))
        }
        char_offsets = np.flatnonzero(np.frombuffer(word, np.uint8) >> 6 != 0b10)
        return np.intersect1d(
            lengths_to_offsets(list(map(byte_lengths.get, pieces))), char_offsets
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id. Control ids map to empty bytes."""
        processor = self.processor()
        surfaces = [b""] * processor.get_piece_size()
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, token_id in enumerate(self.byte_ids()):
            surfaces[token_id] = bytes([byte])
        for token_id, piece, _ in self._ordinary_pieces():
            surfaces[token_id] = piece.encode()
        return surfaces

    @cached_property
    def _word_processor(self) -> SentencePieceProcessor:
        """A processor for words within a text, which must not add or strip whitespace."""
        return SentencePieceProcessor(
            model_proto=self.serialised + _PRESERVE_WHITESPACE_SPEC
        )

    def _ordinary_pieces(self) -> Iterator[tuple[int, str, float]]:
        processor = self.processor()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        for token_id in range(processor.get_piece_size()):
            if not any(check(token_id) for check in special_checks):
                piece = processor.id_to_piece(token_id).replace(
                    WORD_BOUNDARY_MARKER, " "
                )
                yield token_id, piece, processor.get_score(token_id)


def merge_history(piece: str, rank_by_piece: Mapping[str, int]) -> list[int] | None:
    """Return the BPE merge history of `piece`, or None if its characters never merge into it."""
    symbols, max_rank_seen = list(piece), -1
    history = [-1] * (4 * len(piece))
    while True:
        pairs = enumerate(left + right for left, right in pairwise(symbols))
        merges = [
            (rank_by_piece[pair], pos) for pos, pair in pairs if pair in rank_by_piece
        ]
        rank, pos = min(merges, default=(_MAX_RANK, None))
        for symbol, field in ((symbols[0], HEAD_BEFORE), (symbols[-1], TAIL_BEFORE)):
            before_index = 4 * (len(symbol) - 1) + field
            if history[before_index + 1] < 0:
                history[before_index] = max_rank_seen
            history[before_index + 1] = max(history[before_index + 1], rank)
        if pos is None:
            return history if len(symbols) == 1 else None
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        max_rank_seen = max(max_rank_seen, rank)

"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Sequence
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from deskmart.llm.arrays import sliding_byte_view
from deskmart.llm.words import Words

_MAX_CACHED_WORDS = 1_000_000
_WORD_BATCH_SIZE = 512


class Encoder:
    """Encodes UTF-8 texts as token ids, serialized in the narrowest dtype that fits the vocabulary.

    If the tokenizer uses an end-of-word suffix, a word's ids do not depend on its context. Each
    word is then tokenized on first use and cached, which saves most of the encoding time.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core, so tokenizer threads would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        vocab_size = max(vocab.values()) + 1
        self.dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._word_ids: dict[bytes, bytes] = {}
        self._borders = None
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        if suffix and self._whole("a b") == self._whole("a") + self._whole("b"):
            self._borders = self._word_borders()
            self._ends_word = np.zeros(vocab_size, bool)
            self._ends_word[
                [i for token, i in vocab.items() if token.endswith(suffix)]
            ] = True

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text without truncating it or adding special tokens."""
        if self._borders is None:
            return [self._whole(text.decode(errors="replace")) for text in texts]
        words = Words(texts, self._borders)
        cache = self._word_ids
        if len(cache) > _MAX_CACHED_WORDS:
            cache.clear()
        vocab = words.vocabulary.to_numpy(zero_copy_only=False)
        uncached = {
            w: w.decode(errors="replace")
            for w in filterfalse(cache.__contains__, vocab)
        }
        alphabetic_first = sorted(
            uncached, key=lambda word: not uncached[word].strip().isalpha()
        )
        for start in range(0, len(uncached), _WORD_BATCH_SIZE):
            word_batch = alphabetic_first[start : start + _WORD_BATCH_SIZE]
            cache.update(
                zip(word_batch, self._each_word(list(map(uncached.get, word_batch))))
            )
        ids = pa.array(list(map(cache.__getitem__, vocab)), pa.binary())
        return [encoded for batch in words.spelt(ids) for encoded in batch.to_pylist()]

    def _whole(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype).tobytes()

    def _each_word(self, words: list[str]) -> list[bytes]:
        """Return the token ids of each word.

        As a fast path, alphabetic words are encoded as one text and split after end-of-word tokens.
        """
        offsets = ()
        if all(map(str.isalpha, map(str.strip, words))):
            ids = self._whole(" ".join(words))
            is_word_end = self._ends_word[np.frombuffer(ids, self.dtype)]
            offsets = np.flatnonzero(np.append(True, is_word_end))
        if len(offsets) != len(words) + 1:
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, self.dtype).tobytes()
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return [
            ids[start:end]
            for start, end in pairwise((offsets * self.dtype.itemsize).tolist())
        ]

    def _word_borders(self) -> np.ndarray:
        """Build a lookup table of the byte pairs that the tokenizer treats as word boundaries.

        Candidates are positions before whitespace and between a letter and punctuation. One is
        accepted if a letter before it gets the same id as it does at the end of a text.
        """
        is_boundary = np.zeros((256, 256), bool)
        letters = list(string.ascii_letters.encode())
        for delimiter in string.whitespace + string.punctuation:
            if self._whole(f"a{delimiter}b") == self._whole("a") + self._whole(
                f"{delimiter}b"
            ):
                is_boundary[
                    ord(delimiter), slice(None) if delimiter.isspace() else letters
                ] = True
        is_boundary = is_boundary.ravel()
        for token in self._tokenizer.get_added_tokens_decoder().values():
            is_boundary[sliding_byte_view(token.content.encode(), "<u2")] = False
        return is_boundary

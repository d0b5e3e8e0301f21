"""Encode texts with the ``tokenizers`` library, caching results so each distinct word is tokenized only once.

A byte-level tokenizer never merges whitespace with the preceding character, or punctuation with a preceding letter or
digit. Splitting at those boundaries therefore yields the same ids as encoding the whole text, and most segments repeat.
"""

import os
from itertools import pairwise, repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from betaloom.errors import BetaloomError
from betaloom.llm.batches import (
    dictionary_encode_segments,
    flatten_texts,
    lengths_to_offsets,
)
from betaloom.llm.bpe import load_vocabulary

# An encoder clears its cache once the number of cached words or token ids exceeds these limits.
REMEMBERED_WORDS = 500_000
MAX_CACHED_IDS = 8_000_000

# The approximate text length at which the tokenizer is fastest, and the batch size for each tokenizer call.
WORDS_PER_TEXT = 32
TEXTS_PER_CALL = 64

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a whitespace character in any Unicode version."""
    table = np.zeros((256, 256), bool)
    for space in (
        chr(code).encode()
        for code in range(0x3001)
        if chr(code).isspace() or code == 0x180E
    ):
        table[space[-2] if len(space) > 1 else slice(None), space[-1]] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def _is_safe_split(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets that no token can span. All offsets must lie inside the text."""
    second_prev = text[np.maximum(offsets - 2, 0)]
    prev = text[offsets - 1]
    current = text[offsets]
    return (_IS_ASCII_SPACE[current] & ~_WHITESPACE_SUFFIX_TABLE[second_prev, prev]) | (
        _IS_PUNCTUATION[current] & _IS_ALPHANUMERIC[prev]
    )


def _find_split_points(text: bytes) -> np.ndarray:
    offsets = (
        np.flatnonzero(
            np.frombuffer(
                text[1:].translate((_IS_ASCII_SPACE | _IS_PUNCTUATION).tobytes()), bool
            )
        )
        + 1
    )
    return offsets[_is_safe_split(np.frombuffer(text, np.uint8), offsets)]


class TokenizerDefinition(NamedTuple):
    """The contents of a tokenizer file and the byte length of each token, indexed by id."""

    content: str
    token_bytes: np.ndarray


def load_tokenizer_definition(path: str) -> TokenizerDefinition:
    """Load a byte-level BPE ``tokenizers`` file, rejecting it if any token could span a split point."""
    vocabulary = load_vocabulary(path)
    if multiword_tokens := [
        name for name in vocabulary.special if len(_find_split_points(name.encode()))
    ]:
        raise BetaloomError(
            f"{path} has special tokens of several words: {multiword_tokens}"
        )
    return TokenizerDefinition(
        Path(path).read_text(encoding="utf-8"),
        np.array([len(token) for token in vocabulary.tokens]),
    )


class WordEncoder:
    """Batch text encoder that caches word encodings across batches."""

    def __init__(self, definition: TokenizerDefinition):
        # A task has one core. By default the library starts one thread per machine core, each with its own cache.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition.content)
        self.token_bytes = definition.token_bytes
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and the offsets that delimit each text."""
        data, text_offsets = flatten_texts(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_split_points(data)] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words, word_indices = dictionary_encode_segments(data, word_offsets)
        cache_indices = self._places_of(words)
        encodings = self.encodings.take(cache_indices[word_indices])
        return (
            encodings.values.to_numpy(),
            encodings.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.encodings = pa.array([], pa.list_(pa.uint32()))

    def _places_of(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's index in ``encodings``, encoding cache misses first. The words must be distinct."""
        if (
            len(self.places) > REMEMBERED_WORDS
            or len(self.encodings.values) > MAX_CACHED_IDS
        ):
            self._forget()
        keys = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self.places.get, keys, repeat(-1)), np.int32, len(keys)
        )
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[cache_misses] = np.arange(len(cache_misses)) + len(
                self.places
            )
            self.places.update(
                zip(keys[cache_misses], cache_indices[cache_misses].tolist())
            )
            self.encodings = pa.concat_arrays(
                [self.encodings, self._by_library(words.take(cache_misses))]
            )
        return cache_indices

    def _by_library(self, words: pa.StringArray) -> pa.ListArray:
        """Tokenize words concatenated at safe split points, then map the ids back to words by token byte length."""
        data, offsets = flatten_texts(words)
        is_text_start = np.ones(len(offsets), bool)
        is_text_start[1:-1] = ~_is_safe_split(
            np.frombuffer(data, np.uint8), offsets[1:-1]
        )
        is_text_start[::WORDS_PER_TEXT] = True
        texts = [
            data[start:end].decode()
            for start, end in pairwise(offsets[is_text_start].tolist())
        ]
        ids = []
        for batch_start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[batch_start : batch_start + TEXTS_PER_CALL]
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
        ids = np.array(ids, np.uint32)
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets), ids
        )

"""Phrase extraction and hashing for a few megabytes of text within a single task.

Text is split into *clauses* at delimiters. A *phrase* is a word n-gram within one clause.
"""

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from pointsieve.llm.buffers import binary_array, lengths_to_offsets, splitmix64

_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_SPACES = b" \t"

_LETTER, _SPACE, _STOP = range(3)
_BYTE_CLASSES = bytes(
    _STOP if b in _DELIMITERS else _SPACE if b in _SPACES else _LETTER
    for b in range(256)
)
_WORD = b"[^%s]*+" % (_DELIMITERS + _SPACES)


class TextSection:
    """Tokenized ``text`` with A-Z lowercased. Phrases may only start in the first ``own`` bytes."""

    def __init__(self, text: bytes, own: int) -> None:
        byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
        in_word = byte_classes == _LETTER
        bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, ends = bounds[::2], bounds[1::2]
        word_bytes = np.frombuffer(text.lower(), np.uint8)[in_word]
        self.words = binary_array(word_bytes, lengths_to_offsets(ends - starts))
        self.n_words = int(np.searchsorted(starts, own))
        self._continues = np.ones(len(starts) + 1, bool)
        self._continues[
            np.searchsorted(starts, np.flatnonzero(byte_classes == _STOP))
        ] = False

    def levels(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a mask of valid phrase starts and all n-gram hashes, for n from 1 to ``max_words``."""
        keys = word_keys = _hash_words(self.words)
        is_start = np.arange(len(keys)) < self.n_words
        for length in range(1, max_words + 1):
            yield is_start, keys
            if length < max_words:
                is_start = is_start[:-1] & self._continues[length:-1]
                keys = _extend(keys[:-1], word_keys[length:])

    def count(
        self, starts: np.ndarray, length: int
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct phrases at word indices ``starts``, their counts and one start each."""
        words = (self.words.take(starts + offset) for offset in range(length))
        phrases = pc.binary_join_element_wise(*words, b" ").dictionary_encode()
        codes = phrases.indices.to_numpy()
        positions = np.empty(len(phrases.dictionary), np.int64)
        positions[codes] = starts
        return phrases.dictionary, np.bincount(codes), positions


def split_sections(text: bytes, size: int, max_words: int) -> Iterator[TextSection]:
    """Split ``text`` at word boundaries, with enough overlap to complete each section's last phrase."""
    word_pattern = re.compile(_WORD)
    overlap_pattern = re.compile(
        b"(?:[%s]++%s){0,%d}" % (_SPACES, _WORD, max_words - 1)
    )
    start = 0
    while start < len(text):
        end = word_pattern.match(text, start + size).end()
        yield TextSection(
            text[start : overlap_pattern.match(text, end).end()], end - start
        )
        start = end


def hash_phrases(phrases: pa.Array) -> np.ndarray:
    """Hash one or more phrases with the same word count, matching ``TextSection.levels`` keys."""
    words = pc.split_pattern(phrases, b" ").flatten()
    return reduce(_extend, _hash_words(words).reshape(len(phrases), -1).T)


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    keys = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    return keys[encoded.indices.to_numpy()]


def _extend(keys: np.ndarray, word_keys: np.ndarray) -> np.ndarray:
    return splitmix64(keys) + word_keys

"""BPE tokenizers that encode texts of any length in bounded chunks, with exact results."""

import os
import re
import struct
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tokenizers

from pointsieve.llm.buffers import iter_word_chunks
from pointsieve.parameters import require_count

# Column indices of the token table returned by ``_marks``, which has one row per token.
_ID, _START, _END, _OPENS_WORD = range(4)


class Tokenizer:
    """Base tokenizer that encodes long texts in overlapping chunks, without BOS, EOS or padding.

    A token sequence is the BPE encoding of its text if and only if every adjacent pair of tokens is
    the encoding of that pair's text (Berglund and van der Merwe, 2023). So where two overlapping
    chunks have the same tokens at the same offsets, the head of one and the tail of the other
    concatenate to the encoding of the whole. A splice requires ``agreement`` consecutive matching
    tokens with the same word starts, which also rules out a truncated special token or
    pre-tokenizer match.
    """

    agreement = 8

    def __init__(self, chunk_chars: int, overlap: int) -> None:
        self.chunk_chars = chunk_chars
        self.overlap = overlap

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text``, identical to encoding it in a single call."""
        chunk_chars = self.chunk_chars
        while len(text) > chunk_chars:
            if (parts := self._spliced(text, chunk_chars)) is not None:
                return np.concatenate(parts)
            chunk_chars *= 4
        return self._ids(text)

    def encode_bytes(self, text: str) -> bytes:
        """Return the token ids of ``text`` packed as little-endian unsigned 32-bit integers."""
        return self.encode(text).astype("<u4", copy=False).tobytes()

    def _spliced(self, text: str, chunk_chars: int) -> list[np.ndarray] | None:
        """Return the token ids per chunk, or None if no overlap within a chunk gives a match."""
        parts = []
        current_tokens = self._marks(text, 0, chunk_chars)
        for end in range(2 * chunk_chars, len(text) + chunk_chars, chunk_chars):
            overlap, splice = self.overlap, None
            while splice is None:
                if overlap >= len(current_tokens):
                    return None
                next_tokens = self._marks(
                    text, int(current_tokens[-overlap, _START]), end
                )
                splice = self._common_boundary(current_tokens, next_tokens)
                overlap = 2 * overlap + 1
            parts.append(current_tokens[: splice[0], _ID].astype(np.uint32))
            current_tokens = next_tokens[splice[1] :]
        return [*parts, current_tokens[:, _ID].astype(np.uint32)]

    def _common_boundary(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the index in each token table of the midpoint of a matching run, or None."""
        _, *indices = np.intersect1d(
            left[:, _START], right[:, _START], return_indices=True
        )
        for left_idx, right_idx in zip(*indices):
            window = left[left_idx : left_idx + self.agreement]
            if len(window) < self.agreement:
                break
            if np.array_equal(window, right[right_idx : right_idx + self.agreement]):
                return left_idx + self.agreement // 2, right_idx + self.agreement // 2
        return None

    def _ids(self, text: str) -> np.ndarray:
        raise NotImplementedError

    def _marks(self, text: str, start: int, end: int) -> np.ndarray:
        """Return the token table for ``text[start:end]``, with offsets relative to ``text``."""
        raise NotImplementedError


class SentencePieceBpeTokenizer(Tokenizer):
    """BPE tokenizer backed by the ``sentencepiece`` library."""

    def __init__(self, model: bytes, chunk_chars: int, overlap: int) -> None:
        super().__init__(chunk_chars, overlap)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)

    def _ids(self, text: str) -> np.ndarray:
        return self._model.encode_as_numpy(text).astype(np.uint32)

    def _marks(self, text: str, start: int, end: int) -> np.ndarray:
        # SentencePiece prepends a space to its input. A newline separates it from later chunks.
        prefix = "\n" if start else ""
        encoding = self._model.encode_as_offset_mapping(prefix + text[start:end])
        offsets = (
            np.array(encoding["offsets"], np.int64).reshape(-1, 2) + start - len(prefix)
        )
        ids = np.array(encoding["ids"], np.int64)
        return np.column_stack([ids, offsets, np.zeros_like(ids)])[
            offsets[:, 0] >= start
        ]


class HuggingFaceTokenizer(Tokenizer):
    """BPE tokenizer backed by the Hugging Face ``tokenizers`` library."""

    def __init__(self, model: bytes, chunk_chars: int, overlap: int) -> None:
        super().__init__(chunk_chars, overlap)
        self._model = tokenizers.Tokenizer.from_buffer(model)
        self._model.no_truncation()
        self._model.no_padding()
        self._merges = self._model.model
        added_tokens = self._model.get_added_tokens_decoder().values()
        self.agreement += max(
            (len(token.content.encode()) for token in added_tokens), default=0
        )

    def merge(self, word: str) -> list[int]:
        """Return the token ids of a word that needs no normalisation or pre-tokenization."""
        return [token.id for token in self._merges.tokenize(word)]

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._model.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

    def _marks(self, text: str, start: int, end: int) -> np.ndarray:
        encoding = self._model.encode(text[start:end], add_special_tokens=False)
        offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2) + start
        is_word_start = np.diff(np.array(encoding.word_ids, np.int64), prepend=-1) != 0
        return np.column_stack(
            [np.array(encoding.ids, np.int64), offsets, is_word_start]
        )


class WordTokenCache(dict):
    """Cache of packed token ids by word, so that the tokenizer only runs on cache misses.

    Only valid for tokenizers that drop whitespace, lowercase, and split letters from punctuation.
    It stores the first ``most_words`` short words seen, which include nearly all frequent ones.
    """

    _PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
    _PROBE = " It's  THE end,\n\tof 12 Éclairs!! and qwzrtx (lines). "
    _LONGEST = 32

    def __init__(self, tokenizer: HuggingFaceTokenizer, most_words: int) -> None:
        self._tokenizer = tokenizer
        self._most_words = most_words

    @classmethod
    def suits(cls, tokenizer: Tokenizer) -> bool:
        """Return whether ``tokenizer`` meets the cache's assumptions, checked on a probe text."""
        if not isinstance(tokenizer, HuggingFaceTokenizer):
            return False
        return cls(tokenizer, 0).encode_bytes(cls._PROBE) == tokenizer.encode_bytes(
            cls._PROBE
        )

    def encode_bytes(self, text: str) -> bytes:
        """Return the same result as the tokenizer's ``encode_bytes``, using the cache."""
        chunks = iter_word_chunks(text.encode())
        return b"".join(b"".join(map(self.__getitem__, words)) for words in chunks)

    def __missing__(self, word: bytes) -> bytes:
        plain_match = self._PLAIN.fullmatch(text := word.decode())
        if plain_match and (lowercased := plain_match[1].lower()) != text:
            ids = self[lowercased.encode()] + self[plain_match[2].encode()]
        elif plain_match and word.isascii() and len(word) <= self._LONGEST:
            merged_ids = self._tokenizer.merge(text)
            ids = struct.pack(f"<{len(merged_ids)}I", *merged_ids)
        else:
            ids = self._tokenizer.encode_bytes(text)
        if len(self) < self._most_words and len(word) <= self._LONGEST:
            self[word] = ids
        return ids


class TokenizerFile(NamedTuple):
    """Contents of a tokenizer file, small enough (a few megabytes) to broadcast to executors."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a ``.model`` or ``.json`` file from ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(
            os.environ.get("TOKENIZER_DIR", "") if folder is None else folder, name
        )
        if path.suffix not in (".model", ".json"):
            raise ValueError(f"a tokenizer file ends in .model or .json, got {name!r}")
        return cls(path.suffix, path.read_bytes())

    def open(self, chunk_chars: int = 32_768, overlap: int = 64) -> Tokenizer:
        """Create a tokenizer with chunks of ``chunk_chars`` that overlap by ``overlap`` tokens."""
        require_count("chunk_chars", chunk_chars, 1)
        require_count("overlap", overlap, 1)
        tokenizer_cls = (
            SentencePieceBpeTokenizer
            if self.suffix == ".model"
            else HuggingFaceTokenizer
        )
        return tokenizer_cls(self.content, chunk_chars, overlap)

"""Flat array representations of the characters and words in a batch of texts."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import lengths_to_offsets

# Character classes. Word characters are DIGIT and above; letters are LOWER and above.
SPACE, BREAK, PUNCTUATION, SYMBOL, DIGIT, MARK, LOWER, UPPER, IDEOGRAPH = range(9)
N_CHAR_CLASSES = IDEOGRAPH + 1

_LETTER_CODE_POINT_LIMIT = 0x33480
_HASH_BASE = 0x9E3779B97F4A7C15


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if char.isspace():
        return BREAK if char in "\r\n" else SPACE
    if category == "Lo" and unicodedata.east_asian_width(char) == "W":
        return (
            LOWER if "가" <= char <= "힣" else IDEOGRAPH
        )  # Hangul is space-delimited.
    if category[0] == "L":
        return UPPER if category in ("Lu", "Lt") else LOWER
    if category[0] == "P" and char not in "#%&*@_/\\{}[]":
        return PUNCTUATION
    return DIGIT if category[0] == "N" else MARK if category[0] == "M" else SYMBOL


_CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(_LETTER_CODE_POINT_LIMIT + 1)],
    np.uint8,
)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 mixing function and the given seed."""
    values = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * _HASH_BASE % 2**64
    )
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SpanHasher:
    """Hashes any span of a sequence in constant time, using polynomial prefix sums."""

    def __init__(self, symbols: np.ndarray) -> None:
        powers = np.full(len(symbols) + 1, _HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(powers), np.uint64)
        np.cumsum(symbols * powers[:-1], out=self._sums[1:])
        self._rest = powers[::-1]
        self._unit = np.uint64(pow(_HASH_BASE, -len(powers), 2**64))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._rest[starts] * self._unit


class Characters:
    """Concatenated texts, each padded with a leading and a trailing space.

    ``offsets`` delimit the padded texts within ``joined`` and its code points, ``codes``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.joined = "".join(f" {text} " for text in texts.to_pylist())
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        self.kinds = _CHAR_CLASSES.take(self.codes, mode="clip")
        self.offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 2)


class Words:
    """The lower-cased words in a batch of texts: runs of letters and digits, and single ideographs.

    ``starts`` and ``ends`` are indices into ``characters``, ``owners`` holds the index of each
    word's text, and ``offsets`` delimit each text's words.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.characters = Characters(pc.utf8_lower(texts))
        is_word_char = self.characters.kinds >= DIGIT
        is_joinable = is_word_char & (self.characters.kinds != IDEOGRAPH)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self.starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        self.offsets = np.searchsorted(self.starts, self.characters.offsets)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hash_span = SpanHasher(self.characters.codes)
        self.hashes = splitmix64(self.hash_span(self.starts, self.ends))

    def spelt(self, first: int, stop: int) -> list[str]:
        """Return the words in the index range ``[first, stop)`` as strings."""
        spans = zip(self.starts[first:stop].tolist(), self.ends[first:stop].tolist())
        return [self.characters.joined[start:end] for start, end in spans]

    def span_in_text(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based start and end character offsets of word ranges in their texts."""
        text_starts = self.characters.offsets[self.owners[first]] + 1
        return self.starts[first] - text_starts, self.ends[last] - text_starts

    def neighbours(self, offset: int) -> np.ndarray:
        """Return the hash of the word at ``offset`` from each word, or 0 if outside its text."""
        indices = np.arange(len(self.hashes)) + offset
        in_bounds = (indices >= self.offsets[self.owners]) & (
            indices < self.offsets[self.owners + 1]
        )
        return self.hashes[np.where(in_bounds, indices, 0)] * in_bounds


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened tokens and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    return tokens.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )

"""Vectorized tokenization and hashing of words and n-grams."""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

_SPACE = 0x20
_BYTES = [bytes([code]) for code in range(256)]

# Translation tables that map word delimiters to a space. Lowercasing applies to ASCII only.
WHITESPACE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
WHITESPACE_LOWERCASE_TABLE = WHITESPACE_TABLE.lower()
PUNCTUATION_LOWERCASE_TABLE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte for byte in _BYTES
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def iter_ngram_hashes(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams starting at each position, for n = 1, 2, 3, ...

    The yielded array is updated in place. Hashes of n-grams that run past the end are invalid.
    """
    ngram_hashes, shifted = hashes.copy(), hashes
    while True:
        yield ngram_hashes
        shifted = shifted[1:]
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes[: len(shifted)] += shifted


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed across the whole batch.

    The per-word arrays are ``hashes``, ``owners`` (index of the containing text), ``positions``
    (index within that text) and ``remaining`` (words left in the text, including this one). Text
    ``i`` has ``counts[i]`` words, starting at index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.buffer = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        self.bytes = np.frombuffer(self.buffer, np.uint8)
        is_word_byte = self.bytes != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        self._continuations: np.ndarray | None = None

        self.bounds = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(encoded)), self.counts)
        self.positions = np.arange(len(self.starts)) - np.repeat(
            self.bounds[:-1], self.counts
        )
        self.remaining = np.repeat(self.counts, self.counts) - self.positions
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        u64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes = mix64(hashes + lengths.astype(np.uint64))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            chunk = (
                u64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[bytes_left > 8]
        for word_index in pending:
            digest = blake2b(self.phrase(word_index, 1), digest_size=8).digest()
            hashes[word_index] = int.from_bytes(digest, "little")
        return hashes

    def phrase(self, start: int, count: int) -> bytes:
        """Return ``count`` words starting at index ``start``, joined by single spaces."""
        return b" ".join(
            self.buffer[self.starts[start] : self.ends[start + count - 1]].split()
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text, modulo 2**64."""
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, dtype=np.uint64, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.bounds])

    def span(
        self, text_index: int, start_word: int, end_word: int
    ) -> tuple[int, int, int, int]:
        """Return a word range's start and end within a text, in code points and then in words."""
        if self._continuations is None:
            self._continuations = np.flatnonzero(self.bytes & 0xC0 == 0x80)
        first = self.bounds[text_index] + start_word
        last = self.bounds[text_index] + end_word - 1
        offsets = np.array(
            [self._text_starts[text_index], self.starts[first], self.ends[last]]
        )
        text_start, start, end = (
            offsets - np.searchsorted(self._continuations, offsets)
        ).tolist()
        return start - text_start, end - text_start, start_word, end_word

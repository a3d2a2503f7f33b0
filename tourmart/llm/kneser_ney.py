"""Interpolated Kneser-Ney character n-gram models, stored as sorted hash arrays."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tourmart.llm.words import GOLDEN_GAMMA

# In every language, unigrams back off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 1 << 12
_SPACE = np.uint32(ord(" "))


def build_word_character_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, of letters and combining marks."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LM" for category in categories), bool)


@dataclass(frozen=True)
class Grams:
    """Character n-grams for a batch of texts, one ending at each letter and after each word.

    ``distinct`` has one row of code points per unique n-gram. ``codes`` holds the row index of each
    occurrence, in text order, and ``lengths`` holds the number of occurrences in each text.
    """

    distinct: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int, word_char_mask: np.ndarray) -> "Grams":
        """Extract lowercase n-grams from non-null texts, collapsing separators to one space."""
        padded = [
            f"{' ' * (order - 1)}{text} " for text in pc.utf8_lower(texts).to_pylist()
        ]
        starts = np.cumsum([0, *map(len, padded[:-1])])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        is_word_char = word_char_mask[code_points]
        is_ngram_end = is_word_char.copy()
        is_ngram_end[1:] |= is_word_char[:-1]
        keep_mask = is_ngram_end.copy()
        keep_mask[(starts[:, None] + np.arange(order - 1)).ravel()] = True
        keep_mask[-1] = True

        windows = sliding_window_view(
            np.where(is_word_char, code_points, _SPACE)[keep_mask], order
        )
        window_indices = np.flatnonzero(is_ngram_end[keep_mask][order - 1 :])
        encoded = pa.array(_hash_rows(windows)[window_indices]).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        unique_indices = np.empty(len(encoded.dictionary), np.intp)
        unique_indices[codes] = window_indices
        return cls(
            windows[unique_indices],
            codes,
            np.add.reduceat(is_ngram_end, starts, dtype=np.int64),
        )

    def mean_per_text(self, values: np.ndarray) -> np.ndarray:
        """Average ``values`` (one per distinct n-gram) over each text; 0 if it has no n-grams."""
        means = np.zeros(len(self.lengths))
        has_ngrams = self.lengths > 0
        starts = (np.cumsum(self.lengths) - self.lengths)[has_ngrams]
        means[has_ngrams] = (
            np.add.reduceat(values[self.codes], starts) / self.lengths[has_ngrams]
        )
        return means


# Sorted hashes and their corresponding values.
NgramTable = tuple[np.ndarray, np.ndarray]
# One entry per order, starting at 1: discounted n-gram probabilities and context backoff weights.
Model = list[tuple[NgramTable, NgramTable]]


def estimate(ngrams: np.ndarray, counts: np.ndarray) -> Model:
    """Fit a model to distinct n-grams of the highest order, given as rows of code points.

    Lower orders use continuation counts (distinct preceding characters) instead of raw counts.
    """
    model = []
    while ngrams.shape[1]:
        num_singletons = np.sum(counts == 1)
        num_doubletons = np.sum(counts == 2)
        discount = np.clip(
            num_singletons / max(num_singletons + 2 * num_doubletons, 1), 0.25, 0.9
        )
        contexts, context_indices = np.unique(
            _hash_rows(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_indices, counts)
        hashes = _hash_rows(ngrams)
        sort_indices = np.argsort(hashes)
        discounted_probs = (
            hashes[sort_indices],
            ((counts - discount) / totals[context_indices])[sort_indices],
        )
        model.append(
            (
                discounted_probs,
                (contexts, discount * np.bincount(context_indices) / totals),
            )
        )

        suffixes = ngrams[:, 1:]
        _, unique_indices, counts = np.unique(
            _hash_rows(suffixes), return_index=True, return_counts=True
        )
        ngrams = suffixes[unique_indices]
    return model[::-1]


def surprisal(model: Model, ngrams: np.ndarray) -> np.ndarray:
    """Return the surprisal, in bits, of each n-gram's last character given its context."""
    probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
    for order, (discounted_probs, backoff_weights) in enumerate(model, start=1):
        suffixes = ngrams[:, -order:]
        probability *= _look_up(backoff_weights, suffixes[:, :-1], missing=1.0)
        probability += _look_up(discounted_probs, suffixes, missing=0.0)
    return -np.log2(probability)


def _look_up(table: NgramTable, rows: np.ndarray, missing: float) -> np.ndarray:
    (keys, values), hashes = table, _hash_rows(rows)
    indices = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[indices] == hashes, values[indices], missing)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes

"""Interpolated Kneser-Ney models of character 4-grams (Chen and Goodman, 1998), stored in sorted hash arrays.

Each character is a 16-bit symbol, and an n-gram is packed into one integer with its first symbol in the lowest bits.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

ORDER = 4
_BITS_PER_SYMBOL = 16
_SEPARATOR_SYMBOL = ord(" ")

# Multiplying by an odd number permutes the 64-bit integers, so n-gram hashes never collide.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _encode_char(char: str) -> int:
    """Encode a letter or mark as its lowercase code point, and any other character as the separator.

    Code points beyond 16 bits are mapped into the surrogate range, where they may collide.
    """
    if unicodedata.category(char)[0] not in "LM":
        return _SEPARATOR_SYMBOL
    code_point = ord(char.lower()[0])
    return (
        code_point if code_point < 2**_BITS_PER_SYMBOL else 0xD800 + code_point % 0x800
    )


def ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of each text, and the number of n-grams per text.

    Digits, punctuation and whitespace say little about a language, so each run of them collapses to one separator.
    """
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    alphabet = np.flatnonzero(np.bincount(code_points))
    symbol_table = np.zeros(alphabet[-1] + 1, "<u2")
    symbol_table[alphabet] = [_encode_char(chr(code_point)) for code_point in alphabet]
    symbols = symbol_table[code_points]

    is_letter = symbols != _SEPARATOR_SYMBOL
    keep_mask = is_letter | np.roll(is_letter, 1)
    lengths = np.add.reduceat(
        keep_mask,
        np.cumsum([0, *(len(text) + 1 for text in texts[:-1])]),
        dtype=np.int64,
    )
    padded = np.concatenate(
        [np.full(ORDER, _SEPARATOR_SYMBOL, "<u2"), symbols[keep_mask]]
    )
    grams = np.ndarray(len(padded) - ORDER + 1, "<u8", padded, strides=padded.strides)[
        1:
    ].copy()

    # Each text starts after a separator. Mask earlier symbols so no context leaks from the previous text.
    starts = np.cumsum(lengths) - lengths
    for offset in range(ORDER - 2):
        grams[starts[lengths > offset] + offset] &= ~np.uint64(
            2 ** (_BITS_PER_SYMBOL * (ORDER - 2 - offset)) - 1
        )
    return grams, lengths


def _extract_context(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64(2 ** (_BITS_PER_SYMBOL * (order - 1)) - 1)


@dataclass(frozen=True)
class HashArray:
    """Lookup table from n-grams to floats, using binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build the table from one or more distinct ``grams`` and their ``values``."""
        sort_idx = np.argsort(grams * _HASH_MULTIPLIER)
        return cls(
            grams[sort_idx] * _HASH_MULTIPLIER, values[sort_idx].astype(np.float32)
        )

    def get(self, grams: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each of ``grams``, or ``default`` where it is missing."""
        query_hashes = grams * _HASH_MULTIPLIER
        indices = np.minimum(
            np.searchsorted(self.hashes, query_hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], default
        )


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and per-context backoff weights for each order, starting with unigrams."""

    orders: tuple[tuple[HashArray, HashArray], ...]

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> "KneserNey":
        """Build a model from distinct ``grams`` and their ``counts``. Lower orders use continuation counts."""
        orders = []
        for order in range(ORDER, 0, -1):
            singletons = np.count_nonzero(counts == 1)
            doubletons = np.count_nonzero(counts == 2)
            discount = (
                singletons / (singletons + 2 * doubletons)
                if singletons and doubletons
                else 0.75
            )
            contexts, context_idx = np.unique(
                _extract_context(grams, order), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs = HashArray.of(
                grams, (counts - discount) / totals[context_idx]
            )
            orders.append(
                (
                    discounted_probs,
                    HashArray.of(
                        contexts, discount * np.bincount(context_idx) / totals
                    ),
                )
            )
            grams, counts = np.unique(
                grams >> np.uint64(_BITS_PER_SYMBOL), return_counts=True
            )
        return cls(tuple(reversed(orders)))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of the last symbol of each n-gram."""
        probs = np.full(len(grams), 2.0**-_BITS_PER_SYMBOL)
        for order, (discounted_probs, backoffs) in enumerate(self.orders, start=1):
            suffixes = grams >> np.uint64(_BITS_PER_SYMBOL * (ORDER - order))
            probs = (
                discounted_probs.get(suffixes, 0.0)
                + backoffs.get(_extract_context(suffixes, order), 1.0) * probs
            )
        return -np.log2(probs)

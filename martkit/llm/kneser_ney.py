"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored as sorted hash arrays.

Letters are lowercased and combining marks are kept. Any run of other characters becomes one GAP.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martkit.llm.buffers import WINDOW_BYTES, Texts, all_unicode_characters

BEGIN, GAP = 1, 2

# Approximate number of Unicode letters; the base distribution is uniform over them.
ALPHABET_SIZE = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Schema of a serialized model, with one row per n-gram order.
MODEL_COLUMNS = """
    order int, gram_hashes array<bigint>, shares array<float>,
    context_hashes array<bigint>, leftovers array<float>"""
_STORED_ARRAYS = (("gram_hashes", "shares"), ("context_hashes", "leftovers"))


@dataclass(frozen=True)
class NGrams:
    """Dictionary-encoded n-grams for one window of texts: n-gram n is `distinct[which[n]]`.

    The n-grams of text `first_row + t` span `bounds[t]` to `bounds[t + 1]`.
    """

    distinct: np.ndarray
    which: np.ndarray
    first_row: int
    bounds: np.ndarray


def ngrams(
    texts: Texts, order: int, window_bytes: int = WINDOW_BYTES
) -> Iterator[NGrams]:
    """Yield each window's n-grams, one per symbol, left-padding every text with BEGIN."""
    context = np.full(order - 1, BEGIN, np.uint32)
    for window in texts.windows(window_bytes):
        pad_positions = window.text_starts.repeat(order - 1)
        symbols = np.insert(
            _build_symbol_table()[window.code_points], pad_positions, BEGIN
        )
        previous = np.append(context[-1], symbols[:-1])
        symbols = np.append(context, symbols[(symbols != GAP) | (previous > GAP)])
        if len(symbols) < order:
            continue
        grams = np.lib.stride_tricks.sliding_window_view(symbols, order)
        is_padding = grams[:, -1] == BEGIN
        valid_rows = np.flatnonzero(~is_padding)
        encoded = pa.array(_hash_ngrams(grams)[valid_rows]).dictionary_encode()
        indices = encoded.indices.to_numpy()
        distinct_rows = np.empty(len(encoded.dictionary), np.int64)
        distinct_rows[indices] = valid_rows
        starts = np.searchsorted(valid_rows, np.flatnonzero(is_padding)[:: order - 1])
        carryover_start = [0] if window.first_row else []
        bounds = np.array([*carryover_start, *starts, len(valid_rows)])
        yield NGrams(
            grams[distinct_rows],
            indices,
            window.first_row - len(carryover_start),
            bounds,
        )
        context = symbols[1 - order :]


def is_letter(symbols: np.ndarray) -> np.ndarray:
    """Return a mask that is true for letters and false for marks, gaps and padding."""
    return _build_letter_mask()[symbols]


@dataclass(frozen=True)
class _HashArray:
    """A lookup table keyed by symbol sequence, stored as sorted 64-bit hashes and their values."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up `hashes` by binary search, returning `default` for missing keys."""
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities (`shares`) and backoff weights (`leftovers`) per order, from 1."""

    shares: list[_HashArray]
    leftovers: list[_HashArray]

    @classmethod
    def estimate(cls, grams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit a model to the distinct highest-order n-grams and their counts."""
        probs, backoffs = [], []
        while grams.shape[1]:
            _, first, inverse = np.unique(
                _hash_ngrams(grams), return_index=True, return_inverse=True
            )
            grams = grams[first]
            counts = np.bincount(inverse, counts)
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            prob, backoff = _estimate_order(grams, counts, _estimate_discount(n1, n2))
            probs.insert(0, prob)
            backoffs.insert(0, backoff)
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            grams, counts = grams[:, 1:], np.ones(len(grams))
        return cls(probs, backoffs)

    @classmethod
    def from_table(cls, table: pa.Table) -> "CharacterModel":
        """Deserialize a model from a MODEL_COLUMNS table, regardless of row order."""
        table = table.sort_by("order")

        def read_arrays(hash_col: str, value_col: str) -> list[_HashArray]:
            return [
                _HashArray(
                    keys.values.to_numpy().view(np.uint64), weights.values.to_numpy()
                )
                for keys, weights in zip(table[hash_col], table[value_col])
            ]

        return cls(*[read_arrays(*names) for names in _STORED_ARRAYS])

    def extended(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        n1: int,
        n2: int,
    ) -> "CharacterModel":
        """Return the model extended by one order, pruned to the distinct `grams`.

        The other statistics must be computed before pruning: `totals` holds each n-gram's context
        count, and `n1` and `n2` count the n-grams seen once and twice. Pruned mass backs off.
        """
        if not len(grams):
            return self
        prob, backoff = _estimate_order(
            grams, counts, _estimate_discount(n1, n2), totals
        )
        return CharacterModel([*self.shares, prob], [*self.leftovers, backoff])

    def to_table(self) -> pa.Table:
        """Serialize the model to a table with the MODEL_COLUMNS schema."""
        columns = {"order": pa.array(range(1, len(self.shares) + 1), pa.int32())}
        for (hash_col, value_col), arrays in zip(
            _STORED_ARRAYS, (self.shares, self.leftovers)
        ):
            columns[hash_col] = [array.hashes.view(np.int64) for array in arrays]
            columns[value_col] = [array.values for array in arrays]
        return pa.table(columns)

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        probability = np.full(len(grams), 1 / ALPHABET_SIZE)
        for order, (probs, backoffs) in enumerate(zip(self.shares, self.leftovers), 1):
            context = _hash_ngrams(grams[:, -order:-1])
            discounted_prob = probs.get(context * _HASH_MULTIPLIER + grams[:, -1], 0.0)
            probability = discounted_prob + backoffs.get(context, 1.0) * probability
        return probability


def _estimate_discount(n1: int, n2: int) -> float:
    return (n1 + 1) / (n1 + 2 * n2 + 2)


def _estimate_order(
    grams: np.ndarray,
    counts: np.ndarray,
    discount: float,
    totals: np.ndarray | None = None,
) -> tuple[_HashArray, _HashArray]:
    """Estimate one order's probabilities and backoff weights. Pass `totals` if it is pruned."""
    context_hashes, first, context_ids = np.unique(
        _hash_ngrams(grams[:, :-1]), return_index=True, return_inverse=True
    )
    stored_totals = np.bincount(context_ids, counts)
    full_totals = stored_totals if totals is None else totals[first]
    probs = (counts - discount) / full_totals[context_ids]
    backoffs = (
        discount * np.bincount(context_ids) + (full_totals - stored_totals)
    ) / full_totals
    hashes, inverse = np.unique(_hash_ngrams(grams), return_inverse=True)
    return (
        _HashArray(hashes, np.bincount(inverse, probs).astype(np.float32)),
        _HashArray(context_hashes, backoffs.astype(np.float32)),
    )


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(grams), np.uint64)
    for symbols in grams.T:
        hashes *= _HASH_MULTIPLIER
        hashes += symbols
    return hashes


@cache
def _build_letter_mask() -> np.ndarray:
    return pc.utf8_is_alpha(all_unicode_characters()).to_numpy(zero_copy_only=False)


@cache
def _build_symbol_table() -> np.ndarray:
    """Build the lookup table from code point to normalized symbol."""
    alphabet = all_unicode_characters()
    lowercase = np.concatenate(
        [window.code_points for window in Texts.of(pc.utf8_lower(alphabet)).windows()]
    )
    symbols = np.where(_build_letter_mask(), lowercase, GAP).astype(np.uint32)
    is_printable = pc.utf8_is_printable(alphabet).to_numpy(zero_copy_only=False)
    non_letters = np.flatnonzero(is_printable & ~_build_letter_mask()).tolist()
    marks = [cp for cp in non_letters if unicodedata.category(chr(cp)).startswith("M")]
    symbols[marks] = marks
    return symbols

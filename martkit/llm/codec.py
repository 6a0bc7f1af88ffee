"""Batch BPE encoding and decoding with a vocabulary whose merge ranks are also its token ids.

The pre-tokeniser splits a batch into pieces that share one buffer. Each distinct piece is merged
once and cached, and Arrow gathers the ids. Decoding gathers the token bytes and splits them at the
text offsets.
"""

from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martkit.llm.buffers import Texts, sizes_to_offsets
from martkit.llm.pretokenizer import piece_bounds
from martkit.llm.vocabulary import Vocabulary

TOKEN_ID = np.dtype("<u4")

_CACHED_BYTES = 1 << 21
_SHORT_PIECE_BYTES = 64
_MERGED_AT_ONCE = 1 << 12
_NO_MERGE = 2**31 - 1


def pack_token_ids(ids: np.ndarray, splits: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive `splits` into binary values using the TOKEN_ID dtype."""
    offsets = splits * TOKEN_ID.itemsize
    return Texts(ids.astype(TOKEN_ID, copy=False).view(np.uint8), offsets).slices(
        offsets
    )


def _build_pair_table(ids: Mapping[bytes, int]) -> np.ndarray:
    """Build a sorted table of mergeable id pairs and their ranks, ending with a search sentinel."""
    merges = (
        (ids[token[:split]] << 32 | ids[token[split:]], rank)
        for token, rank in ids.items()
        for split in range(1, len(token))
        if token[:split] in ids and token[split:] in ids
    )
    pairs = np.append(
        np.fromiter(merges, (np.int64, 2)), [(2**63 - 1, _NO_MERGE)], axis=0
    )
    return pairs[np.argsort(pairs[:, 0])].T.copy()


class Codec:
    """BPE encoder and decoder with vocabulary lookup tables and a cache of merged pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        tokens = [b""] * (max(vocabulary.ids.values()) + 2)
        for token, token_id in vocabulary.ids.items():
            tokens[token_id] = token
        self._spell = tokens.__getitem__
        self._tokens = pa.array(tokens, pa.large_binary())
        self._lengths = np.array([*map(len, tokens)], np.int32)
        self._pairs, self._pair_ranks = _build_pair_table(vocabulary.ids)
        self._cached_pieces = self._cached_ids = pa.array([], pa.large_binary())

    def encode(self, texts: Texts) -> np.ndarray:
        """Encode `texts` into one flat array of token ids."""
        chunks = [np.empty(0, np.uint8)]
        for bounds in piece_bounds(texts):
            pieces = texts.slices(bounds).dictionary_encode()
            chunks.append(
                Texts.of(
                    self._through_cache(pieces.dictionary).take(pieces.indices)
                ).data
            )
        return np.concatenate(chunks).view(TOKEN_ID)

    def positions(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's start byte offset, followed by the last token's end offset."""
        lengths = self._lengths.take(ids, mode="clip")
        if (is_unknown := (lengths == 0) | (ids < 0)).any():
            raise ValueError(f"token id {ids[is_unknown][0]} is not in the vocabulary")
        return sizes_to_offsets(lengths)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode `ids` to bytes and split the result into texts at the byte `offsets`."""
        return Texts.of(self._tokens.take(ids)).slices(offsets).cast(pa.binary())

    def _through_cache(self, pieces: pa.Array) -> pa.Array:
        """Return packed ids for distinct `pieces` via a FIFO cache of _CACHED_BYTES of pieces."""
        hits = (
            pc.index_in(self._cached_pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(pieces), -1)
        cache_idx[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        is_short = pc.binary_length(pieces).to_numpy() <= _SHORT_PIECE_BYTES
        short_idx, long_idx = (
            np.flatnonzero((cache_idx < 0) & mask) for mask in (is_short, ~is_short)
        )
        miss_idx = np.append(short_idx, long_idx)
        cache_idx[miss_idx] = len(hits) + np.arange(len(miss_idx))
        merged = [
            self._merge_short(pieces.take(short_idx)),
            pa.array(
                [*map(self._merge_long, pieces.take(long_idx).to_pylist())],
                pa.large_binary(),
            ),
        ]
        all_pieces = pa.concat_arrays([self._cached_pieces, pieces.take(miss_idx)])
        all_ids = pa.concat_arrays([self._cached_ids, *merged])
        offsets = Texts.of(all_pieces).offsets
        evict_count = np.searchsorted(offsets, offsets[-1] - _CACHED_BYTES)
        self._cached_pieces, self._cached_ids = (
            all_pieces[evict_count:],
            all_ids[evict_count:],
        )
        return all_ids.take(cache_idx)

    def _merge_short(self, pieces: pa.Array) -> pa.Array:
        """Apply vectorised BPE: each iteration merges the lowest-ranked pair in every piece."""
        flat = Texts.of(pieces)
        ids = np.array(self._vocabulary.byte_ids)[flat.data]
        ranks = self._ranks(ids, np.roll(ids, -1))
        ranks[flat.offsets[1:] - 1] = _NO_MERGE
        # A piece already in the vocabulary maps directly to its id, even if no merges produce it.
        vocab_ids = pc.index_in(pieces, value_set=self._tokens).fill_null(-1).to_numpy()
        sizes = np.diff(flat.offsets)
        in_vocab = vocab_ids >= 0
        ids[in_vocab.repeat(sizes)] = -1
        ids[flat.offsets[:-1][in_vocab]] = vocab_ids[in_vocab]

        active = np.flatnonzero(~in_vocab.repeat(sizes))
        sizes = sizes[~in_vocab]
        while len(active):
            bounds = sizes_to_offsets(sizes)
            best_pairs = np.minimum.reduceat(
                ranks[active] << 32 | np.arange(len(active)), bounds[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            idx = best_pairs[can_merge] & 0xFFFFFFFF
            ids[active[idx]], ids[active[idx + 1]] = ranks[active[idx]], -1
            ranks[active[idx]] = _NO_MERGE
            with_prev = idx[idx > bounds[:-1][can_merge]]
            with_next = idx[idx + 2 < bounds[1:][can_merge]]
            for left, right in ((with_prev - 1, with_prev), (with_next, with_next + 2)):
                ranks[active[left]] = self._ranks(ids[active[left]], ids[active[right]])
            active = active[can_merge.repeat(sizes) & (ids[active] >= 0)]
            sizes = sizes[can_merge] - 1
        return pack_token_ids(ids[ids >= 0], sizes_to_offsets(ids >= 0)[flat.offsets])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        idx = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[idx] == pairs, self._pair_ranks[idx], _NO_MERGE)

    def _merge_long(self, piece: bytes) -> bytes:
        """Apply BPE to one piece in blocks, so working memory does not grow with its length."""
        if piece in self._vocabulary.ids:
            return np.array(self._vocabulary.ids[piece], TOKEN_ID).tobytes()
        ids = array("I", self._vocabulary.merge(piece[:_MERGED_AT_ONCE]))
        for start in range(_MERGED_AT_ONCE, len(piece), _MERGED_AT_ONCE):
            self._extend(ids, piece[start : start + _MERGED_AT_ONCE])
        return np.asarray(ids, TOKEN_ID).tobytes()

    def _extend(self, ids: array, block: bytes) -> None:
        """Encode `block` and append it to `ids`, backtracking until the token boundary is stable.

        The result is exact once re-encoding just the two boundary tokens leaves them unchanged.
        """
        merge = self._vocabulary.merge
        decode_token = self._spell
        backtrack_count = 4
        while True:
            block = b"".join(map(decode_token, ids[-backtrack_count:])) + block
            del ids[-backtrack_count:]
            merged = merge(block)
            boundary_ids = [*ids[-1:], merged[0]]
            if merge(b"".join(map(decode_token, boundary_ids))) == boundary_ids:
                break
            backtrack_count *= 2
        ids.extend(merged)

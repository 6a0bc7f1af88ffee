"""BPE compiled to a deterministic transducer whose transitions emit token counts.

A token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of
its own bytes (Berglund, Martens and van der Merwe, 2024). An automaton that tracks the previous
token and its position in the vocabulary trie therefore has one accepting path for any input.
Weighted subset construction (Mohri, 1997) makes it deterministic: a state is the set of active
candidate tokenizations, each with a residual token count, and a transition emits the number of
tokens that all candidates have completed.

The full transducer is far too large to precompute, so transitions are compiled lazily.
"""

from array import array

import numpy as np

from martkit.llm.buffers import Texts, expand_counts, prefix_scan
from martkit.llm.vocabulary import Vocabulary

_START = _ROOT = 0
_MAX_STATES = 1 << 19
_TABLE_BITS = 21
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Chunk size in bytes per speculative entry state.
_BYTES_PER_GUESS = 8
_FIRST_GUESSES = 4


class CountingTransducer:
    """Counts the tokens in pre-tokenized pieces without materializing the tokens."""

    def __init__(self, vocabulary: Vocabulary, max_states: int = _MAX_STATES):
        self._vocabulary = vocabulary
        self._max_states = max_states
        prefixes = {token[:n] for token in vocabulary.ids for n in range(len(token))}
        self._spellings = sorted(prefixes.union(vocabulary.ids))
        nodes = {node_bytes: node for node, node_bytes in enumerate(self._spellings)}
        self._edges = {
            nodes[node_bytes[:-1]] << 8
            | node_bytes[-1]: (
                node,
                node_bytes in vocabulary.ids,
                node_bytes in prefixes,
            )
            for node_bytes, node in nodes.items()
            if node_bytes
        }
        self._forget()

    def _forget(self) -> None:
        """Reset the caches to just the start state, to bound memory use in long-running tasks."""
        self._states, self._numbers, self._final_counts = [], {}, array("i")
        self._judged_pairs = {}
        self._keys = np.full(1 << _TABLE_BITS, -1, np.int64)
        self._moves = np.zeros((1 << _TABLE_BITS, 2), np.int32)
        self._number([_ROOT, _ROOT, 0])

    def count(self, pieces: Texts) -> np.ndarray:
        """Return the token count of each piece."""
        if max(len(self._states), len(self._judged_pairs)) > self._max_states:
            self._forget()
        counts = np.zeros(len(pieces.offsets) - 1, np.int64)
        pending = np.arange(len(counts))
        num_guesses = _FIRST_GUESSES
        while len(pending):
            starts = pieces.offsets[pending]
            ends = pieces.offsets[pending + 1]
            short = ends - starts <= num_guesses * _BYTES_PER_GUESS
            states, emitted = self._run(pieces.data, starts[short], ends[short], _START)
            counts[pending[short]] = emitted + self._final(states)
            pending = pending[~short]
            counts[pending], resolved = self._compose(
                pieces.data, starts[~short], ends[~short], num_guesses
            )
            pending = pending[~resolved]
            num_guesses = 2 * num_guesses
        return counts

    def _compose(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_guesses: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count tokens in long pieces by running all chunks at once and composing their state maps.

        Each chunk runs speculatively from entry states guessed from the preceding bytes. If a
        piece's actual path misses those states, its count is not `resolved` and needs more guesses.
        """
        chunk_size = num_guesses * _BYTES_PER_GUESS
        piece_idx, chunk_idx = expand_counts(-((starts - ends) // chunk_size))
        chunk_starts = starts[piece_idx] + chunk_idx * chunk_size
        chunk_ends = np.minimum(chunk_starts + chunk_size, ends[piece_idx])
        lookbacks = np.arange(2 * num_guesses, 3 * num_guesses)
        lookback_starts = np.maximum(
            chunk_starts[:, None] - lookbacks, starts[piece_idx, None]
        )
        entry_states, _ = self._run(
            data, lookback_starts.ravel(), chunk_starts.repeat(num_guesses), _START
        )
        exit_states, emitted = self._run(
            data,
            chunk_starts.repeat(num_guesses),
            chunk_ends.repeat(num_guesses),
            entry_states,
        )
        entry_states, exit_states, emitted = (
            a.reshape(-1, num_guesses) for a in (entry_states, exit_states, emitted)
        )

        # state_maps[c, g] is the guess of chunk c + 1 reached from guess g of chunk c, or `miss`.
        miss = num_guesses
        state_maps = np.full((len(piece_idx), num_guesses + 1), miss)
        for guess, next_states in enumerate(np.roll(entry_states, -1, axis=0).T):
            state_maps[:, :miss][exit_states == next_states[:, None]] = guess
        is_last = chunk_ends == ends[piece_idx]
        state_maps[is_last] = 0
        emitted[is_last] += self._final(exit_states[is_last])

        composed = prefix_scan(
            state_maps, lambda left, right: np.take_along_axis(right, left, axis=1)
        )
        selected = np.roll(composed[:, 0], 1)
        token_counts = emitted[np.arange(len(piece_idx)), selected % miss]
        resolved = np.bincount(piece_idx, selected == miss, len(starts)) == 0
        return np.bincount(piece_idx, token_counts, len(starts)), resolved

    def _run(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        entry_states: np.ndarray | int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process byte ranges in lockstep and return their end states and emitted token counts."""
        states = np.broadcast_to(entry_states, starts.shape).astype(np.int64)
        emitted = np.zeros(len(starts), np.int64)
        lengths = ends - starts
        lanes = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            lanes = lanes[lengths[lanes] > step]
            transitions = self._transitions(
                states[lanes] << 8 | data[starts[lanes] + step]
            )
            states[lanes] = transitions[:, 0]
            emitted[lanes] += transitions[:, 1]
        return states, emitted

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        """Look up (next state, emitted count) per `state << 8 | byte` in a direct-mapped cache."""
        slots = (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - _TABLE_BITS)
        ).view(np.int64)
        transitions = self._moves.take(slots, axis=0)
        misses = np.flatnonzero(self._keys.take(slots) != keys)
        if len(misses):
            new_keys, first_idx, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            compiled = np.array([*map(self._compile, new_keys.tolist())], np.int32)
            transitions[misses] = compiled[inverse]
            new_slots, key_idx = np.unique(slots[misses[first_idx]], return_index=True)
            self._keys[new_slots], self._moves[new_slots] = (
                new_keys[key_idx],
                compiled[key_idx],
            )
        return transitions

    def _compile(self, key: int) -> tuple[int, int]:
        """Advance a state's candidates (trie node, previous token node, residual) by one byte."""
        byte = key & 255
        fields = iter(array("i", self._states[key >> 8]))
        candidates = []
        for node, prev_node, residual in zip(fields, fields, fields):
            if edge := self._edges.get(node << 8 | byte):
                node, is_token, is_prefix = edge
                if is_prefix:
                    candidates += node, prev_node, residual
                if is_token and self._may_follow(prev_node, node):
                    completed = _ROOT, node, residual + 1
        candidates += completed
        if emitted := min(candidates[2::3]):
            candidates[2::3] = [residual - emitted for residual in candidates[2::3]]
        return self._number(candidates), emitted

    def _number(self, candidates: list[int]) -> int:
        state = array("i", candidates).tobytes()
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            self._final_counts.append(candidates[-1])
        return state_id

    def _final(self, states: np.ndarray) -> np.ndarray:
        """Return the number of tokens left to emit if the piece ends in each of `states`."""
        return np.frombuffer(self._final_counts, np.intc)[states]

    def _may_follow(self, prev_node: int, node: int) -> bool:
        """Return whether encoding two tokens' concatenated bytes yields the same tokens."""
        pair = prev_node << 32 | node
        if pair not in self._judged_pairs:
            tokens = [self._spellings[n] for n in (prev_node, node) if n != _ROOT]
            merged = self._vocabulary.merge(b"".join(tokens))
            self._judged_pairs[pair] = merged == [
                *map(self._vocabulary.ids.get, tokens)
            ]
        return self._judged_pairs[pair]

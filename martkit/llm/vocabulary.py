"""Load byte-level BPE vocabularies from .tiktoken or tokenizer.json files and apply merges."""

import base64
import json
import os
from collections.abc import Callable, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 << 20

Pair = tuple[int | None, int | None]
Merge = tuple[int, int]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file so executors do not need a local copy."""
    if (size := os.path.getsize(path)) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has {size} bytes; a vocabulary may have {MAX_FILE_BYTES}"
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class Vocabulary:
    """Maps token bytes to ids. `find_merge` returns (rank, merged id) for an id pair, or None."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        find_merge: Callable[[Pair], Merge | None],
        special_tokens: Sequence[bytes] = (),
    ):
        self.ids = ids
        self.find_merge = find_merge
        self.special_tokens = special_tokens
        self.byte_ids = [ids[bytes([byte])] for byte in range(256)]

    @classmethod
    def from_ranks(cls, content: bytes) -> "Vocabulary":
        """Parse a .tiktoken file, in which two tokens merge if their concatenation is a token."""
        lines = filter(None, map(bytes.split, content.splitlines()))
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        id_to_token = {rank: token for token, rank in ids.items()}

        def find_merge(pair: Pair) -> Merge | None:
            rank = (
                None
                if None in pair
                else ids.get(id_to_token[pair[0]] + id_to_token[pair[1]])
            )
            return None if rank is None else (rank, rank)

        return cls(ids, find_merge)

    @classmethod
    def from_json(cls, content: bytes) -> "Vocabulary":
        """Parse a tokenizer.json file. Raise `ValueError` unless it is plain byte-level BPE."""
        spec = json.loads(content)
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        # The format maps printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
        non_printable = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
        byte_decoder = {0x100 + n: byte for n, byte in enumerate(non_printable)}
        special_tokens = [token["content"] for token in spec["added_tokens"]]
        merged_ids = {token_id for _, token_id in merges.values()}
        ids = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
            if len(token) == 1 or token_id in merged_ids
        }
        return cls(ids, merges.get, [token.encode() for token in special_tokens])

    def merge(self, piece: bytes) -> list[int]:
        """Encode `piece` as token ids by repeatedly merging the lowest-rank pair, leftmost first.

        A heap over a linked list keeps this O(n log n) for pieces of any length.
        """
        find_merge = self.find_merge
        ids = [*map(self.byte_ids.__getitem__, piece), None]
        next_pos = [*range(1, len(ids) + 1)]
        prev_pos = [*range(-1, len(ids))]
        heap = [
            (rule, pos)
            for pos, rule in enumerate(map(find_merge, pairwise(ids)))
            if rule
        ]
        heapify(heap)
        while heap:
            rule, pos = heappop(heap)
            right = next_pos[pos]
            if find_merge((ids[pos], ids[right])) != rule:
                continue
            ids[pos], ids[right] = rule[1], None
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if rule := find_merge((ids[left], ids[pos])):
                heappush(heap, (rule, left))
            if rule := find_merge((ids[pos], ids[right])):
                heappush(heap, (rule, pos))
        return [token_id for token_id in ids if token_id is not None]


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    supported = {
        "model": model.get("type") == "BPE" and not any(map(model.get, model_options)),
        "normalizer": spec["normalizer"] is None,
        "pre_tokenizer": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space"),
        "added_tokens": not any(
            any(map(token.get, token_flags)) for token in spec["added_tokens"]
        ),
    }
    if unsupported := [
        section for section, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(
            f"not a plain byte-level BPE tokenizer: see its {', '.join(unsupported)}"
        )

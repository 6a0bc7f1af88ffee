"""Shuffle-free byte-level BPE encoding and decoding using merge ranks from a .tiktoken file."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit
from pyspark.sql.types import BinaryType, StructType

from martkit.functions import ColumnOrName, as_column
from martkit.llm.buffers import (
    WINDOW_BYTES,
    Texts,
    sizes_to_offsets,
    split_ranges_by_size,
    split_batches,
)
from martkit.llm.codec import TOKEN_ID, Codec, pack_token_ids
from martkit.llm.columns import sanitize_utf8
from martkit.llm.vocabulary import Vocabulary, broadcast_file
from martkit.llm.workers import Batches, map_batches


def encode(
    documents: DataFrame,
    ranks_path: str,
    *,
    packed: bool = False,
    with_offsets: bool = True,
    with_decoded: bool = False,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Tokenise each row, returning (doc_id, n_tokens, token_ids, token_ends, decoded).

    `token_ids` is an array or, if `packed`, little-endian uint32 bytes that training data loaders
    can memory-map. `with_offsets` adds `token_ends`, each token's end byte offset in the text.
    `with_decoded` adds the decoded bytes for round-trip verification.

    No special tokens are used. Null and empty texts produce no ids, long texts are not truncated,
    and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, so null document ids
    and duplicate rows are preserved.
    """
    df = documents.select(
        as_column(doc_id).alias("doc_id"), sanitize_utf8(text).alias("text")
    )
    fields = ["n_tokens bigint", f"token_ids {'binary' if packed else 'array<int>'}"]
    fields += ["token_ends array<int>"] * with_offsets + [
        "decoded binary"
    ] * with_decoded
    schema = StructType([df.schema["doc_id"], *StructType.fromDDL(", ".join(fields))])
    broadcast_ranks = broadcast_file(df.sparkSession, ranks_path)

    def encode_batches(batches: Batches) -> Batches:
        codec = _get_codec(broadcast_ranks.value)
        for batch in split_batches(batches, "text"):
            texts = Texts.of(batch["text"])
            ids = codec.encode(texts)
            byte_offsets = codec.positions(ids)
            splits = np.searchsorted(byte_offsets, texts.offsets)
            token_counts = np.diff(splits)
            columns = [
                batch["doc_id"],
                token_counts,
                (_to_packed_array if packed else _to_list_array)(ids, splits),
            ]
            if with_offsets:
                columns.append(
                    _to_list_array(
                        byte_offsets[1:] - texts.offsets[:-1].repeat(token_counts),
                        splits,
                    )
                )
            if with_decoded:
                columns.append(codec.decode(ids, byte_offsets[splits]))
            yield pa.record_batch(columns, schema.names)

    return map_batches(df, encode_batches, schema)


def decode(
    encoded: DataFrame,
    ranks_path: str,
    *,
    doc_id: ColumnOrName = "doc_id",
    token_ids: ColumnOrName = "token_ids",
) -> DataFrame:
    """Decode token ids in array or packed form, returning (doc_id, decoded).

    The result is binary because a slice of ids may end mid-character. Null and empty arrays decode
    to empty bytes, null elements are skipped, and an out-of-vocabulary id raises an error.
    """
    df = encoded.select(
        as_column(doc_id).alias("doc_id"), as_column(token_ids).alias("ids")
    )
    packed = isinstance(df.schema["ids"].dataType, BinaryType)
    compacted_ids = col("ids") if packed else array_compact("ids")
    df = df.withColumn("ids", coalesce(compacted_ids, lit(b"") if packed else array()))
    schema = StructType([df.schema["doc_id"]]).add("decoded", "binary")
    broadcast_ranks = broadcast_file(df.sparkSession, ranks_path)

    def decode_batches(batches: Batches) -> Batches:
        codec = _get_codec(broadcast_ranks.value)
        for batch in batches:
            all_ids, splits = (_from_packed_array if packed else _from_list_array)(
                batch["ids"]
            )
            for start, end in split_ranges_by_size(splits, WINDOW_BYTES):
                ids = all_ids[splits[start] : splits[end]]
                offsets = codec.positions(ids)[splits[start : end + 1] - splits[start]]
                columns = [batch["doc_id"][start:end], codec.decode(ids, offsets)]
                yield pa.record_batch(columns, schema.names)

    return map_batches(df, decode_batches, schema)


@lru_cache(maxsize=1)
def _get_codec(ranks: bytes) -> Codec:
    """Return this Python worker's shared codec, so its merge cache is reused across tasks."""
    return Codec(Vocabulary.from_ranks(ranks))


def _to_list_array(values: np.ndarray, splits: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(splits.astype(np.int32), values.astype(np.int32))


def _to_packed_array(ids: np.ndarray, splits: np.ndarray) -> pa.Array:
    return pack_token_ids(ids, splits).cast(pa.binary())


def _from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _from_packed_array(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = Texts.of(packed)
    if (raw.offsets % TOKEN_ID.itemsize).any():
        raise ValueError(f"packed ids must have {TOKEN_ID.itemsize} bytes each")
    return raw.data.view(TOKEN_ID), raw.offsets // TOKEN_ID.itemsize

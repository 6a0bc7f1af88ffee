"""Near-duplicate detection using SimHash fingerprints.

Each text is lowercased (A-Z only) and split on ASCII whitespace. Every sequence of `shingle_words`
consecutive words is joined with spaces and hashed with XXH64; a shorter text forms a single shingle.
A fingerprint bit is set if it is set in more than half of the hashes. Null, empty and blank texts
have fingerprint zero and are matched like any other text. Groups are the connected components of
fingerprints within a Hamming distance of `max_distance`.

Fingerprints are deduplicated and counted before the search, so exact duplicates cost one entry.
"""

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, lit, struct, xxhash64
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from martkit.functions import ColumnOrName, as_column
from martkit.llm.columns import utf8_bytes
from martkit.llm.hamming import build_hamming_edges
from martkit.llm.lookups import join_skewed_groups, split_by_bloom_filter
from martkit.llm.workers import Batches, map_batches
from martkit.operators.graphs import connected_components
from martkit.session import materialize

_SEED = 42
_BLOCK_BYTES = 1 << 18
_WHITESPACE_PATTERN = re.compile(rb"\s")


def fingerprint_texts(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Return (doc_id, fingerprint) for each row, with the SimHash as a signed 64-bit integer."""
    rows = documents.select(
        as_column(doc_id).alias("doc_id"), utf8_bytes(text).alias("content")
    )
    schema = StructType([rows.schema["doc_id"]]).add("fingerprint", "long")

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                _fingerprint(content.as_py(), shingle_words)
                for content in batch["content"]
            ]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(fingerprints, pa.int64())], schema.names
            )

    return map_batches(rows, fingerprint_batches, schema)


def simhash_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Group near-duplicates, returning (doc_id, fingerprint, component_id, component_size) per row.

    `component_id` is the smallest non-null id in the row's group. Duplicate rows each count towards
    `component_size`. Texts are never truncated. Empty input returns an empty result.
    """
    rows = fingerprint_texts(
        documents, shingle_words=shingle_words, doc_id=doc_id, text=text
    )
    rows = materialize(rows, "fingerprints")
    distinct_fingerprints = rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")
    labels = connected_components(
        build_hamming_edges(distinct_fingerprints, max_distance)
    )
    members = (
        distinct_fingerprints.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("component IS NOT NULL OR copies > 1")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    members = materialize(members, "near-copies")
    components = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    members = join_skewed_groups(
        members,
        materialize(components, "components"),
        "component",
        "component_size",
        "fingerprint",
    )
    members = materialize(members, "near-copies")
    return join_skewed_groups(
        rows, members, "fingerprint", "copies", salt_by="doc_id"
    ).select(
        *rows.columns,
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last, and ties on the id are broken by a hash of the whole row.
    """
    row = struct("*")
    sort_key = struct(
        isnull(doc_id).alias("no_id"),
        as_column(doc_id).alias("doc_id"),
        xxhash64(row.cast("string")).alias("row_hash"),
    )
    rows = documents.select(
        row.alias("row"), sort_key.alias("doc_id"), as_column(text).alias("text")
    )
    grouped = simhash_groups(
        rows, shingle_words=shingle_words, max_distance=max_distance
    )
    grouped = materialize(grouped.filter("component_size > 1"), "near-copies")
    candidates, unique = split_by_bloom_filter(rows.drop("text"), grouped, "doc_id")
    duplicates = grouped.filter("doc_id != component_id")
    deduplicated = candidates.join(duplicates, "doc_id", "left_anti").dropDuplicates(
        ["doc_id"]
    )
    return unique.select("row.*").union(deduplicated.select("row.*"))


def _fingerprint(content: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for block in _shingles(content, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, block, repeat(_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    majority_bits = np.packbits(2 * bit_counts > num_shingles, bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def _shingles(content: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in blocks, to avoid splitting a long text all at once."""
    words, start, has_shingles = [], 0, False
    while start < len(content):
        separator = _WHITESPACE_PATTERN.search(content, start + _BLOCK_BYTES)
        end = separator.end() if separator else len(content)
        words += content[start:end].lower().split()
        if len(words) >= size:
            yield map(
                b" ".join, zip(*[islice(words, offset, None) for offset in range(size)])
            )
            words, has_shingles = words[len(words) - size + 1 :], True
        start = end
    if words and not has_shingles:
        yield iter([b" ".join(words)])

"""Finding and dropping exact copies, with built-in functions only.

Rows are grouped by a 128-bit hash of their text. Where a hash repeats, the bytes decide, so a
collision never merges different texts. Copies are combined in each task before they are shuffled,
and a text that fills a third of the table travels once per task.

Texts are compared unchanged and in full; null equals the empty text. Null ids lose to all others.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    unhex,
    xxhash64,
)

from martkit.functions import ColumnOrName, as_column
from martkit.llm.columns import utf8_bytes
from martkit.llm.lookups import join_skewed_groups, split_by_bloom_filter
from martkit.operators.joins import join_groups
from martkit.session import materialize

KeepStrategy = Literal["smallest", "largest"]
_KEEP_FUNCTIONS = {
    "smallest": (F.min, min_by, isnull),
    "largest": (F.max, max_by, isnotnull),
}


def md5(content: Column) -> Column:
    """The default content hash, as 16 bytes."""
    return unhex(F.md5(content))


def mark_exact_duplicates(
    documents: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    carry: Sequence[Column] = (),
    content_hash: Callable[[Column], Column] = md5,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """One row per input row: (doc_id, keep_id, group_size, kept) and the columns of `carry`.

    `keep_id` is the smallest or largest id among the rows with the same text. Repeated rows each
    count in `group_size`, and share their id's verdict. No rows give no rows.
    """
    choose, _, _ = _KEEP_FUNCTIONS[keep]
    contents = documents.select(
        as_column(doc_id).alias("doc_id"), *_content_columns(text, content_hash), *carry
    )
    hashed = materialize(contents.drop("content"), "content-hashes")

    def by_bytes(rows: DataFrame) -> DataFrame:
        verdict = choose("doc_id").alias("keep_id"), count("*").alias("group_size")
        return rows.groupBy("hash", "content").agg(*verdict)

    suspects, _ = split_by_bloom_filter(
        contents, _find_duplicate_hashes(hashed), "hash"
    )
    groups = materialize(by_bytes(suspects).drop("content"), "copies")
    collided = materialize(_find_duplicate_hashes(groups), "collisions")
    marked = join_skewed_groups(
        hashed.join(collided, "hash", "left_anti"),
        groups.filter("group_size > 1").join(collided, "hash", "left_anti"),
        "hash",
        "group_size",
        salt_by="doc_id",
    )
    if not collided.isEmpty():
        rows = suspects.join(collided, "hash", "left_semi")
        compared = join_groups(rows, by_bytes(rows), ["hash", "content"])
        marked = marked.unionByName(compared.drop("content"))
    keep_id = coalesce("keep_id", "doc_id")
    return marked.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        *documents.select(*carry).columns,
    )


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    content_hash: Callable[[Column], Column] = md5,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Exactly one row for each text, with all its columns: that with the smallest or largest id.

    Among rows that tie on the id, a hash of the whole row chooses. No rows give no rows.
    """
    _, choose_by, null_rank = _KEEP_FUNCTIONS[keep]
    contents = documents.select(
        struct("*").alias("row"),
        as_column(doc_id).alias("doc_id"),
        *_content_columns(text, content_hash),
    )
    suspects, unique = split_by_bloom_filter(
        contents, materialize(_find_duplicate_hashes(contents), "copies"), "hash"
    )
    rank = struct(null_rank("doc_id"), "doc_id", xxhash64(col("row").cast("string")))
    chosen = suspects.groupBy("hash", "content").agg(
        choose_by("row", rank).alias("row")
    )
    return unique.select("row.*").union(chosen.select("row.*"))


def _content_columns(
    text: ColumnOrName, content_hash: Callable[[Column], Column]
) -> list[Column]:
    return [
        utf8_bytes(text).alias("content"),
        content_hash(utf8_bytes(text)).alias("hash"),
    ]


def _find_duplicate_hashes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hash").count().filter("count > 1").select("hash")

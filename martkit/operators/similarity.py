"""Fuzzy string matching without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    substr,
    transform,
    xxhash64,
)

from martkit.operators.joins import join_groups
from martkit.session import materialize, get_shuffle_partitions

# Rows with the same text are salted into tiles of about this many rows before pairing.
TILE_ROWS = 256


def pairs_within_one_edit(
    rows: DataFrame, id_column: str, blocking_key: str, text: str
) -> DataFrame:
    """Find all pairs of rows that share a `blocking_key` and have `text` within edit distance 1.

    Returns (id, other_id, distance) once per pair, lower id first. Texts are deduplicated and then
    joined on keys that near matches share, so the cost scales with input and output size
    regardless of block size. Rows with a null blocking key or text are excluded.
    """
    records = rows.dropna(subset=[blocking_key, text]).select(
        col(id_column).alias("id"),
        col(blocking_key).alias("block"),
        col(text).alias("text"),
    )
    num_tiles = ceil(count("*") / TILE_ROWS).alias("tiles")
    distinct_texts = records.groupBy("block", "text").agg(
        num_tiles, (count("*") > 1).alias("repeated")
    )
    distinct_texts = materialize(distinct_texts, "distinct-texts")
    exact_matches = distinct_texts.filter("repeated").select(
        "block", "text", "tiles", *_with_other_prefix("text", "tiles")
    )
    matches = exact_matches.unionByName(_texts_one_edit_apart(distinct_texts))
    salted = join_groups(records, distinct_texts, ["block", "text"]).select(
        "id", "block", "text", pmod(xxhash64("id"), "tiles").alias("tile")
    )
    pairs = (
        _tile_pairs(matches)
        .join(salted, ["block", "text", "tile"])
        .join(
            salted.select("block", *_with_other_prefix("id", "text", "tile")),
            ["block", "other_text", "other_tile"],
        )
    )
    text_differs = col("text") != col("other_text")
    return pairs.filter(text_differs | (col("id") < col("other_id"))).select(
        least("id", "other_id").alias("id"),
        greatest("id", "other_id").alias("other_id"),
        text_differs.cast("int").alias("distance"),
    )


def _texts_one_edit_apart(distinct_texts: DataFrame) -> DataFrame:
    """Find pairs of texts at edit distance 1 by self-joining on their deletion variants.

    Two texts one edit apart are equal once at most one character is deleted from each. Only texts
    within two edits share a variant, so the join fan-out doesn't grow with block size.
    """
    text = col("text")
    variant_hashes = transform(
        sequence(lit(0), length(text)),
        lambda pos: xxhash64(concat(left(text, pos), substr(text, pos + 2))),
    )
    variants = distinct_texts.select(
        "block",
        "text",
        "tiles",
        explode(array_distinct(variant_hashes)).alias("variant"),
    )
    other_variants = variants.select(
        "block", *_with_other_prefix("text", "tiles"), "variant"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and may pick a broadcast.
    return (
        variants.join(other_variants.hint("merge"), ["block", "variant"])
        .filter((text < col("other_text")) & (levenshtein(text, "other_text", 1) == 1))
        .drop("variant")
        .distinct()
    )


def _tile_pairs(matches: DataFrame) -> DataFrame:
    """Explode matches to one row per tile pair, repartitioning to avoid skew from common texts."""
    num_partitions = get_shuffle_partitions(matches.sparkSession)
    for tile_column, count_column in (("tile", "tiles"), ("other_tile", "other_tiles")):
        matches = matches.withColumn(
            tile_column, explode(sequence(lit(0), col(count_column) - 1))
        )
        matches = matches.repartition(
            num_partitions, "block", "text", "other_text", tile_column
        )
    return matches


def _with_other_prefix(*names: str) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in names]

"""Join group-level attributes back to rows while avoiding data skew and unnecessary shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from martkit.operators.joins import MAX_HOT_KEYS, join_with_hot_keys

# Limits the row count of the broadcast Bloom filter, regardless of input size.
_SIEVE_ADDRESS_BITS = 20


def join_skewed_groups(
    rows: DataFrame, groups: DataFrame, key: str, size: str, salt_by: str
) -> DataFrame:
    """Left-join `rows` to `groups`, a materialized table unique on `key`. The join is null-safe.

    A key is hot if its `size` exceeds 1/MAX_HOT_KEYS of the total. Groups with hot keys are
    broadcast, and their rows are salted with the `salt_by` column to avoid skew in the join for
    the remaining keys.
    """
    is_hot_key = col(size) > groups.select(F.sum(size) / MAX_HOT_KEYS).scalar()
    return join_with_hot_keys(rows, groups, groups.filter(is_hot_key), key, salt_by)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may be in `keys` and those whose key definitely is not.

    Uses a blocked Bloom filter of at most 2**20 64-bit blocks to keep wide rows that cannot match
    out of the shuffle. Above roughly ten million keys the false positive rate rises, which affects
    performance but not correctness.
    """
    key_hash = xxhash64(key)
    block_index = shiftrightunsigned(key_hash, 64 - _SIEVE_ADDRESS_BITS)
    mask = lit(0).cast("bigint")
    for shift in (0, 6, 12):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = keys.groupBy(block_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), block_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).select(rows.columns), joined.filter(
        ~might_match
    ).select(rows.columns)

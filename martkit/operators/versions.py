"""Operators for versioned records: deduplication, upserts, CDC and SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
    xxhash64,
)

from martkit.functions.labels import first_matching_label
from martkit.operators.windows import lead, lag, running, window_columns
from martkit.session import materialize


def latest_struct(columns: Sequence[str], order_by: Sequence[str]) -> Column:
    """Aggregate to a struct of `columns` from the latest row by `order_by`; nulls sort first."""
    return max_by(struct(*columns), struct(*order_by))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Rows that tie on `order_by` must be exact duplicates.

    Uses an aggregate instead of a window: partial aggregation emits one row per key from each
    task, so keys with very long histories don't cause skew.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(latest_struct(value_columns, order_by).alias("_row"))
    return latest.select(*keys, "_row.*").select(*df.columns)


def upsert_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest `batch` row per key into `target` and return the new snapshot.

    `target` must be unique on `keys`, and keys must be non-null. The added `outcome` column marks
    each row as `kept`, `added` or `replaced`.
    """
    value_columns = [name for name in target.columns if name not in keys]
    existing = target.select(*keys, struct(*value_columns).alias("_old"))
    incoming = batch.groupBy(*keys).agg(
        latest_struct(value_columns, order_by).alias("_new")
    )
    outcome = first_matching_label(
        {"kept": isnull("_new"), "added": isnull("_old")}, "replaced"
    )
    return (
        existing.join(incoming, list(keys), "full")
        .select(*keys, coalesce("_new", "_old").alias("_row"), outcome.alias("outcome"))
        .select(*keys, "_row.*", "outcome")
        .select(*target.columns, "outcome")
    )


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    attributes: Sequence[str],
    is_delete: Column,
) -> DataFrame:
    """Apply a CDC feed whose rows contain the full after-image of `attributes`.

    Only the latest change per key is applied, so duplicates and arrival order have no effect. A
    change either deletes the row or upserts its attributes, including null values.
    """
    latest_changes = (
        changes.withColumn("_deleted", is_delete)
        .groupBy(*keys)
        .agg(latest_struct([*attributes, "_deleted"], order_by).alias("_change"))
    )
    has_change = isnotnull("_change")
    updates = {
        name: when(has_change, col("_change")[name]).otherwise(col(name))
        for name in attributes
    }
    should_delete = has_change & col("_change._deleted")
    merged = target.join(latest_changes, list(keys), "full").filter(~should_delete)
    return merged.withColumns(updates).select(*target.columns)


def build_history(
    changes: DataFrame,
    keys: Sequence[str],
    time_column: str,
    sequence_column: str,
    attributes: Sequence[str],
    is_delete: Column,
) -> DataFrame:
    """Build a Type 2 slowly changing dimension (SCD) from a CDC feed.

    Ties on `time_column` resolve to the highest `sequence_column`. A no-op change creates no new
    version, and a delete leaves a gap in the history. `valid_to` is exclusive.
    """
    state = when(~is_delete, struct(*attributes))
    states = changes.groupBy(*keys, time_column).agg(
        max_by(state, sequence_column).alias("_state")
    )
    with_previous = window_columns(
        materialize(states, "states"), keys, [time_column], {"_before": lag("_state")}
    )
    transitions = with_previous.filter(~col("_state").eqNullSafe(col("_before"))).drop(
        "_before"
    )
    is_new_version = isnotnull("_state")
    periods = window_columns(
        materialize(transitions, "state-changes"),
        keys,
        [time_column],
        {
            "valid_to": lead(time_column),
            "version_no": running("sum", is_new_version.cast("int")),
        },
    )
    return periods.filter(is_new_version).select(
        *keys,
        col("version_no").cast("int"),
        "_state.*",
        col(time_column).alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    join_keys: Sequence[str],
    event_time: str,
    change_order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Join each event to `columns` from the latest change for its key at or before `event_time`.

    `change_order` is the change timestamp followed by tie-breakers. Events and changes are unioned
    into one sorted timeline per key and the latest change is forward-filled, so each event matches
    at most one change. Null keys and timestamps never match.
    """
    change_time = col(change_order[0]).alias(event_time)
    latest_changes = (
        changes.dropna(subset=[*join_keys, change_order[0]])
        .groupBy(*join_keys, change_time)
        .agg(latest_struct(columns, change_order).alias("values"))
        .select(*join_keys, event_time, struct(event_time, "values").alias("_change"))
    )
    # On equal timestamps the change sorts first because its hash is null. Event order doesn't
    # matter; the hash only lets many events with the same timestamp be split across tasks.
    timeline = events.withColumn("_event", xxhash64(*events.columns)).unionByName(
        materialize(latest_changes, "changes"), allowMissingColumns=True
    )
    effective_change = {"_in_force": running("max", "_change")}
    forward_filled = window_columns(
        timeline, join_keys, [event_time, "_event"], effective_change
    )
    return forward_filled.filter(isnotnull("_event")).select(
        *events.columns, "_in_force.values.*"
    )

"""Sale feed loads and repairs. They share the following tables, so they can be chained.

    sale_history        every staged feed row, with its parsed amount and any rejection reason
    sale_quarantine     rejected records that have not been repaired
    withdrawn_batches   batch dates excluded from all later loads and repairs
    dim_city            a surrogate key for each city name
    sale_fact           the latest accepted version of each sale

Loads differ only in their reject rules. A record is accepted or rejected by the first load that
stages it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    translate,
    when,
)

from martkit.functions.labels import first_matching_label
from martkit.functions.parsing import parse_amount
from martkit.operators.dimensions import Dimension, build_fact, extract_dimension
from martkit.operators.facts import FactChanges
from martkit.operators.joins import (
    join_groups,
    hint_merge_join_if_large,
    filter_by_key_range,
)
from martkit.operators.versions import latest_per_key
from martkit.plans.shop import SALE_FACT, SALE_VERSION, BatchRange
from martkit.session import materialize, run_concurrently
from martkit.sources.warehouse import Warehouse

HISTORY = "sale_history"
QUARANTINE = "sale_quarantine"
WITHDRAWN = "withdrawn_batches"
CITY_DIMENSION = Dimension("dim_city", "city_key", ("city_name",))

# Optional reject rules. Rows with a null sale ID are always rejected.
NO_TIME, BAD_AMOUNT = "no_time", "bad_amount"
STRICT_REJECT_RULES = (NO_TIME, BAD_AMOUNT)


def load_sales(
    warehouse: Warehouse,
    feed: DataFrame,
    batches: BatchRange = BatchRange(),
    reject: Sequence[str] = (),
) -> FactChanges:
    """Stage new rows from `batches`, quarantine rejects and upsert the rest into the fact table.

    Previously staged records are skipped, so runs are idempotent and may overlap. For dates that
    were never loaded, Parquet statistics let Spark skip scanning the history.
    """
    batch_df = _exclude_withdrawn_batches(warehouse, feed.filter(batches.holds()))
    if warehouse.has(HISTORY):
        existing_ids = (
            warehouse.read(HISTORY).filter(batches.holds()).select("record_id")
        )
        batch_df = batch_df.join(
            hint_merge_join_if_large(existing_ids), "record_id", "left_anti"
        )
    rule_columns = {"no_sale_id": "sale_id", NO_TIME: "sold_at", BAD_AMOUNT: "value"}
    active_rules = ("no_sale_id", *reject)
    null_checks = {
        rule: isnull(name)
        for rule, name in rule_columns.items()
        if rule in active_rules
    }
    parsed = batch_df.select(*feed.columns, parse_amount("amount").alias("value"))
    staged = warehouse.extend(
        HISTORY, parsed.withColumn("reason", first_matching_label(null_checks))
    )
    rejected = staged.filter(isnotnull("reason")).drop("value").distinct()
    _, changes = run_concurrently(
        warehouse.spark,
        lambda: warehouse.extend(QUARANTINE, rejected),
        lambda: _upsert_fact(warehouse, staged.filter(isnull("reason"))),
    )
    return changes


def repair_amounts(warehouse: Warehouse) -> FactChanges:
    """Reprocess quarantined rows rejected only for spaces or a decimal comma in the amount.

    Repaired rows go through the regular upsert, so they never overwrite a newer version.
    """
    quarantine = _exclude_withdrawn_batches(warehouse, warehouse.read(QUARANTINE))
    parsed_amount = when(
        col("reason") == BAD_AMOUNT, parse_amount(translate("amount", ", ", "."))
    )
    repaired = quarantine.filter(parsed_amount.isNotNull()).withColumns(
        {"value": parsed_amount, "reason": lit(None).cast("string")}
    )
    warehouse.write(QUARANTINE, quarantine.filter(parsed_amount.isNull()))
    return _upsert_fact(warehouse, warehouse.extend(HISTORY, repaired))


def withdraw_batches(warehouse: Warehouse, batches: BatchRange) -> FactChanges:
    """Roll back `batches` from the fact table and exclude them from future loads and repairs.

    An unbounded start or end defaults to the earliest or latest batch date loaded so far.
    """
    history = warehouse.read(HISTORY)
    first_day = coalesce(lit(batches.start), F.min("batch_date"))
    last_day = coalesce(date_sub(lit(batches.end), 1), F.max("batch_date"))
    date_range = history.agg(
        when(first_day <= last_day, sequence(first_day, last_day)).alias("dates")
    )
    batch_dates = date_range.select(explode("dates").alias("batch_date"))
    warehouse.extend(WITHDRAWN, _exclude_withdrawn_batches(warehouse, batch_dates))

    withdrawn = materialize(
        warehouse.read(SALE_FACT.name).filter(batches.holds()), "withdrawn-sales"
    )
    accepted = filter_by_key_range(
        history.filter(isnull("reason")), withdrawn, "sale_id"
    )
    accepted = join_groups(
        accepted,
        hint_merge_join_if_large(withdrawn.select("sale_id")),
        ["sale_id"],
        "left_semi",
    )
    restored = latest_per_key(
        _exclude_withdrawn_batches(warehouse, accepted), ["sale_id"], SALE_VERSION
    )
    return SALE_FACT.replace(
        warehouse, withdrawn, _build_fact_rows(warehouse, restored)
    )


def _exclude_withdrawn_batches(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    if not warehouse.has(WITHDRAWN):
        return df
    return df.join(warehouse.read(WITHDRAWN), "batch_date", "left_anti").select(
        *df.columns
    )


def _upsert_fact(warehouse: Warehouse, accepted: DataFrame) -> FactChanges:
    warehouse.extend(
        CITY_DIMENSION.name,
        extract_dimension(accepted, CITY_DIMENSION, warehouse.get(CITY_DIMENSION.name)),
    )
    return SALE_FACT.upsert(warehouse, _build_fact_rows(warehouse, accepted))


def _build_fact_rows(warehouse: Warehouse, accepted: DataFrame) -> DataFrame:
    return build_fact(
        accepted, {CITY_DIMENSION: warehouse.read(CITY_DIMENSION.name)}
    ).select(
        "sale_id",
        *SALE_VERSION,
        "sold_at",
        "customer_id",
        "product_id",
        CITY_DIMENSION.id_column,
        "status",
        col("value").alias("amount"),
        col("amount").alias("amount_text"),
    )

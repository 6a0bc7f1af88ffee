"""Migrate the wide legacy shipping table (one row per state change) to a star schema.

    dim_country, dim_transfer, dim_agreement   the repeated attributes, raw and parsed
    shipments                                  one row per shipment, as of its latest state change
    shipment_states                            one row per state change, with its migration run

The legacy table repeats a shipment's attributes on every row, and the values can vary by row. A
state row stores its attributes in `attributes_then` only if they differ from the current ones.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from martkit.functions.dates import start_of
from martkit.functions.labels import first_matching_label
from martkit.operators.checks import (
    RuleCheck,
    UniqueCheck,
    expect_no_rows,
    not_null,
    quality_report,
    raise_on_errors,
    union_all,
)
from martkit.operators.dimensions import (
    Dimension,
    build_fact,
    extract_dimension,
    natural_keys,
    restore_attributes,
)
from martkit.operators.joins import dimension_lookup, filter_by_keys
from martkit.operators.reconcile import reconcile_multisets
from martkit.operators.versions import latest_per_key
from martkit.plans.migration.packed_fields import AGREEMENT, TRANSFER
from martkit.plans.shop import SHIPMENT_VERSION, open_warehouse
from martkit.session import materialize, run_concurrently
from martkit.sources.patches import compute_patch
from martkit.sources.tables import read_table
from martkit.sources.warehouse import Warehouse

COUNTRY_DIMENSION = Dimension("dim_country", "country_id", ("country", "country_rate"))
TRANSFER_DIMENSION = Dimension(
    "dim_transfer", "transfer_id", ("transfer", "transfer_rate")
)
AGREEMENT_DIMENSION = Dimension("dim_agreement", "agreement_id", ("agreement",))
DIMENSIONS = (COUNTRY_DIMENSION, TRANSFER_DIMENSION, AGREEMENT_DIMENSION)
PACKED_FIELDS_BY_DIMENSION = {
    TRANSFER_DIMENSION: TRANSFER,
    AGREEMENT_DIMENSION: AGREEMENT,
}

SHIPMENTS, STATES = "shipments", "shipment_states"
CUTOVER_DATE = date(2024, 7, 1)
DIMENSION_IDS = tuple(dimension.id_column for dimension in DIMENSIONS)
STATE_COLUMNS = ("row_id", "shipment_id", "state", "state_ts")
ATTRIBUTES = (
    "order_id",
    "customer_id",
    "seller_id",
    "priority",
    "address",
    "amount",
    "planned_ts",
    *DIMENSION_IDS,
)


def migrate_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Migrate `legacy_shipping` to the star schema and return an overview of its shipments."""
    warehouse = open_warehouse(spark, warehouse_dir)
    migrate_shipping(read_table(spark, data_dir, "legacy_shipping"), warehouse)
    return build_shipment_overview(warehouse)


def migration_catch_up(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut_over: date = CUTOVER_DATE,
) -> DataFrame:
    """Incrementally migrate the remaining legacy rows and report the outcome for each shipment.

    The outcome is `added`, `updated` or `kept`, relative to the initial migration. In a new
    warehouse, rows from before `cut_over` are migrated first.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    legacy = read_table(spark, data_dir, "legacy_shipping")
    if not warehouse.has(SHIPMENTS):
        migrate_shipping(legacy.filter(col("state_ts") < start_of(cut_over)), warehouse)
    warehouse = Warehouse(spark, warehouse.location)
    migrate_shipping(legacy, warehouse)
    outcomes = {
        "added": F.min("run_no") > 1,
        "updated": max_by("run_no", struct(*SHIPMENT_VERSION)) > 1,
    }
    history_summary = (
        warehouse.read(STATES)
        .groupBy("shipment_id")
        .agg(
            count("*").alias("history_rows"),
            first_matching_label(outcomes, "kept").alias("outcome"),
        )
    )
    shipments = warehouse.read(SHIPMENTS).select(
        "shipment_id", "amount", "state", *DIMENSION_IDS
    )
    return dimension_lookup(
        shipments, history_summary, "shipment_id", ["history_rows", "outcome"]
    )


def migrate_shipping(legacy: DataFrame, warehouse: Warehouse) -> None:
    """Migrate new `legacy` rows and publish the tables if they pass `build_migration_report`.

    Surrogate keys depend only on the legacy rows and previously published keys, so retrying an
    interrupted run produces the same tables. Incremental runs write only new or changed rows.
    """
    published, new_rows = warehouse.snapshot(), legacy
    if published.has(STATES):
        new_rows = legacy.join(published.read(STATES), "row_id", "left_anti")
        new_rows = materialize(new_rows, "unmigrated-shipping")
    run_no = warehouse.progress[STATES] = warehouse.progress.get(STATES, 0) + 1
    keys_by_dimension = natural_keys(new_rows, DIMENSIONS)
    tasks = [
        partial(_extend_dimension, warehouse, *item)
        for item in keys_by_dimension.items()
    ]
    dimension_tables = dict(zip(DIMENSIONS, run_concurrently(warehouse.spark, *tasks)))
    facts = build_fact(new_rows, dimension_tables).withColumn("run_no", lit(run_no))
    if published.has(STATES):
        _refresh_shipments(warehouse, facts)
    else:
        warehouse.write(
            STATES,
            _states(facts, warehouse.write(SHIPMENTS, _get_latest_shipments(facts))),
        )
    raise_on_errors(
        warehouse.write(
            "migration_checks", build_migration_report(legacy, warehouse, published)
        )
    )
    warehouse.publish()


def build_legacy_view(warehouse: Warehouse) -> DataFrame:
    """Rebuild the legacy wide table from the star schema for consumers that have not migrated."""
    facts = _reconstruct_keyed_rows(
        warehouse.read(STATES), warehouse.read(SHIPMENTS)
    ).drop("run_no")
    dimension_tables = {
        dimension: warehouse.read(dimension.name) for dimension in DIMENSIONS
    }
    return restore_attributes(facts, dimension_tables)


def build_migration_report(
    legacy: DataFrame, warehouse: Warehouse, published: Warehouse
) -> DataFrame:
    """Validate the migrated tables and return a quality report.

    Checks that keys are unique, foreign keys resolve, dimension members in `published` are
    unchanged, and the legacy rows can be reconstructed.
    """
    shipments = warehouse.read(SHIPMENTS)
    reports = [
        quality_report(
            warehouse.read(STATES), [UniqueCheck("row_id_unique", ["row_id"])]
        ),
        quality_report(shipments, [UniqueCheck("shipment_id_unique", ["shipment_id"])]),
        expect_no_rows(
            "old_rows_reproduced",
            reconcile_multisets(legacy, build_legacy_view(warehouse)),
        ),
    ]
    id_checks = []
    for dimension in DIMENSIONS:
        members = warehouse.read(dimension.name)
        key = dimension.id_column
        reports.append(quality_report(members, [UniqueCheck(f"{key}_unique", [key])]))
        if published.has(dimension.name):
            missing_members = published.read(dimension.name).subtract(members)
            reports.append(expect_no_rows(f"{key}_unchanged", missing_members))
        shipments = dimension_lookup(shipments, members, key, found=f"{key}_found")
        id_checks += [not_null(key), RuleCheck(f"{key}_resolves", col(f"{key}_found"))]
    return union_all([*reports, quality_report(shipments, id_checks)])


def build_shipment_overview(warehouse: Warehouse) -> DataFrame:
    """Return each shipment with its parsed transfer and agreement fields and history row count."""
    shipments = warehouse.read(SHIPMENTS).select(
        "shipment_id", "order_id", "amount", "state", *DIMENSION_IDS
    )
    for dimension, packed in PACKED_FIELDS_BY_DIMENSION.items():
        members = warehouse.read(dimension.name)
        shipments = dimension_lookup(
            shipments, members, dimension.id_column, list(packed.fields)
        )
    history_counts = (
        warehouse.read(STATES)
        .groupBy("shipment_id")
        .agg(count("*").alias("history_rows"))
    )
    return dimension_lookup(shipments, history_counts, "shipment_id", ["history_rows"])


def _extend_dimension(
    warehouse: Warehouse, dimension: Dimension, keys: DataFrame
) -> DataFrame:
    new_members = extract_dimension(keys, dimension, warehouse.get(dimension.name))
    if dimension in PACKED_FIELDS_BY_DIMENSION:
        new_members = PACKED_FIELDS_BY_DIMENSION[dimension].unpack(new_members)
    warehouse.extend(dimension.name, new_members)
    return warehouse.read(dimension.name)


def _refresh_shipments(warehouse: Warehouse, new_facts: DataFrame) -> None:
    """Recompute the shipments affected by `new_facts` and write only new or changed rows."""
    old_shipments, old_states = (
        materialize(
            filter_by_keys(warehouse.read(table), new_facts, "shipment_id"), table
        )
        for table in (SHIPMENTS, STATES)
    )
    facts = materialize(
        new_facts.unionByName(_reconstruct_keyed_rows(old_states, old_shipments)),
        "keyed-shipping",
    )
    shipments = materialize(_get_latest_shipments(facts), SHIPMENTS)
    for table, key, before, after in (
        (SHIPMENTS, "shipment_id", old_shipments, shipments),
        (STATES, "row_id", old_states, _states(facts, shipments)),
    ):
        warehouse.fold_patches(table)
        warehouse.patch(table, key, compute_patch(before, after, key))


def _get_latest_shipments(facts: DataFrame) -> DataFrame:
    return latest_per_key(facts.drop("run_no"), ["shipment_id"], SHIPMENT_VERSION)


def _states(facts: DataFrame, shipments: DataFrame) -> DataFrame:
    attributes = struct(*ATTRIBUTES)
    overrides = when(attributes != col("attributes_now"), attributes).alias(
        "attributes_then"
    )
    return _join_current_attributes(facts, shipments).select(
        *STATE_COLUMNS, "run_no", overrides
    )


def _reconstruct_keyed_rows(states: DataFrame, shipments: DataFrame) -> DataFrame:
    """Restore the full attributes of each state row. This is the inverse of `_states`."""
    rows = _join_current_attributes(states, shipments)
    rows = rows.withColumn("attributes", coalesce("attributes_then", "attributes_now"))
    return rows.select(*STATE_COLUMNS, "run_no", "attributes.*")


def _join_current_attributes(rows: DataFrame, shipments: DataFrame) -> DataFrame:
    current = shipments.withColumn("attributes_now", struct(*ATTRIBUTES))
    return dimension_lookup(rows, current, "shipment_id", ["attributes_now"])

"""Shipping marts: delivery performance, charges and seller commission."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lower,
    regexp_replace,
    when,
)

from martkit.functions.dates import full_hours_between
from martkit.functions.money import MONEY_TOTAL, money_sum
from martkit.operators.joins import dimension_lookup
from martkit.operators.marts import MartSpec, build_period_mart
from martkit.operators.versions import latest_struct
from martkit.plans.migration.shipping_model import (
    AGREEMENT_DIMENSION,
    SHIPMENTS,
    STATES,
    migrate_shipping,
)
from martkit.plans.shop import SHIPMENT_VERSION, open_warehouse, table_path
from martkit.sources.parquet import write_table
from martkit.sources.tables import read_table


def shipping_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `shipping_mart`: milestones, delivery time, delay and charge for each shipment."""
    mart = summarise_shipments(read_table(spark, data_dir, "legacy_shipping"))
    return write_table(mart, table_path(spark, output_dir, "shipping_mart"))


def summarise_shipments(state_changes: DataFrame) -> DataFrame:
    """Reduce state changes to one row per shipment in a single aggregation.

    The seller, planned delivery time and charge come from the latest state change.
    """

    def first_state_ts(state: str) -> Column:
        return F.min(when(col("state") == state, col("state_ts")))

    charge = col("amount") * (col("transfer_rate") + col("country_rate"))
    shipments = (
        state_changes.withColumn("charge", charge.cast(MONEY_TOTAL))
        .groupBy("shipment_id")
        .agg(
            latest_struct(
                ["seller_id", "planned_ts", "charge"], SHIPMENT_VERSION
            ).alias("newest"),
            first_state_ts("booked").alias("booked_ts"),
            first_state_ts("delivered").alias("delivered_ts"),
            bool_or(col("state").eqNullSafe("returned")).alias("was_returned"),
        )
    )
    is_late = col("delivered_ts") > col("newest.planned_ts")
    delay_hours = full_hours_between("newest.planned_ts", "delivered_ts")
    return shipments.select(
        "shipment_id",
        "newest.*",
        "booked_ts",
        "delivered_ts",
        datediff("delivered_ts", "booked_ts").alias("delivery_days"),
        is_late.alias("is_late"),
        when(is_late, delay_hours).when(~is_late, 0).alias("delay_hours"),
        "was_returned",
    )


def seller_commission_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the commission each seller owes per delivery month from the migrated model.

    Migrates the legacy table first if the model is not in the warehouse yet. Commission applies to
    shipments that were delivered and never returned, ignoring case and whitespace in state names.
    It is rounded to whole cents per shipment and attributed to the month of first delivery.
    `unbilled` counts shipments with no amount or no valid commission rate.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    if not warehouse.has(SHIPMENTS):
        migrate_shipping(read_table(spark, data_dir, "legacy_shipping"), warehouse)
    state = lower(regexp_replace("state", r"[\s\p{Z}]", ""))
    deliveries = (
        warehouse.read(STATES)
        .filter(state.isin("delivered", "returned"))
        .groupBy("shipment_id")
        .agg(
            F.min("state_ts").alias("delivered_ts"),
            bool_or(state == "returned").alias("back"),
        )
    )
    delivered = warehouse.read(SHIPMENTS).join(
        deliveries.filter("NOT back"), "shipment_id"
    )
    agreements = warehouse.read(AGREEMENT_DIMENSION.name)
    commission_due = (col("amount") * col("commission")).cast(MONEY_TOTAL)
    measures = {
        "shipments": count("*"),
        "unbilled": count_if(commission_due.isNull()),
        "turnover": money_sum("amount"),
        "commission_due": money_sum(commission_due),
    }
    return build_period_mart(
        dimension_lookup(
            delivered, agreements, AGREEMENT_DIMENSION.id_column, ["commission"]
        ),
        MartSpec("delivered_ts", "month", "delivery_month", ["seller_id"], measures),
    )

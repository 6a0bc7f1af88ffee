"""Marts built on the sale fact table. Any job that changes it refreshes all existing marts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from martkit.functions.money import money_sum, zero_if_null
from martkit.operators.checks import (
    RuleCheck,
    UniqueCheck,
    quality_report,
    raise_on_errors,
    union_all,
)
from martkit.operators.facts import FactChanges
from martkit.operators.joins import dimension_lookup
from martkit.operators.marts import MartSpec, reclassified_rows, refresh_mart
from martkit.operators.versions import latest_per_key
from martkit.plans.loading.sales import CITY_DIMENSION
from martkit.plans.shop import SALE_FACT, signed_amount
from martkit.session import run_concurrently
from martkit.sources.parquet import overwrite_partitions
from martkit.sources.warehouse import Warehouse

COUNT_MART = "daily_sale_counts"
REVENUE_MART = "daily_revenue_mart"
CITY_MART = "daily_city_mart"
CATEGORY_MART = "daily_category_mart"
WEEKLY_MART = "weekly_category_mart"
PRODUCTS = "dim_product"
# Stored as a plain table outside the releases so that results from failed runs are retained too.
RUN_LOG = "run_checks"

_PRODUCT_VERSION = {"changed_at": "timestamp_ntz", "update_id": "bigint"}


def build_mart_specs(run_no: int = 0) -> dict[str, MartSpec]:
    """Return the mart specs keyed by table name.

    The daily category mart records `run_no` to show which run computed each date.
    """
    sale_count = {"sale_count": count("*")}
    buyers = {"buyers": count_distinct("customer_id")}
    revenue = {"revenue": money_sum(signed_amount("amount"))}
    gross = {"gross": money_sum("amount"), "run_no": lit(run_no)}
    unpriced_count = {"unpriced_count": count_if(isnull("amount"))}
    daily_spec = partial(MartSpec, "sold_at", "day", "sale_date")
    weekly_spec = partial(MartSpec, "sold_at", "week", "week_start")
    return {
        COUNT_MART: daily_spec([], sale_count),
        REVENUE_MART: daily_spec([], sale_count | revenue),
        CITY_MART: daily_spec(
            [CITY_DIMENSION.id_column], sale_count | buyers | revenue
        ),
        CATEGORY_MART: daily_spec(["category"], sale_count | buyers | gross),
        WEEKLY_MART: weekly_spec(["category"], sale_count | unpriced_count | revenue),
    }


def update_products(
    warehouse: Warehouse, products: DataFrame, updates: DataFrame | None = None
) -> DataFrame | None:
    """Write the product dimension from each product's latest update, falling back to `products`.

    Previously applied updates are included. Returns the sales whose category changed, or None if
    no category changed.
    """
    previous_dim = warehouse.get(PRODUCTS)
    null_version = [
        lit(None).cast(dtype).alias(name) for name, dtype in _PRODUCT_VERSION.items()
    ]
    versions = products.select(
        "product_id", "category", "brand", "list_price", *null_version
    )
    for changes in (previous_dim, updates):
        if changes is not None:
            versions = versions.union(
                changes.filter(isnotnull("update_id")).select(*versions.columns)
            )
    updated_dim = warehouse.write(
        PRODUCTS, latest_per_key(versions, ["product_id"], [*_PRODUCT_VERSION])
    )
    if previous_dim is None:
        return None
    sales = warehouse.read(SALE_FACT.name)
    return reclassified_rows(sales, previous_dim, updated_dim, "product_id", "category")


def refresh_marts(
    warehouse: Warehouse,
    changes: FactChanges,
    required_mart: str | None = None,
    reclassified: DataFrame | None = None,
    run_no: int | None = None,
) -> None:
    """Recompute the periods affected by `changes` in every existing mart.

    `required_mart` is built if it doesn't exist yet. Marts grouped by category also recompute the
    periods containing `reclassified` sales. `run_no` defaults to the pending release number.
    """

    def refresh_table(table: str, spec: MartSpec) -> None:
        existing = warehouse.get(table)
        mart_changes = changes
        by_category = "category" in spec.dimensions
        if by_category and reclassified is not None:
            mart_changes = SALE_FACT.also_touching(changes, reclassified)
        if existing is None:
            fact = warehouse.read(SALE_FACT.name)
        else:
            fact = SALE_FACT.read_around(warehouse, mart_changes, spec.period)
        if by_category:
            fact = dimension_lookup(
                fact, warehouse.read(PRODUCTS), "product_id", ["category"]
            )
        flag_column = "recomputed" if table == CATEGORY_MART else None
        mart = refresh_mart(existing, fact, mart_changes.times, spec, flag_column)
        if table == CITY_MART:
            mart = dimension_lookup(
                mart, warehouse.read(CITY_DIMENSION.name), "city_key", ["city_name"]
            )
            mart = mart.select("sale_date", "city_key", "city_name", *spec.measures)
        warehouse.write(table, mart)

    specs = build_mart_specs(run_no or warehouse.release_no + 1)
    tables = [
        table for table in specs if table == required_mart or warehouse.has(table)
    ]
    run_concurrently(
        warehouse.spark,
        *[partial(refresh_table, table, specs[table]) for table in tables],
    )


def validate_and_publish(warehouse: Warehouse, run_id: str) -> None:
    """Run data quality checks, log the results, and publish only if they pass.

    Sale IDs must be unique and every mart's totals must reconcile with the fact table.
    """
    fact = warehouse.read(SALE_FACT.name)
    specs = build_mart_specs()
    measures = specs[REVENUE_MART].measures
    reconciliations = {
        f"{table}_{name}_equals_fact": col(name)
        == warehouse.read(table).select(zero_if_null(F.sum(name))).scalar()
        for table, spec in specs.items()
        for name in measures
        if warehouse.has(table) and name in spec.measures
    }
    reports = [quality_report(fact, [UniqueCheck("sale_id_unique", ["sale_id"])])]
    if checks := [RuleCheck(name, col(name)) for name in reconciliations]:
        fact_totals = fact.agg(
            *[measure.alias(name) for name, measure in measures.items()]
        )
        reports.append(quality_report(fact_totals.withColumns(reconciliations), checks))
    report = union_all(reports).withColumn("run", lit(run_id))
    run_log = overwrite_partitions(report, f"{warehouse.location}/{RUN_LOG}", ["run"])
    raise_on_errors(run_log.filter(col("run") == run_id))
    warehouse.publish()

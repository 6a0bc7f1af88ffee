"""Business definitions shared across jobs."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, when

from martkit.functions import ColumnOrName, as_column
from martkit.functions.dates import start_of
from martkit.operators.facts import FactTable
from martkit.session import new_scratch_path
from martkit.sources.tables import read_table
from martkit.sources.warehouse import Warehouse

# The last day of the reporting year, and the default as-of date of the marts.
YEAR_END = date(2024, 12, 31)

CLOSED = "closed"
ORDER_STATUSES = ("new", "paid", "shipped", CLOSED, "cancelled")

# Ordering columns used to select the latest version of a sale, order status or shipment.
SALE_VERSION = ("batch_date", "record_id")
STATUS_VERSION = ("changed_at", "log_id")
SHIPMENT_VERSION = ("state_ts", "row_id")

SALE_FACT = FactTable(
    "sale_fact", key="sale_id", version=SALE_VERSION, time_column="sold_at"
)

# POS terminals that don't send a status yet only report completed sales.
DEFAULT_SALE_STATUS = "shipped"


@dataclass(frozen=True)
class BatchRange:
    """A half-open range [`start`, `end`) of daily batches. None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __str__(self) -> str:
        return f"{self.start or ''}..{self.end or ''}"

    @classmethod
    def parse(cls, text: str) -> "BatchRange":
        """Parse a range string, such as `2024-12-01..2024-12-31` or `2024-12-31..`."""
        start, end = (
            date.fromisoformat(bound) if bound else None for bound in text.split("..")
        )
        return cls(start, end)

    @classmethod
    def spanning(cls, df: DataFrame) -> "BatchRange":
        """Return the smallest range containing every `batch_date` in `df`."""
        min_date, max_date = df.agg(F.min("batch_date"), F.max("batch_date")).first()
        return cls(
            min_date,
            max_date + timedelta(days=1) if max_date and max_date < date.max else None,
        )

    def holds(self) -> Column:
        """Return whether a row's `batch_date` is in the range."""
        condition = lit(True) if self.start is None else col("batch_date") >= self.start
        return (
            condition
            if self.end is None
            else condition & (col("batch_date") < self.end)
        )

    def covers(self, time_column: str) -> Column:
        """Return whether the timestamp in `time_column` falls on a date in the range."""
        condition = (
            lit(True)
            if self.start is None
            else col(time_column) >= start_of(self.start)
        )
        return (
            condition
            if self.end is None
            else condition & (col(time_column) < start_of(self.end))
        )


# The feed's rollout phases: a historical backfill, a one-month catch-up, then a daily run.
BACKFILL = BatchRange(end=date(2024, 12, 1))
CATCH_UP = BatchRange(BACKFILL.end, YEAR_END)
LAST_DAY = BatchRange(start=YEAR_END)
RUNS = (BACKFILL, CATCH_UP, LAST_DAY)


def table_path(spark: SparkSession, output_dir: str | None, table: str) -> str:
    """Return the output path for a non-warehouse table, defaulting to a new scratch path."""
    return f"{output_dir}/{table}" if output_dir else new_scratch_path(spark, table)


def open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    """Open the warehouse at `warehouse_dir`, or a new one in the shared folder."""
    return Warehouse(spark, warehouse_dir or new_scratch_path(spark, "warehouse"))


def read_closed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read closed orders. The status must match exactly, including case and whitespace."""
    return read_table(spark, data_dir, "shop_orders").filter(col("status") == CLOSED)


def read_sale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sale feed records that have a non-null `sale_id`."""
    return read_table(spark, data_dir, "sale_feed").filter(isnotnull("sale_id"))


def is_refund() -> Column:
    """Return whether a sale's `status` is `refunded`. The result is never null."""
    return col("status").eqNullSafe("refunded")


def signed_amount(amount: ColumnOrName) -> Column:
    """Return a sale's signed revenue. Refunds arrive as positive amounts and are negated."""
    return when(is_refund(), -as_column(amount)).otherwise(as_column(amount))


def categories_by_sku(products: DataFrame) -> DataFrame:
    """Return one category per SKU, resolving duplicate SKUs by the lowest `product_id`."""
    return products.groupBy("sku").agg(
        min_by("category", "product_id").alias("category")
    )

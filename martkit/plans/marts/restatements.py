"""Breakdown of changes to previously published revenue, by cause."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    isnotnull,
    max_by,
    struct,
    to_date,
    when,
)

from martkit.functions.money import money_sum
from martkit.functions.parsing import parse_amount
from martkit.plans.shop import BACKFILL, SALE_VERSION, read_sale_versions, signed_amount


def mart_restatement_report(
    spark: SparkSession, data_dir: str, published_before: date = BACKFILL.end
) -> DataFrame:
    """Report how later batches restated the revenue for each date before `published_before`.

    `new_revenue = old_revenue + late_sales + moved_in + corrections - moved_out`. Each sale's old
    and new versions come from a single aggregation, which avoids a fact-to-fact join.
    """
    amount = signed_amount(parse_amount("amount"))
    sale = struct(to_date("sold_at").alias("day"), amount.alias("value"))
    version = struct(*SALE_VERSION)
    was_published = col("batch_date") < published_before
    sales = (
        read_sale_versions(spark, data_dir)
        .withColumn("sale", sale)
        .filter(isnotnull("sold_at") & isnotnull("sale.value"))
        .groupBy("sale_id")
        .agg(
            max_by("sale", when(was_published, version)).alias("old"),
            max_by("sale", version).alias("new"),
        )
    )
    sale_dates = sales.withColumn(
        "sale_date", explode(array_distinct(array("old.day", "new.day")))
    )
    is_old_date, is_new_date = (
        expr(f"{side}.day <=> sale_date") for side in ("old", "new")
    )
    old_amount = col("old.value")
    new_amount = col("new.value")

    def sum_if(name: str, value: Column, condition: Column) -> Column:
        return money_sum(when(condition, value)).alias(name)

    return (
        sale_dates.filter(col("sale_date") < published_before)
        .groupBy("sale_date")
        .agg(
            sum_if("old_revenue", old_amount, is_old_date),
            sum_if("late_sales", new_amount, old_amount.isNull()),
            sum_if("moved_in", new_amount, old_amount.isNotNull() & ~is_old_date),
            sum_if("moved_out", old_amount, ~is_new_date),
            sum_if("corrections", new_amount - old_amount, is_old_date & is_new_date),
            sum_if("new_revenue", new_amount, is_new_date),
        )
    )

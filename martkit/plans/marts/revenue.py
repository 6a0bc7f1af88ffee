"""Revenue marts by month, geography and product. Orders are aggregated before dimension joins."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    grouping_id,
    isnotnull,
    row_number,
    try_divide,
)

from martkit.functions.dates import period_start
from martkit.functions.money import (
    MONEY_TOTAL,
    WIDE_MONEY_TOTAL,
    line_amount,
    money_sum,
)
from martkit.operators.joins import dimension_lookup, join_groups, skewed_lookup
from martkit.operators.marts import MartSpec, build_period_mart
from martkit.plans.shop import read_closed_orders
from martkit.session import materialize
from martkit.sources.tables import read_table

GEOGRAPHY = ("country", "region_name", "city_name")


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add order, customer, city and product attributes to every order line.

    `complete` indicates whether all four lookups matched. Unmatched lines are retained.
    """
    order_lines, orders, shoppers, cities, products = (
        read_table(spark, data_dir, name)
        for name in ("order_positions", "shop_orders", "shoppers", "cities", "products")
    )
    # Join orders to shoppers first so the much larger order lines table is shuffled only once.
    enriched_orders = skewed_lookup(
        orders, shoppers, "customer_id", ["segment", "city_id"], "order_id"
    )
    enriched_lines = (
        dimension_lookup(
            order_lines,
            enriched_orders,
            "order_id",
            ["customer_id", "segment", "city_id"],
        )
        .transform(
            dimension_lookup, cities, "city_id", ["city_name", "country"], "has_city"
        )
        .transform(
            dimension_lookup,
            products,
            "product_id",
            ["category", "brand"],
            "has_product",
        )
        .withColumn("complete", col("has_city") & col("has_product"))
    )
    attributes = ("customer_id", "segment", "city_name", "country", "category", "brand")
    return enriched_lines.select("position_id", "order_id", *attributes, "complete")


def monthly_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate closed order counts, buyers and amounts by month, channel and customer segment."""
    measures = {
        "orders": count("*"),
        "priced": count("amount"),
        "spend": F.sum("amount"),
        "least": F.min("amount"),
        "greatest": F.max("amount"),
    }
    buyer_totals = build_period_mart(
        read_closed_orders(spark, data_dir).filter(isnotnull("order_ts")),
        MartSpec(
            "order_ts", "month", "order_month", ["channel", "customer_id"], measures
        ),
    )
    shoppers = read_table(spark, data_dir, "shoppers")
    return (
        dimension_lookup(buyer_totals, shoppers, "customer_id", ["segment"])
        .groupBy("order_month", "channel", "segment")
        .agg(
            F.sum("orders").alias("order_count"),
            count("customer_id").alias("buyers"),
            F.sum("spend").cast(MONEY_TOTAL).alias("revenue"),
            try_divide(F.sum("spend").cast("double"), F.sum("priced")).alias(
                "avg_amount"
            ),
            F.min("least").alias("min_amount"),
            F.max("greatest").alias("max_amount"),
        )
    )


def revenue_rollup_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up closed orders by city, region and country, with a grand total at `depth` 0.

    Each customer belongs to one city, so counting customer rows gives distinct buyers at any depth.
    """
    buyer_totals = (
        read_closed_orders(spark, data_dir)
        .groupBy("customer_id")
        .agg(count("*").alias("orders"), F.sum("amount").alias("spend"))
    )
    shoppers = read_table(spark, data_dir, "shoppers")
    cities = read_table(spark, data_dir, "cities")
    return (
        buyer_totals.transform(dimension_lookup, shoppers, "customer_id", ["city_id"])
        .transform(dimension_lookup, cities, "city_id", GEOGRAPHY)
        .rollup(*GEOGRAPHY)
        .agg(
            (len(GEOGRAPHY) - bit_count(grouping_id())).alias("depth"),
            F.sum("orders").alias("order_count"),
            count("customer_id").alias("buyers"),
            money_sum("spend").alias("revenue"),
        )
        .select("depth", *GEOGRAPHY, "order_count", "buyers", "revenue")
    )


def top_products_mart(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by revenue per month and category, with the category total."""
    order_months = (
        read_closed_orders(spark, data_dir)
        .filter(isnotnull("order_ts"))
        .select("order_id", period_start("order_ts", "month").alias("order_month"))
    )
    product_sales = (
        read_table(spark, data_dir, "order_positions")
        .filter(isnotnull("price") & isnotnull("quantity"))
        .join(order_months, "order_id")
        .groupBy("order_month", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(line_amount("price", "discount", "quantity")).alias("revenue"),
        )
    )
    products = read_table(spark, data_dir, "products")
    product_sales = dimension_lookup(
        product_sales, products, "product_id", ["category"], how="inner"
    )
    product_sales = materialize(product_sales, "monthly-products")
    group_keys = ["order_month", "category"]
    # Filtering on the row number lets each task keep only its top N per group before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("revenue"), "product_id")
    top_products = product_sales.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    category_totals = product_sales.groupBy(*group_keys).agg(
        F.sum("revenue").cast(WIDE_MONEY_TOTAL).alias("category_revenue")
    )
    return join_groups(top_products, category_totals, group_keys).select(
        *group_keys, "place", "product_id", "units", "revenue", "category_revenue"
    )

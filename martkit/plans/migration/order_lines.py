"""Reconcile migrated order lines by content, since the migration does not preserve their ids."""

from pyspark.sql import DataFrame

from martkit.operators.reconcile import reconcile_multisets

LINE_CONTENT = ("order_id", "product_id", "quantity")


def reconcile_order_lines(original: DataFrame, migrated: DataFrame) -> DataFrame:
    """Count missing and extra occurrences of each line. An order may contain duplicate lines."""
    return reconcile_multisets(
        original.select(*LINE_CONTENT), migrated.select(*LINE_CONTENT)
    )

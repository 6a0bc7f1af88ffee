"""Predict each buyer's probability of a repeat purchase in the next quarter."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    when,
)

from martkit.functions.money import money_sum
from martkit.plans.rfm.metrics import RFM_METRIC_COLUMNS, filter_eligible_orders
from martkit.plans.shop import read_closed_orders, table_path
from martkit.session import materialize
from martkit.sources.parquet import write_table
from martkit.sources.tables import read_table

# Recency is capped because repeat-purchase odds decline steadily only until a buyer has churned.
# The cap also prevents an order misdated by decades from flattening the fitted slope.
FEATURES = ("least(recency_days / 365, 2)", "log1p(order_count)", "log1p(total_spend)")

# Round stored weights to this many decimal places; further digits vary with summation order.
_WEIGHT_PLACES = 6


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_cutoff: date = date(2024, 6, 30),
    scoring_cutoff: date = date(2024, 9, 30),
    scoring_end: date = date(2024, 12, 31),
) -> DataFrame:
    """Train on repeat purchases between the two cutoffs and score buyers as of `scoring_cutoff`.

    No data after `scoring_cutoff` leaks into the model; later orders up to `scoring_end` only set
    the `bought_again` label. Writes the model to `repeat_purchase_model` and its holdout ROC AUC,
    alongside a recency-only baseline, to `repeat_purchase_quality`.
    """
    shoppers = read_table(spark, data_dir, "shoppers")
    orders = read_closed_orders(spark, data_dir)
    training_df = _build_labelled_buyers(
        orders, shoppers, training_cutoff, scoring_cutoff
    )
    model = write_table(
        fit_repeat_model(training_df),
        table_path(spark, output_dir, "repeat_purchase_model"),
    )
    predictions = predict_repeat(
        _build_labelled_buyers(orders, shoppers, scoring_cutoff, scoring_end), model
    )
    write_table(
        _evaluate_predictions(predictions),
        table_path(spark, output_dir, "repeat_purchase_quality"),
    )
    return predictions.select(
        "customer_id", *RFM_METRIC_COLUMNS, "probability", "bought_again"
    )


def fit_repeat_model(buyers: DataFrame) -> DataFrame:
    """Fit a logistic regression on `FEATURES` and return its intercept and weights as one row."""
    intercept, weights = 0.0, [0.0] * len(FEATURES)
    if not buyers.isEmpty():
        training_df = buyers.select(
            array_to_vector(array(*map(expr, FEATURES))).alias("features"),
            col("bought_again").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.001, tol=1e-5).fit(training_df)
        intercept = round(model.intercept, _WEIGHT_PLACES)
        weights = model.coefficients.toArray().round(_WEIGHT_PLACES).tolist()
    return buyers.sparkSession.range(1).select(
        lit(intercept).alias("intercept"),
        lit(list(FEATURES)).alias("features"),
        lit(weights).alias("weights"),
    )


def predict_repeat(buyers: DataFrame, model: DataFrame) -> DataFrame:
    """Add each buyer's repeat-purchase `probability` using a stored model, without a shuffle."""
    params = model.first()
    terms = (
        expr(feature) * weight
        for feature, weight in zip(params.features, params.weights)
    )
    return buyers.withColumn(
        "probability", 1 / (1 + exp(-sum(terms, lit(params.intercept))))
    )


def _build_labelled_buyers(
    orders: DataFrame, shoppers: DataFrame, cutoff: date, end: date
) -> DataFrame:
    """Compute RFM metrics for buyers as of `cutoff`, labelled by whether they reorder by `end`."""
    in_feature_period = col("order_date") <= cutoff
    last_order_date = F.max(when(in_feature_period, col("order_date")))
    buyers = (
        filter_eligible_orders(orders, end)
        .groupBy("customer_id")
        .agg(
            datediff(lit(cutoff), last_order_date).alias("recency_days"),
            count_if(in_feature_period).alias("order_count"),
            money_sum(when(in_feature_period, col("amount"))).alias("total_spend"),
            bool_or(~in_feature_period).alias("bought_again"),
        )
        .filter(col("order_count") > 0)
    )
    return materialize(
        buyers.join(shoppers.select("customer_id"), "customer_id"), "buyers"
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    has_both_classes = (
        predictions.select(count_distinct("bought_again")).first()[0] == 2
    )

    def compute_roc_auc(score: Column) -> Column:
        eval_df = predictions.select(
            score.cast("double").alias("rawPrediction"),
            col("bought_again").cast("double").alias("label"),
        )
        auc = (
            BinaryClassificationEvaluator(numBins=0).evaluate(eval_df)
            if has_both_classes
            else None
        )
        return lit(auc).cast("double")

    return predictions.agg(
        count("*").alias("buyers"),
        avg(col("bought_again").cast("double")).alias("repeat_rate"),
        avg("probability").alias("mean_probability"),
        compute_roc_auc(col("probability")).alias("model_auc"),
        compute_roc_auc(-col("recency_days")).alias("recency_auc"),
    )

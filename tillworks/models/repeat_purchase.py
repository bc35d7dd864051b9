"""Predict each customer's repeat purchase probability with logistic regression on their order history."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from tillworks.functions.dates import day_of, day_start
from tillworks.sources.tables import materialize

PREDICTION_HORIZON = timedelta(days=90)
FEATURE_COLUMNS = (
    "prior_orders",
    "days_since_last",
    "days_since_first",
    "orders_last_quarter",
    "orders_last_year",
)


def histories(orders: DataFrame, cutoff: date) -> DataFrame:
    """Build per-customer features from orders before ``cutoff``, with a ``reordered`` label for the horizon after it."""
    age_days = datediff(lit(cutoff), day_of("order_date"))
    prior_age_days = when(age_days > 0, age_days)
    return (
        orders.filter(col("order_date") < day_start(cutoff + PREDICTION_HORIZON))
        .groupBy("customer_id")
        .agg(
            count(prior_age_days).alias("prior_orders"),
            F.min(prior_age_days).alias("days_since_last"),
            F.max(prior_age_days).alias("days_since_first"),
            count_if(prior_age_days <= 90).alias("orders_last_quarter"),
            count_if(prior_age_days <= 365).alias("orders_last_year"),
            bool_or(age_days <= 0).alias("reordered"),
        )
        .filter(col("prior_orders") > 0)
    )


def fit(orders: DataFrame, cutoff: date, model_path: str) -> None:
    """Train and save the model, using the last horizon that ends by ``cutoff`` to avoid leaking later orders."""
    examples = _with_features(
        materialize(histories(orders, cutoff - PREDICTION_HORIZON), "histories")
    )
    train_df = examples.select(
        "features", col("reordered").cast("double").alias("label")
    )
    # Add one all-zero example per class (Laplace smoothing) so the fit is defined even with no order history.
    zero_rows = orders.sparkSession.range(2, numPartitions=1).withColumns(
        {name: lit(0) for name in FEATURE_COLUMNS}
    )
    pseudo_examples = _with_features(zero_rows).select(
        "features", col("id").cast("double").alias("label")
    )
    LogisticRegression(regParam=0.001).fit(
        train_df.unionByName(pseudo_examples)
    ).write().overwrite().save(model_path)


def score(customer_histories: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``probability`` of reordering within the horizon to the output of ``histories``."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_features(customer_histories)
    )
    return scored.select(
        *customer_histories.columns,
        vector_to_array("probability")[1].alias("probability")
    )


def _with_features(customer_histories: DataFrame) -> DataFrame:
    # The log transform understates years of inactivity, so raw recency is also included as a feature.
    features = array(
        *map(log1p, FEATURE_COLUMNS), col("days_since_last").cast("double")
    )
    return customer_histories.withColumn("features", array_to_vector(features))

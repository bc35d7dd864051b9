"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, datediff, lit, log1p

from tillworks.functions.dates import day_of, day_start
from tillworks.reports.customers import compute_customer_totals
from tillworks.sources.schemas import COMPLETED

RFM_COLUMNS = ("recency_days", "order_count", "total_spent")


def compute_rfm_metrics(orders: DataFrame, run_date: date) -> DataFrame:
    """Compute recency, order count and total spend per customer from paid, completed orders before the run date."""
    is_eligible = (
        (col("status") == COMPLETED)
        & (col("total_amount") > 0)
        & (col("order_date") < day_start(run_date))
    )
    recency = datediff(lit(run_date), day_of("last_order"))
    return (
        compute_customer_totals(orders.filter(is_eligible))
        .withColumn("recency_days", recency)
        .select("customer_id", *RFM_COLUMNS)
    )


def fit(
    rfm_df: DataFrame, model_path: str, num_segments: int = 5, seed: int = 0
) -> None:
    """Train and save the model on the output of ``compute_rfm_metrics``, which must not be empty."""
    stages = [
        StandardScaler(inputCol="logs", outputCol="point", withMean=True),
        KMeans(
            featuresCol="point",
            predictionCol="segment",
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=0.01,
        ),
    ]
    Pipeline(stages=stages).fit(_with_log_features(rfm_df)).write().overwrite().save(
        model_path
    )


def score(rfm_df: DataFrame, model_path: str) -> DataFrame:
    """Assign each customer a ``segment`` using the saved model."""
    return (
        PipelineModel.load(model_path)
        .transform(_with_log_features(rfm_df))
        .select(*rfm_df.columns, "segment")
    )


def _with_log_features(rfm_df: DataFrame) -> DataFrame:
    """Log-transform the long-tailed RFM metrics so that the largest accounts do not each get their own segment."""
    return rfm_df.withColumn("logs", array_to_vector(array(*map(log1p, RFM_COLUMNS))))

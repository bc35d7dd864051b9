"""Named queries that run the models. Predictive models are backtested: trained as of a past date, then compared with actuals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from tillworks.functions.dates import day_start, resolve_run_date
from tillworks.models import (
    demand,
    recommendations,
    repeat_purchase,
    run_times,
    segments,
)
from tillworks.sources.folders import resolve_output_dir
from tillworks.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, QUERY_LOG
from tillworks.sources.tables import materialize, read_table, read_tables, write_parquet


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Cluster paying customers into five segments by recency, frequency and monetary value (RFM)."""
    orders = read_table(spark, data_dir, ORDERS)
    rfm_metrics = materialize(
        segments.compute_rfm_metrics(orders, resolve_run_date(run_date)), "measures"
    )
    if rfm_metrics.isEmpty():
        return rfm_metrics.withColumn("segment", lit(0))
    model_path = f"{resolve_output_dir(spark, data_dir, output_dir)}/segment_model"
    segments.fit(rfm_metrics, model_path)
    return segments.score(rfm_metrics, model_path)


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Return each customer's 90-day reorder probability as of 90 days ago, with the actual outcome."""
    orders = read_table(spark, data_dir, ORDERS)
    cutoff = resolve_run_date(run_date) - repeat_purchase.PREDICTION_HORIZON
    model_path = (
        f"{resolve_output_dir(spark, data_dir, output_dir)}/repeat_purchase_model"
    )
    repeat_purchase.fit(orders, cutoff, model_path)
    scored = repeat_purchase.score(
        repeat_purchase.histories(orders, cutoff), model_path
    )
    return scored.select("customer_id", "prior_orders", "reordered", "probability")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write each customer's top ten recommendations among unpurchased products, as of 90 days ago."""
    cutoff = resolve_run_date(run_date) - timedelta(days=90)
    tables = read_tables(spark, data_dir, ORDERS, ORDER_ITEMS, PRODUCTS)
    purchases = materialize(
        recommendations.get_purchases_before(*tables, cutoff), "purchases"
    )
    output_root = resolve_output_dir(spark, data_dir, output_dir)
    recommendations.fit(purchases, f"{output_root}/recommendation_model")
    return write_parquet(
        recommendations.recommend_products(
            purchases, f"{output_root}/recommendation_model"
        ),
        f"{output_root}/suggestions",
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write forecast and actual daily orders per category for the last four weeks."""
    actuals = materialize(
        demand.compute_daily_demand(
            *read_tables(spark, data_dir, ORDERS, ORDER_ITEMS, PRODUCTS)
        ),
        "demand",
    )
    forecast_vs_actual = (
        demand.forecast_demand(
            actuals, resolve_run_date(run_date) - timedelta(days=28), days=28
        )
        .join(actuals, ["category", "day"], "left")
        .select(
            "category",
            "day",
            zeroifnull("orders").alias("actual_orders"),
            "forecast_orders",
        )
    )
    return write_parquet(
        forecast_vs_actual,
        f"{resolve_output_dir(spark, data_dir, output_dir)}/demand_forecast",
    )


def statement_time_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Return actual and predicted run times for the last week's executions, training on earlier executions."""
    executions = materialize(
        run_times.get_valid_executions(read_table(spark, data_dir, QUERY_LOG)),
        "executions",
    )
    is_before_cutoff = col("started_at") < day_start(
        resolve_run_date(run_date) - timedelta(days=7)
    )
    model_path = f"{resolve_output_dir(spark, data_dir, output_dir)}/run_time_model"
    run_times.fit(executions.filter(is_before_cutoff), model_path)
    return run_times.score(executions.filter(~is_before_cutoff), model_path).select(
        "exec_id", "exec_ms", "expected_ms"
    )

"""Daily demand forecast per product category, modelled as seasonality times the category's recent level.

Seasonality (day of week, annual cycle and trend) is a Poisson regression pooled over all categories, because
most categories have too few daily sales to estimate it individually.
"""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    sin,
)

from tillworks.functions.dates import day_of
from tillworks.reports.lines import join_product_category
from tillworks.sources.tables import materialize

DAYS_PER_YEAR = 365.25

# Half-lives of the exponential decay weights used to estimate seasonality and each category's level.
SEASONALITY_HALF_LIFE_DAYS = 365
LEVEL_HALF_LIFE_DAYS = 28


def compute_daily_demand(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the ``orders`` with a line item in each ``category`` per ``day``. Days without orders are omitted."""
    order_categories = (
        join_product_category(order_items, products.dropna(subset="category"))
        .select("order_id", "category")
        .distinct()
    )
    dated_orders = order_categories.join(orders.dropna(subset="order_date"), "order_id")
    return dated_orders.groupBy("category", day_of("order_date").alias("day")).agg(
        count("*").alias("orders")
    )


def forecast_demand(demand: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """Return ``forecast_orders`` per category and day, starting at ``first_day``.

    ``demand`` is the output of ``compute_daily_demand``. Only rows before ``first_day`` are used for training.
    """
    history = demand.filter(col("day") < first_day)
    if history.isEmpty():
        return history.select("category", "day", lit(0.0).alias("forecast_orders"))
    seasonality = _fit_seasonality(
        history, first_day, first_day + timedelta(days=days - 1)
    )

    recency_weight = _decay_weight(first_day, LEVEL_HALF_LIFE_DAYS)
    expected_total = (
        seasonality.filter(col("day") < first_day)
        .agg(F.sum(recency_weight * col("expected")))
        .first()[0]
    )
    levels = history.groupBy("category").agg(
        (F.sum(recency_weight * col("orders")) / expected_total).alias("level")
    )
    horizon = sequence(lit(first_day), date_add(lit(first_day), days - 1))
    category_days = levels.withColumn("day", explode(horizon)).join(seasonality, "day")
    return category_days.select(
        "category", "day", (col("level") * col("expected")).alias("forecast_orders")
    )


def _fit_seasonality(history: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Fit the pooled model and return total ``expected`` demand per day from the start of history to ``last_day``."""
    date_range = history.agg(sequence(F.min("day"), lit(last_day)).alias("days"))
    daily_totals = history.groupBy("day").agg(F.sum("orders").alias("label"))
    calendar = materialize(
        date_range.select(explode("days").alias("day"))
        .join(daily_totals, "day", "left")
        .fillna(0),
        "days",
    )

    years = datediff("day", lit(first_day)) / DAYS_PER_YEAR
    weekday_dummies = [
        (F.weekday("day") == weekday).cast("double") for weekday in range(1, 7)
    ]
    fourier_terms = [trig_fn(2 * math.pi * years) for trig_fn in (sin, cos)]
    calendar = calendar.withColumn(
        "features", array_to_vector(array(*weekday_dummies, *fourier_terms, years))
    )
    train_df = calendar.filter(col("day") < first_day).withColumn(
        "weight", _decay_weight(first_day, SEASONALITY_HALF_LIFE_DAYS)
    )
    model = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=0.001
    ).fit(train_df)
    return model.transform(calendar).select("day", col("prediction").alias("expected"))


def _decay_weight(first_day: date, half_life_days: int) -> Column:
    return F.pow(0.5, datediff(lit(first_day), "day") / half_life_days)

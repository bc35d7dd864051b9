"""Who the customers are, what they spend and how they return.

Orders are reduced per customer id before they meet the customer table, so an account with a large
share of all orders arrives at the join as one row. Names are not unique: reports by name merge namesakes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc_nulls_first,
    expr,
    greatest,
    lit,
    size,
    stddev_samp,
    trunc,
    zeroifnull,
)

from tillworks.functions.dates import (
    day_of,
    in_last_days,
    month_index,
    month_start,
    whole_years_between,
)
from tillworks.functions.numbers import mean, safe_divide
from tillworks.operators.windows import with_window_columns
from tillworks.sources.schemas import COMPLETED
from tillworks.sources.tables import materialize


def compute_customer_totals(orders: DataFrame) -> DataFrame:
    """Counts, spend and first and last order time per customer id. Figures that go unused cost nothing."""
    return orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        count("total_amount").alias("amount_count"),
        F.sum("total_amount").alias("total_spent"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def orders_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The number of orders per customer name, 0 for names that never ordered."""
    return (
        customers.join(compute_customer_totals(orders), "customer_id", "left")
        .groupBy("customer_name")
        .agg(zeroifnull(F.sum("order_count")).alias("order_count"))
    )


def orders_per_customer_preview(
    customers: DataFrame, orders: DataFrame, limit: int = 100
) -> DataFrame:
    """``orders_per_customer`` for the first ``limit`` names in code point order."""
    return orders_per_customer(customers, orders).orderBy("customer_name").limit(limit)


def frequent_big_spenders(
    customers: DataFrame,
    orders: DataFrame,
    amount_over: int = 500,
    orders_over: int = 5,
) -> DataFrame:
    """The name of each customer with more than ``orders_over`` orders above ``amount_over`` each."""
    large_orders = compute_customer_totals(
        orders.filter(col("total_amount") > amount_over)
    )
    frequent = large_orders.filter(col("order_count") > orders_over)
    return customers.join(frequent, "customer_id", "left_semi").select("customer_name")


def customer_report(
    customers: DataFrame,
    orders: DataFrame,
    days_back: int = 90,
    run_date: date | None = None,
) -> DataFrame:
    """Completed orders of the last ``days_back`` days per name, biggest spender first, unknown spend on top."""
    recent = orders.filter(
        (col("status") == COMPLETED) & in_last_days("order_date", days_back, run_date)
    )
    return (
        customers.join(compute_customer_totals(recent), "customer_id")
        .groupBy("customer_name")
        .agg(
            F.sum("order_count").alias("total_orders"),
            F.sum("total_spent").cast("decimal(20,2)").alias("total_spent"),
            safe_divide(F.sum("total_spent"), F.sum("amount_count")).alias("avg_order"),
            F.max("last_order").alias("last_order"),
        )
        .orderBy(desc_nulls_first("total_spent"), "customer_name")
    )


def recent_repeat_customers(
    customers: DataFrame,
    orders: DataFrame,
    days: int = 30,
    orders_over: int = 3,
    run_date: date | None = None,
) -> DataFrame:
    """Lifetime totals, per name, of customers with more than ``orders_over`` orders and one in the last ``days``."""
    returning = (col("order_count") > orders_over) & in_last_days(
        "last_order", days, run_date
    )
    return (
        customers.join(compute_customer_totals(orders).filter(returning), "customer_id")
        .groupBy("customer_name")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("total_spent").cast("decimal(20,2)").alias("total_spent"),
        )
    )


def customer_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer record with its lifetime order figures."""
    return customers.join(
        compute_customer_totals(orders), "customer_id", "left"
    ).select(
        *customers.columns,
        zeroifnull("order_count").alias("order_count"),
        "total_spent",
        "last_order",
        "first_order",
        safe_divide(col("total_spent"), col("amount_count")).alias("avg_order_value"),
    )


def customer_lifetime_value(
    customers: DataFrame, orders: DataFrame, years_ahead: int = 2
) -> DataFrame:
    """Past spend plus ``years_ahead`` more years at the customer's yearly order rate and mean amount.

    The rate is taken over the whole years between the first and last order, at least one.
    """
    years = greatest(whole_years_between("first_order", "last_order"), lit(1))
    spent = col("total_spent").cast("double")
    expected_orders = col("order_count") / years * years_ahead
    value = spent + safe_divide(spent, col("amount_count")) * expected_orders
    valued = customers.join(compute_customer_totals(orders), "customer_id", "left")
    return valued.select("customer_id", zeroifnull(value).alias("lifetime_value"))


def customer_order_patterns(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """How regularly each customer orders (active months and weeks) and how much the amounts vary."""

    def periods(unit: str) -> Column:
        # The calendar bounds these sets, and two distinct counts would triple the orders before the shuffle.
        return size(collect_set(trunc(day_of("order_date"), unit))).cast("bigint")

    patterns = orders.groupBy("customer_id").agg(
        periods("month").alias("active_months"),
        periods("week").alias("active_weeks"),
        count("*").alias("total_orders"),
        mean("total_amount").alias("avg_order_value"),
        stddev_samp("total_amount").alias("order_value_stddev"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
    )
    named = customers.select("customer_id", "customer_name").join(
        patterns, "customer_id", "left"
    )
    return named.fillna(0, ["active_months", "active_weeks", "total_orders"])


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """For the customers who first ordered in a month, how many order in each later month, and for how much.

    Both windows see one row per calendar month, however many orders lie behind it.
    """
    monthly = orders.filter(col("order_date").isNotNull()).groupBy(
        "customer_id", month_start("order_date").alias("month")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly.agg(F.sum("total_amount").alias("spent"))
        .join(customers, "customer_id", "left_semi")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            F.sum("spent").cast("decimal(20,2)").alias("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "revenue",
        )
    )


def customer_spend_ranking(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """All customers ranked by completed spend, with their decile and the spend of everyone at or above them."""
    completed = compute_customer_totals(orders.filter(col("status") == COMPLETED))
    spend = (
        customers.join(completed, "customer_id", "left")
        .select("customer_id", "total_spent")
        .fillna(0)
    )
    ranked = with_window_columns(
        materialize(spend, "spend"),
        [],
        [-col("total_spent")],
        rank="spend_rank",
        size="customers",
        sums={"cumulative_spent": "total_spent"},
        spread_ties_by="customer_id",
    )
    return ranked.select(
        "customer_id",
        "total_spent",
        "spend_rank",
        expr("1 + 10 * (spend_rank - 1) div customers").cast("int").alias("decile"),
        col("cumulative_spent").cast("decimal(20,2)"),
    )

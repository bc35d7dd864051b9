"""Lookups and aggregations for customer service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    desc_nulls_first,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
)

from tillworks.changes.copies import COPY_NAME_PATTERN
from tillworks.functions.dates import (
    day_of,
    in_last_days,
    day_start,
    whole_years_between,
)
from tillworks.functions.draws import RandomDraws
from tillworks.plans import reporting_layer
from tillworks.reports.customers import customer_summary, compute_customer_totals
from tillworks.sources.schemas import CANCELLED, CUSTOMERS, ORDERS
from tillworks.sources.tables import read_table, read_tables

MONTHLY_REGULARS_SQL = """
    SELECT customer_id, email, active_months, total_spent
    FROM customer_summary JOIN customer_order_patterns USING (customer_id)
    WHERE active_months >= :months
"""

LIFETIME_VALUE_BY_STATE_SQL = """
    SELECT state, sum(value) AS lifetime_value
    FROM (SELECT state, customer_lifetime_value(customer_id) AS value FROM shop_customers)
    GROUP BY state
"""

REPEAT_CUSTOMERS_BY_ORDER_COUNT_SQL = """
    SELECT order_count, count(*) AS customer_names FROM recent_repeat_customers() GROUP BY order_count
"""

COOLING_CUSTOMERS_SQL = """
    SELECT customer_name, total_spent, last_order
    FROM customer_report() LEFT ANTI JOIN customer_report(30) USING (customer_name)
"""


def first_customers(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Preview the first ``limit`` customers, ordered by ID."""
    return read_table(spark, data_dir, CUSTOMERS).orderBy("customer_id").limit(limit)


def mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only each customer's ID, name and email, for export to a mailing tool."""
    return read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id", col("customer_name").alias("name"), "email"
    )


def postal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each customer's postal address as a single line. The label is null if any part is null."""
    comma, space = lit(", "), lit(" ")
    label = concat(
        "customer_name",
        comma,
        "address",
        comma,
        "city",
        comma,
        "state",
        space,
        "zip_code",
    )
    return read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id", label.alias("label")
    )


def five_digit_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize ZIP codes to five digits, restoring leading zeros and dropping ZIP+4 extensions.

    Three to five digits are accepted, as the lowest ZIP codes have three significant digits. Other values become null.
    """
    digits = nullif(
        regexp_extract("zip_code", r"\A *([0-9]{3,5})(?:[- ][0-9]{4})? *\z", 1), lit("")
    )
    return read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id", lpad(digits, 5, "0").alias("zip_code")
    )


def phone_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last four digits of each phone number, used for caller verification."""
    digits = regexp_replace("phone", "[^0-9]", "")
    return read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id", substring(digits, -4, 4).alias("last_digits")
    )


def account_ages(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return each account's age in whole years, for anniversary offers."""
    customers = read_table(spark, data_dir, CUSTOMERS).withColumn(
        "today", day_start(run_date)
    )
    existing_accounts = customers.filter(col("created_at") <= col("today"))
    return existing_accounts.select(
        "customer_id", whole_years_between("created_at", "today").alias("years")
    )


def campaign_groups(
    spark: SparkSession, data_dir: str, control_share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Randomly assign each customer to a campaign's control or treatment group, deterministically for a given seed."""
    group = RandomDraws(seed, "customer_id").choice(
        "campaign", {"control": control_share, "treated": 1 - control_share}
    )
    return read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id", group.alias("campaign_group")
    )


def suspected_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose name matches the copy pattern, which a purge of copies would delete."""
    copies = read_table(spark, data_dir, CUSTOMERS).filter(
        col("customer_name").like(COPY_NAME_PATTERN)
    )
    return copies.select("customer_id", "customer_name", "email")


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate customer names. Reports that group by name merge these accounts."""
    name_counts = (
        read_table(spark, data_dir, CUSTOMERS)
        .groupBy("customer_name")
        .agg(count("*").alias("accounts"))
    )
    return name_counts.filter(col("accounts") > 1)


def customers_who_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct customers with at least one cancelled order."""
    customers, orders = read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    customer_ids = (
        orders.filter(col("status") == CANCELLED).select("customer_id").distinct()
    )
    return customers.join(customer_ids, "customer_id", "left_semi").select(
        "customer_id", "customer_name", "email"
    )


def same_day_reorderers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers who placed multiple orders on the same day, which may be accidental duplicates."""
    customers, orders = read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    daily_counts = (
        orders.filter(col("order_date").isNotNull())
        .groupBy("customer_id", day_of("order_date"))
        .count()
    )
    multi_order_days = daily_counts.filter(col("count") > 1)
    return customers.join(multi_order_days, "customer_id", "left_semi").select(
        "customer_id", "customer_name", "email"
    )


def lapsed_customers(
    spark: SparkSession, data_dir: str, days: int = 365, run_date: date | None = None
) -> DataFrame:
    """List the customers who have ordered before, but not in the last ``days`` days."""
    summary = customer_summary(*read_tables(spark, data_dir, CUSTOMERS, ORDERS))
    lapsed = summary.filter(~in_last_days("last_order", days, run_date))
    return lapsed.select("customer_id", "email", "last_order", "total_spent")


def orders_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and orders per state, including customers with no orders."""
    by_state = customer_summary(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    ).groupBy("state")
    return by_state.agg(
        count("*").alias("customers"), F.sum("order_count").alias("orders")
    )


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per city in descending order, with null revenue first."""
    customers, orders = read_tables(spark, data_dir, CUSTOMERS, ORDERS)
    by_city = customers.join(compute_customer_totals(orders), "customer_id").groupBy(
        "city"
    )
    revenue = by_city.agg(F.sum("total_spent").cast("decimal(20,2)").alias("revenue"))
    return revenue.orderBy(desc_nulls_first("revenue"), asc_nulls_last("city"))


def monthly_regulars(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """List the customers who ordered in at least ``months`` distinct months, using the two customer views."""
    reporting_layer.register_tables(spark, data_dir, CUSTOMERS, ORDERS)
    reporting_layer.create_sql_objects(
        spark, ["customer_summary", "customer_order_patterns"]
    )
    return spark.sql(MONTHLY_REGULARS_SQL, args={"months": months})


def lifetime_value_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum customer lifetime value per state, using the ``customer_lifetime_value`` SQL function."""
    reporting_layer.register_tables(spark, data_dir, CUSTOMERS, ORDERS)
    reporting_layer.create_sql_objects(spark, ["customer_lifetime_value"])
    return spark.sql(LIFETIME_VALUE_BY_STATE_SQL)


def repeat_customers_by_order_count(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Count recent repeat customers by order count, using the ``recent_repeat_customers`` SQL function."""
    reporting_layer.register_tables(spark, data_dir, CUSTOMERS, ORDERS)
    reporting_layer.create_sql_objects(spark, ["recent_repeat_customers"], run_date)
    return spark.sql(REPEAT_CUSTOMERS_BY_ORDER_COUNT_SQL)


def cooling_customers(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """List the customer names that appear in the 90-day customer report but not in the 30-day report."""
    reporting_layer.register_tables(spark, data_dir, CUSTOMERS, ORDERS)
    reporting_layer.create_sql_objects(spark, ["customer_report"], run_date)
    return spark.sql(COOLING_CUSTOMERS_SQL)

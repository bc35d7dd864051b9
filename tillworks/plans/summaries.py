"""The materialized monthly sales summary: initial creation, full refresh and incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillworks.reports.sales import (
    monthly_totals,
    sales_summary,
    build_summary_from_totals,
)
from tillworks.sources.batched_table import BatchedTable
from tillworks.sources.folders import is_committed
from tillworks.sources.tables import write_parquet

TOTALS_SCHEMA = """
    month timestamp_ntz, order_count bigint, amount_count bigint, total_sales decimal(20,2),
    min_order decimal(10,2), max_order decimal(10,2), last_batch int
"""


def summary_path(base_dir: str) -> str:
    """Return the path that ``create_summary`` and ``refresh_summary`` write the summary to."""
    return f"{base_dir}/sales_summary"


def create_summary(orders: DataFrame, base_dir: str) -> DataFrame:
    """Materialize the summary if it does not exist. It does not reflect later changes to the orders."""
    existing_df = read_summary(orders.sparkSession, base_dir)
    return write_parquet(
        sales_summary(orders) if existing_df is None else existing_df,
        summary_path(base_dir),
        replace=False,
    )


def refresh_summary(orders: DataFrame, base_dir: str) -> DataFrame:
    """Rebuild the summary from ``orders``. If interrupted, ``read_summary`` still finds a complete version."""
    if read_summary(orders.sparkSession, base_dir) is not None:
        # Complete any interrupted refresh before overwriting its standby copy.
        create_summary(orders, base_dir)
    return write_parquet(
        write_parquet(sales_summary(orders), _standby_path(base_dir)),
        summary_path(base_dir),
    )


def read_summary(spark: SparkSession, base_dir: str) -> DataFrame | None:
    """Return the summary, or None if there is none. Falls back to the new standby copy during a refresh."""
    committed_paths = (
        path
        for path in (summary_path(base_dir), _standby_path(base_dir))
        if is_committed(spark, path)
    )
    return next(map(spark.read.parquet, committed_paths), None)


def _standby_path(base_dir: str) -> str:
    return f"{base_dir}/sales_summary_standby"


class IncrementalSummary:
    """A materialized summary updated from numbered batches of new orders, including late-arriving ones."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._totals = BatchedTable(
            spark,
            f"{base_dir}/monthly_totals",
            StructType.fromDDL(TOTALS_SCHEMA),
            ["month"],
        )

    def applied_batches(self) -> list[int]:
        """Return the IDs of the applied batches. A batch's data and ID are committed in a single write."""
        return self._totals.batches()

    def apply(self, batch_id: int, orders: DataFrame) -> bool:
        """Merge a batch without rescanning earlier orders. Does nothing and returns False if already applied."""
        applied_ids = self.applied_batches()
        if batch_id in applied_ids:
            return False
        if applied_ids and batch_id < applied_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {applied_ids[-1]}; give it a higher number."
            )
        batch_totals = monthly_totals(orders).withColumn("last_batch", lit(batch_id))
        merged_totals = (
            self._totals.read()
            .unionByName(batch_totals)
            .groupBy("month")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("order_count", "amount_count", "total_sales")
                ),
                F.min("min_order").alias("min_order"),
                F.max("max_order").alias("max_order"),
                F.max("last_batch").alias("last_batch"),
            )
        )
        self._totals.upsert(batch_id, merged_totals)
        return True

    def read(self) -> DataFrame:
        """Return the summary with the ID of the last batch that contributed to each month."""
        return build_summary_from_totals(self._totals.read(), "last_batch")

"""Versioned customer and order tables that sequential jobs modify without ever reusing an ID."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from tillworks.changes.copies import (
    COPY_NOTE,
    load_customer_copies,
    build_order_copies,
    drop_customer_copies,
)
from tillworks.changes.loading import load
from tillworks.operators.frames import union_all
from tillworks.operators.mutations import append, prepare_inserts, delete_where, next_id
from tillworks.sources.counters import has_counters, read_counters, write_counters
from tillworks.sources.folders import list_subdirs
from tillworks.sources.schemas import CUSTOMERS, ORDERS, Table
from tillworks.sources.tables import materialize, read_table, write_parquet, write_table

TABLES = (CUSTOMERS, ORDERS)
ISSUED_IDS_SCHEMA = "new_id bigint, job int, source_id bigint"

# A transform takes a table's DataFrame, its next ID and an output directory, and writes the updated table there.
# It returns the inserted rows, including their ``source_id``, or None.
TableTransform = Callable[[DataFrame, int, str], DataFrame | None]


@dataclass(frozen=True)
class VersionedShopStore:
    """A store with one version directory per job. Each job reads tables and ID counters from the previous version.

    The counters are written last and act as the commit marker. An interrupted job can therefore be retried with the
    same job ID and starts from the same state, and rerunning a committed job is a no-op.
    """

    spark: SparkSession
    folder: str

    def create(self, customers: DataFrame, orders: DataFrame) -> None:
        """Write version 0, with each counter set to the maximum ID plus one, unless a committed version exists."""
        if not self.jobs():
            tables = {CUSTOMERS: customers, ORDERS: orders}
            output_dfs = {
                table: write_table(df, self.data_dir(0), table)
                for table, df in tables.items()
            }
            write_counters(
                self.spark,
                self.data_dir(0),
                {table: next_id(output_dfs[table], table) for table in TABLES},
            )

    def run(
        self, job_id: int, *, customers: TableTransform, orders: TableTransform
    ) -> None:
        """Apply one transform to each table and commit the result. A new ``job_id`` must exceed all committed ones."""
        committed_jobs = self.jobs()
        if job_id in committed_jobs:
            return
        if not committed_jobs or job_id < committed_jobs[-1]:
            raise ValueError(
                f"Job {job_id} cannot follow the versions {committed_jobs} in {self.folder}."
            )
        input_dir = self.data_dir(committed_jobs[-1])
        output_dir = self.data_dir(job_id)
        counters = read_counters(self.spark, input_dir)
        for table, transform in zip(TABLES, (customers, orders)):
            inserted_df = transform(
                read_table(self.spark, input_dir, table), counters[table], output_dir
            )
            if inserted_df is None:
                issued_df = self.spark.createDataFrame([], ISSUED_IDS_SCHEMA)
            else:
                issued_df = inserted_df.select(
                    col(table.key).alias("new_id"),
                    lit(job_id).alias("job"),
                    "source_id",
                )
            observation = Observation()
            write_parquet(
                issued_df.observe(observation, count("*").alias("ids")),
                f"{output_dir}/issued_{table.name}",
            )
            counters[table] += observation.get["ids"]
        write_counters(self.spark, output_dir, counters)

    def jobs(self) -> list[int]:
        """Return the job IDs of the committed versions in ascending order."""
        job_ids = map(int, list_subdirs(self.spark, self.folder))
        return [
            job_id
            for job_id in job_ids
            if has_counters(self.spark, self.data_dir(job_id))
        ]

    def data_dir(self, job_id: int) -> str:
        """Return the directory of the table versions written by a job."""
        return f"{self.folder}/{job_id:06d}"

    def issued_ids(self) -> DataFrame:
        """Return every issued ID with its job, its source row ID and a ``still_stored`` flag."""
        job_ids = self.jobs()

        def read_issued_ids(table: Table) -> DataFrame:
            paths = (
                f"{self.data_dir(job_id)}/issued_{table.name}" for job_id in job_ids[1:]
            )
            issued_df = self.spark.read.schema(ISSUED_IDS_SCHEMA).parquet(*paths)
            current_df = read_table(
                self.spark, self.data_dir(job_ids[-1]), table
            ).select(table.key)
            return issued_df.join(
                current_df, col("new_id") == col(table.key), "left"
            ).select(
                lit(table.name).alias("table_name"),
                *issued_df.columns,
                isnotnull(table.key).alias("still_stored"),
            )

        return union_all(map(read_issued_ids, TABLES))


def copy_orders(now: Column) -> TableTransform:
    """Return a transform that appends a tagged copy of every order."""

    def transform(orders: DataFrame, first_id: int, folder: str) -> DataFrame:
        copies = materialize(
            prepare_inserts(
                build_order_copies(orders), ORDERS, "source_id", first_id, now
            ),
            "copies",
        )
        write_table(append(orders, copies, ORDERS), folder, ORDERS)
        return copies

    return transform


def copy_customers(now: Column) -> TableTransform:
    """Return a transform that appends a renamed copy of every customer, skipping invalid copies."""
    return lambda customers, first_id, folder: load_customer_copies(
        customers, now, folder, first_id
    ).loaded


def load_customers(staged_df: DataFrame) -> TableTransform:
    """Return a transform that appends the valid records of ``staged_df`` to the customers table."""
    return lambda customers, first_id, folder: load(
        staged_df, customers, CUSTOMERS, folder, first_id
    ).loaded


def purge_noted_orders(orders: DataFrame, first_id: int, folder: str) -> None:
    """Delete orders whose ``notes`` equal ``COPY_NOTE``, regardless of status."""
    write_table(delete_where(orders, col("notes") == COPY_NOTE), folder, ORDERS)


def purge_customer_copies(customers: DataFrame, first_id: int, folder: str) -> None:
    """Delete customers whose name marks them as a copy."""
    write_table(drop_customer_copies(customers), folder, CUSTOMERS)

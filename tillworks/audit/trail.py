"""Reports on audit entries and their JSON row images. A row's writes are ordered by ``audit_id``, not ``logged_at``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    map_keys,
    struct,
    to_json,
    when,
)

from tillworks.functions.dates import day_of
from tillworks.functions.json_objects import (
    optimizer_barrier,
    get_json_integer,
    members,
    json_equals,
    get_json_string,
    parse_json_objects,
)
from tillworks.operators.windows import with_window_columns
from tillworks.sources.schemas import ORDERS, WRITE_OPERATIONS
from tillworks.sources.tables import materialize


def get_write_entries(audit_log: DataFrame) -> DataFrame:
    """Return inserts, updates and deletes with the parsed row ``image`` and the ``row_id`` extracted from it.

    Deletes use the before image; inserts and updates use the after image. Each column is null if it cannot be parsed.
    """
    row_image = when(col("operation") == "DELETE", col("old_data")).otherwise(
        col("new_data")
    )
    writes = parse_json_objects(
        audit_log.filter(col("operation").isin(*WRITE_OPERATIONS)), image=row_image
    )
    return writes.withColumn(
        "row_id", optimizer_barrier(get_json_integer("image", "id"))
    )


def audit_activity(audit_log: DataFrame) -> DataFrame:
    """Count entries by operation and distinct rows touched per day, user and table."""
    operations = (*WRITE_OPERATIONS, "SELECT")
    entries = parse_json_objects(audit_log, new=col("new_data")).withColumn(
        "new_id", get_json_integer("new", "id")
    )
    entries = parse_json_objects(
        entries, old=when(col("new_id").isNull(), col("old_data"))
    )
    return entries.groupBy(
        day_of("logged_at").alias("day"), "user_name", "table_name"
    ).agg(
        *(
            count_if(col("operation") == operation).alias(f"{operation.lower()}s")
            for operation in operations
        ),
        (count("*") - count_if(col("operation").isin(*operations))).alias(
            "other_entries"
        ),
        count_distinct(coalesce("new_id", get_json_integer("old", "id"))).alias(
            "rows_touched"
        ),
    )


def user_sessions(
    audit_log: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Split each user's activity into sessions at gaps longer than ``max_gap`` and count reads and writes.

    A service account may produce most of the entries with no gaps, and ``session_window`` would process that
    skewed key in a single task. Instead, flag session starts and number the sessions with a cumulative sum.
    """
    entries = audit_log.dropna(subset=["user_name", "logged_at"]).drop(
        "table_name", "old_data", "new_data"
    )
    order_by = ["logged_at", "audit_id"]
    lagged = with_window_columns(
        entries, ["user_name"], order_by, lags={"previous_at": "logged_at"}
    )
    session_start_flag = when(
        col("logged_at") - col("previous_at") <= max_gap, 0
    ).otherwise(1)
    flagged = materialize(
        lagged.select(*entries.columns, session_start_flag.alias("opens")),
        "audit-entries",
    )
    return (
        with_window_columns(
            flagged, ["user_name"], order_by, sums={"session_number": "opens"}
        )
        .groupBy("user_name", "session_number")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            count_if(col("operation") == "SELECT").alias("reads"),
            count_if(col("operation").isin(*WRITE_OPERATIONS)).alias("writes"),
        )
    )


def audit_field_changes(audit_log: DataFrame) -> DataFrame:
    """Return the top-level fields each update ``added``, ``removed`` or ``changed``. JSON null counts as a value."""
    updates = audit_log.filter(
        (col("operation") == "UPDATE") & (col("old_data") != col("new_data"))
    )
    images = parse_json_objects(updates, old=col("old_data"), new=col("new_data"))
    fields = images.withColumns(
        {"old": members("old"), "new": members("new")}
    ).withColumn("field_name", explode(array_union(map_keys("old"), map_keys("new"))))
    before = col("old")[col("field_name")]
    after = col("new")[col("field_name")]
    # Most fields serialize identically, so drop them with a cheap string comparison before comparing as JSON.
    candidates = fields.filter(~to_json(before).eqNullSafe(to_json(after)))
    kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(~json_equals(before, after), "changed")
    )
    changes = candidates.select(
        "audit_id",
        "field_name",
        "table_name",
        optimizer_barrier(kind).alias("change_kind"),
    )
    return changes.dropna(subset="change_kind")


def audit_trail_gaps(audit_log: DataFrame) -> DataFrame:
    """Return writes inconsistent with the same row's previous write, which suggests missing or duplicate entries."""
    writes = (
        get_write_entries(audit_log)
        .dropna(subset=["table_name", "row_id"])
        .drop("image", "user_name", "logged_at")
    )
    lagged = with_window_columns(
        materialize(writes, "audit-writes"),
        ["table_name", "row_id"],
        ["audit_id"],
        lags={
            "previous_audit_id": "audit_id",
            "previous_operation": "operation",
            "previous_data": "new_data",
        },
    )
    # Most before images are the same string as the previous after image. Only parse and compare the rest as JSON.
    text_differs = ~col("old_data").eqNullSafe(col("previous_data"))
    parsed = parse_json_objects(
        lagged,
        found=when(text_differs, col("old_data")),
        expected=when(text_differs, col("previous_data")),
    )
    row_existed = col("previous_operation") != "DELETE"
    problem = (
        when(col("operation") == "INSERT", when(row_existed, "insert_on_live"))
        .when(~row_existed, "write_after_delete")
        .when(
            row_existed & ~json_equals(col("found"), col("expected")), "image_mismatch"
        )
    )
    gaps = parsed.withColumn("problem", optimizer_barrier(problem)).dropna(
        subset="problem"
    )
    return gaps.select(
        "audit_id", "table_name", "row_id", "previous_audit_id", "problem"
    )


def order_status_history(audit_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's status and deletion state. ``is_current`` marks the latest period."""
    is_delete = col("operation") == "DELETE"
    state = struct(
        when(~is_delete, get_json_string("image", "status")).alias("status"),
        is_delete.alias("is_deleted"),
    )
    writes = get_write_entries(
        audit_log.filter(col("table_name") == ORDERS.name)
    ).filter(col("row_id").isNotNull())
    states = materialize(
        writes.select("row_id", "audit_id", "logged_at", state.alias("state")),
        "order-states",
    )

    lagged = with_window_columns(
        states, ["row_id"], ["audit_id"], lags={"previous_state": "state"}
    )
    changes = lagged.filter(~col("state").eqNullSafe(col("previous_state"))).drop(
        "previous_state"
    )
    changes = materialize(changes, "periods")
    newest_first = -col("audit_id")
    periods = with_window_columns(
        changes,
        ["row_id"],
        [newest_first],
        rank="from_end",
        lags={"valid_to": "logged_at"},
    )
    return periods.select(
        col("row_id").alias("order_id"),
        col("audit_id").alias("first_audit_id"),
        "state.*",
        col("logged_at").alias("valid_from"),
        "valid_to",
        (col("from_end") == 1).alias("is_current"),
    )

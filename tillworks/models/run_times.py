"""Regression model that predicts a statement's expected run time from the work it performed.

Log run time is a piecewise linear function of log blocks read and log rows returned, plus an offset
per statement fingerprint. Fingerprints not seen in training get no offset.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    zeroifnull,
)

from tillworks.functions.text import statement_fingerprint
from tillworks.operators.frames import create_single_row_df
from tillworks.operators.skew import skew_join
from tillworks.sources.tables import materialize, write_parquet

# Block counts at which the slope may change, since fixed costs dominate small reads.
SPLINE_KNOTS = (10, 100, 1000)

# Shrink each fingerprint's offset toward zero, as if it had this many extra executions with zero residual.
PRIOR_EXECUTIONS = 5


def get_valid_executions(query_log: DataFrame) -> DataFrame:
    """Return deduplicated executions with no null fields and a non-negative run time, block count and row count."""
    metric_cols = ("exec_ms", "blocks_read", "rows_returned")
    non_null_df = query_log.select(
        "exec_id", "started_at", "query_text", *metric_cols
    ).dropna()
    return non_null_df.filter(least(*metric_cols) >= 0).distinct()


def fit(executions: DataFrame, model_path: str) -> None:
    """Train and save the model on the output of ``get_valid_executions``, which is scanned several times."""
    training_df = _with_features(executions).withColumn("label", log1p("exec_ms"))
    # Add one synthetic row (zero work, zero time) so that the fit is still defined for an empty log.
    zero_df = create_single_row_df(
        executions.sparkSession,
        blocks_read=lit(0),
        rows_returned=lit(0),
        label=lit(0.0),
    )
    model = LinearRegression(solver="normal").fit(
        training_df.unionByName(_with_features(zero_df), allowMissingColumns=True)
    )
    model.write().overwrite().save(f"{model_path}/curve")

    offsets_df = (
        model.transform(training_df)
        .groupBy("query_text")
        .agg(
            F.sum(col("label") - col("prediction")).alias("excess"),
            count("*").alias("calls"),
        )
        .groupBy(statement_fingerprint("query_text").alias("fingerprint"))
        .agg((F.sum("excess") / (F.sum("calls") + PRIOR_EXECUTIONS)).alias("offset"))
    )
    write_parquet(offsets_df, f"{model_path}/offsets")


def score(executions: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``expected_ms`` prediction to each execution. The actual run time is not used."""
    offsets_df = executions.sparkSession.read.parquet(f"{model_path}/offsets")
    texts_df = (
        executions.select("query_text")
        .distinct()
        .withColumn("fingerprint", statement_fingerprint("query_text"))
    )
    text_offsets_df = skew_join(
        materialize(texts_df, "texts"),
        offsets_df,
        ["fingerprint"],
        spread_by="query_text",
    )
    joined_df = skew_join(
        executions, text_offsets_df, ["query_text"], "left", spread_by="exec_id"
    )
    predictions_df = LinearRegressionModel.load(f"{model_path}/curve").transform(
        _with_features(joined_df)
    )
    expected_ms = expm1(greatest(col("prediction") + zeroifnull("offset"), lit(0.0)))
    return predictions_df.select(*executions.columns, expected_ms.alias("expected_ms"))


def _with_features(executions: DataFrame) -> DataFrame:
    log_blocks = log1p("blocks_read")
    hinge_terms = (
        greatest(log_blocks - log1p(lit(knot)), lit(0.0)) for knot in SPLINE_KNOTS
    )
    return executions.withColumn(
        "features",
        array_to_vector(array(log1p("rows_returned"), log_blocks, *hinge_terms)),
    )

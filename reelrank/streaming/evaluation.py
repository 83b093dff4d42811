"""Streaming evaluation of a deployed model's prediction error on held-out ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.times import MAX_EPOCH_SECONDS, utc_date
from reelrank.models.base import Recommender
from reelrank.operators.changes import apply_deltas
from reelrank.sources.keyed import KeyedTable
from reelrank.streaming.runner import LiveTable, Sink, batch_label

DAILY_ERRORS_SCHEMA = (
    "rating_date date, test_rows bigint, scored_rows bigint, squared_error double, "
    "absolute_error double, rmse double, mae double"
)


def start_daily_errors_stream(
    ratings_df: DataFrame, model: Recommender, sink: Sink
) -> LiveTable:
    """Score each micro-batch and update daily RMSE and MAE. The daily totals are the only state."""
    table = KeyedTable(
        ratings_df.sparkSession, sink.path, DAILY_ERRORS_SCHEMA, ["rating_date"]
    )
    error = F.zeroifnull(F.col("prediction") - F.col("rating"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_date = model.predict(batch_df).groupBy(
            utc_date(F.col("rated_at")).alias("rating_date")
        )
        deltas_df = by_date.agg(
            F.count("*").alias("test_rows"),
            F.count("prediction").alias("scored_rows"),
            F.sum(error * error).alias("squared_error"),
            F.sum(F.abs(error)).alias("absolute_error"),
        )
        metrics = {
            "rmse": F.sqrt(F.try_divide("squared_error", "scored_rows")),
            "mae": F.try_divide("absolute_error", "scored_rows"),
        }
        totals_df = apply_deltas(table.read(), deltas_df, ["rating_date"])
        table.upsert(totals_df.withColumns(metrics), batch_label(batch_id))
        table.compact_if_due()

    valid_df = ratings_df.filter(F.col("rated_at").between(1, MAX_EPOCH_SECONDS))
    query = sink.for_each_batch(valid_df, upsert_batch)
    return LiveTable(
        query, lambda: table.read().drop("squared_error", "absolute_error")
    )

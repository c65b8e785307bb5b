"""A kept history of a table that is delivered whole each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_delivery(history: DataFrame | None, delivery: DataFrame, day: dt.date) -> DataFrame:
    """The history after the delivery of ``day``: its rows with valid_from and valid_to.

    A version is a distinct row, compared in every column, nulls and list order included. It is
    valid from the first delivery of an unbroken run that holds it until the next delivery,
    which lacks it; valid_to is null while the run lasts. Deliveries come oldest first. Merging
    a day again takes the history back to before that day, so a repeated delivery changes
    nothing and a corrected one replaces the first.
    """
    columns = delivery.columns
    today = F.lit(day)
    held = delivery.select(*columns, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("delivered"))
    ended = None
    if history is not None:
        before = history.where(F.col("valid_from") < today).withColumn("valid_to", F.when(F.col("valid_to") < today, F.col("valid_to")))
        ended = before.where("valid_to is not null")
        running = before.where("valid_to is null").select(*columns, "valid_from", F.lit(False).alias("delivered"))
        held = held.unionByName(running)
    merged = held.groupBy(*columns).agg(F.min("valid_from").alias("since"), F.max("delivered").alias("delivered")).select(
        *columns, F.coalesce("since", today).alias("valid_from"), F.when(~F.col("delivered"), today).alias("valid_to"))
    return merged if ended is None else merged.unionByName(ended)

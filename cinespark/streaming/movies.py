"""Streaming cleaning of catalog files as they arrive.

Files are read with the 24 text columns declared up front (no inference). Each row is
cleaned on its own with the batch cleaning rules; clean rows and dropped rows are
written per micro-batch into ``batch=<id>`` folders, so a micro-batch re-run after a
failure replaces its own output instead of adding to it, and the checkpoint records
which files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinespark.operators.cleaning import clean_movies, rejected_movies
from cinespark.sources.files import _CSV_READ
from cinespark.sources.tables import MOVIES_RAW_SCHEMA
from cinespark.streaming.feeds import run_batches, table_stream, write_batch


def catalog_file_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving catalog files at ``path`` (Parquet or header CSV) with the declared text schema."""
    options = _CSV_READ if fmt == "csv" else {}
    return table_stream(spark, path, MOVIES_RAW_SCHEMA, fmt, max_files_per_trigger, **options)


def clean_stream(raw: DataFrame, clean_out: str, rejected_out: str, checkpoint: str) -> None:
    """Clean arriving rows into ``clean_out`` and quarantine dropped rows in ``rejected_out``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(clean_movies(batch), clean_out, batch_id)
        write_batch(rejected_movies(batch), rejected_out, batch_id)
        batch.unpersist()

    run_batches(raw, write, checkpoint)

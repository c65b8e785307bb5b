"""Tables read as streams of arriving files, and streaming queries run to the end of their input."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """The table at ``path``, one file or a folder of part files, as a stream with a declared schema.

    A table without any file is an error, so that a wrong path doesn't pass for a quiet feed.
    """
    files = spark.read.schema(schema).options(**options).format(fmt).load(path).inputFiles()
    if not files:
        raise FileNotFoundError(f"no {fmt} files at {path}")
    reader = spark.readStream.schema(schema).options(**options).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = path.rpartition("/")
    if unquote(files[0]).endswith(path.rpartition(":")[2]):  # one file, which a stream finds in its folder
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Give each micro-batch of the available input to ``write``, from where the last run stopped."""
    run(stream.writeStream.foreachBatch(write), checkpoint)


def run(writer, checkpoint: str) -> None:
    """Run a streaming query over the available input and raise its error, if any."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows; when it runs again after a failure, it replaces them."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, through: int | None = None) -> DataFrame:
    """The rows of all micro-batches, or of those up to ``through``."""
    rows = spark.read.parquet(path)
    return (rows if through is None else rows.where(rows["batch"] <= through)).drop("batch")

"""File sources and sinks: header CSV folders, staged Parquet tables and published results.

Paths are Hadoop file-system URIs (``file:``, ``hdfs:``, ``s3a:``, ``gs:`` ...), so the
same code writes to a local folder, a distributed file system or an object store.
Every sink replaces what was at its path; nothing appends, so a rerun after a failed
or stopped run leaves the same output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinespark.functions.literals import parse_string_list, string_list_text

# CSV dialect: header line, '"' quotes, a quote inside a field doubled, fields may
# span lines, values written exactly (no trimming), UTF-8.
_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def csv_scan(spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool = True) -> DataFrame:
    """Read a header CSV (file or folder) with every column as nullable text.

    With ``columns`` the schema is declared up front (no header inference pass). A file whose
    fields may span lines is read whole by one task; pass ``multi_line=False`` where they never
    do, as in a dump of ratings, and Spark splits even a single file among many tasks.
    """
    reader = spark.read.options(**_CSV_READ | {"multiLine": str(multi_line).lower()})
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType(), True) for c in columns]))
    return reader.csv(path)


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType | str, multi_line: bool = True) -> DataFrame:
    """Read a header CSV with a declared schema (values that do not parse become null).

    ``multi_line`` is that of :func:`csv_scan`.
    """
    return spark.read.options(**_CSV_READ | {"multiLine": str(multi_line).lower()}).schema(schema).csv(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as a header CSV folder at ``path``, replacing what was there."""
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def parquet_sink(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (replacing it) and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_dataset(df: DataFrame, path: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """Copy a raw table into a staging Parquet table, dropping only the named columns.

    The rows read are counted while they are written (an observed metric, no extra scan)
    and checked against the rows of the written table; a mismatch raises.
    """
    src = df.drop(*drop) if drop else df
    seen = Observation("staged_rows")
    staged = parquet_sink(src.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    expected = seen.get["rows"]
    got = staged.count()
    if got != expected:
        raise RuntimeError(f"staging {path}: wrote {got} rows, read {expected}")
    return staged


def lists_as_json(df: DataFrame) -> DataFrame:
    """Array columns turned into JSON array text, for a CSV boundary."""
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ])


def lists_as_literals(df: DataFrame) -> DataFrame:
    """Columns with arrays of strings turned into text such as ``['Drama', 'War']``, for a CSV boundary."""
    return df.select(*[
        string_list_text(f.name).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ])


def decode_lists(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns cast back to ``schema``'s types; lists of strings may be JSON or Python-literal text."""
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(parse_string_list(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def count_csv_rows(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One row (table_name, rows): the data rows read back from a header CSV folder."""
    return csv_scan(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.col("rows").cast("bigint")
    )


def publish_results(tables: dict[str, DataFrame], base_uri: str) -> DataFrame:
    """Write each table as a header CSV folder ``<base_uri>/<name>``, replacing earlier output.

    Returns (table_name, rows) with the row counts read back from the written folders.
    """
    base = base_uri.rstrip("/")
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        csv_sink(df, f"{base}/{name}")
    return reduce(DataFrame.unionByName, [count_csv_rows(spark, f"{base}/{n}", n) for n in tables])

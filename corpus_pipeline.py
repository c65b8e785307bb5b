"""The corpus pipeline: from raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame. The stages run in order;
each result is written as Parquet and read again as the next stage's documents, so that a
lost executor costs at most one stage's work. ``folder`` holds the tables that stages learn
from or compare with: labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinespark.llm import queries
from cinespark.llm.decontamination import find_leaks
from cinespark.llm.near_duplicates import near_duplicates
from cinespark.llm.packing import pack_documents
from cinespark.llm.quality import with_quality
from cinespark.llm.secrets import example_findings, fit_secrets, redact_secrets
from cinespark.session import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the compression classifier rejects."""
    scored = with_quality(docs, queries.quality_model(spark, folder))
    return scored.where(scored.score >= queries.GOOD_FROM).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    repeated = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    leaks = find_leaks(docs, queries.benchmark_items(spark, folder)).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in texts by a placeholder; every document stays."""
    return redact_secrets(docs, fit_secrets(example_findings(spark)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the folder's documents and return the last one's result."""
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.llm.archives import find_captures, read_records, url_key, with_revisits, write_archives, write_index
from cinespark.llm.batches import held_out
from cinespark.llm.decontamination import find_leaks
from cinespark.llm.fingerprints import as_text, resemblance, with_fingerprints
from cinespark.llm.language_model import language_model_scores
from cinespark.llm.languages import fit_languages, with_language
from cinespark.llm.lexical_search import search_documents
from cinespark.llm.near_duplicates import near_duplicates
from cinespark.llm.packing import pack_documents
from cinespark.llm.quality import QualityModel, fit_quality, with_quality
from cinespark.llm.secrets import example_findings, find_secrets, fit_secrets
from cinespark.llm.token_counts import with_token_counts
from cinespark.session import scratch_path

GOOD_FROM = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """The quality model of a folder's labels, learned without the held-out documents."""
    labels = read(spark, folder, "labels").where(~held_out())
    return fit_quality(read(spark, folder, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's whole text for quality, as a filter of training data uses it."""
    docs = read(spark, folder, "documents")
    scored = with_quality(docs, quality_model(spark, folder), keep=["doc_id"])
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from its whole text, to route it to the right corpus."""
    docs = read(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()).select("doc_id", "text", "lang"))
    predicted = with_language(docs, model, keep=["doc_id"])
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens under a unigram vocabulary, to budget training runs."""
    docs = read(spark, folder, "documents")
    return with_token_counts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), keep=["doc_id"])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece, its ids as a checksum."""
    pieces = pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "context", "step_id",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, with its likeness to an edited copy and to its neighbour."""
    rows = with_fingerprints(read(spark, folder, "documents"))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret candidate in the documents with the forest's verdict, its value as a checksum."""
    model = fit_secrets(example_findings(spark))
    findings = find_secrets(read(spark, folder, "documents"), model)
    return findings.select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "secret"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-equal documents by two-word shingles, and mark the one of each group to keep."""
    return near_duplicates(read(spark, folder, "documents"), words=2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives with a capture index, then read every record back by it."""
    archive = scratch_path(spark, "archive")
    captures = write_archives(with_revisits(read(spark, folder, "pages")), archive)
    write_index(captures, archive)
    pages = read(spark, folder, "pages").select(url_key(F.col("url")).alias("url_key"), "page_id")
    records = read_records(find_captures(pages, archive), archive)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark's items as (item_id, question, answer): the last sentence is the answer."""
    text = F.trim("text")
    answer = F.regexp_extract(text, r"(?s)^.*[.?!]\s+(\S.*)$", 1)
    return read(spark, folder, "benchmark").select(
        F.col("item_id").cast("bigint").alias("item_id"),
        F.left(text, F.length(text) - F.length(answer)).alias("question"),
        answer.alias("answer"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that documents contain, so that they don't train on the test."""
    return find_leaks(read(spark, folder, "documents"), benchmark_items(spark, folder))


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model counted over the whole corpus."""
    return language_model_scores(read(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all documents for each benchmark item, to see what the corpus says about the test."""
    return search_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

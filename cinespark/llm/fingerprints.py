"""Document fingerprints: bottom-k sketches of shingle hashes, built from SQL functions.

A sketch holds the K least hashes of a text's distinct five-word shingles. Sketches of parts
merge into the sketch of the whole, and two sketches estimate how alike their texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
K = 128


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _least(hashes: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, K)


def sketch(text: Column) -> Column:
    """The sketch of a text: at most K hashes, in rising order.

    Words are separated by ASCII white space and compared in lower case. A text of fewer
    than five words has its whole sequence as its one shingle; a null text or one without
    words has an empty sketch.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")

    def shingles(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - SHINGLE_WORDS + 1, F.least(F.size(hashes), F.lit(1)))
        return F.transform(
            F.slice(hashes, F.lit(1), last),
            lambda first, i: F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, SHINGLE_WORDS)]),
        )

    return _least(_bind(F.transform(words, lambda word: F.xxhash64(word)), shingles))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two parts together."""
    return _least(F.concat(a, b))


def merge_sketches(df: DataFrame, by: str, column: str = "sketch") -> DataFrame:
    """One sketch per value of ``by`` from the sketches of its parts; no group is gathered whole."""
    hashes = df.select(by, F.explode(column).alias("hash")).distinct()
    least = Window.partitionBy(by).orderBy("hash")
    kept = hashes.withColumn("rank", F.row_number().over(least)).where(F.col("rank") <= K)
    return kept.groupBy(by).agg(F.sort_array(F.collect_list("hash")).alias(column))


def shingle_count(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below K."""
    span = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < K, F.size(a).cast("double")).otherwise((K - 1) / span)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of all shingles that both texts have; 1 for two texts without words."""
    return _bind(
        merge(a, b),
        lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
        ),
    )


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 where it has none."""
    alike = resemblance(a, b)
    common = alike * (shingle_count(a) + shingle_count(b)) / (1 + alike)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / shingle_count(a)))


def as_text(a: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda value: F.lower(F.lpad(F.hex(value), 16, "0"))), "")


def with_next(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Each document's doc_id, text and ``columns``, with those of the next by id as ``next_*``.

    The last document's next is the first. Documents are dealt out in ranges of ids with about
    equally many each; the first of every range also goes, as a guest, to the range before.
    """
    session = docs.sparkSession
    n = 4 * int(session.conf.get("spark.sql.shuffle.partitions"))
    limits = docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 1 / (2 * n))
    limits = F.array(*[F.lit(int(x)) for x in sorted(set(limits))]).cast("array<bigint>")
    ranged = docs.select(
        F.size(F.filter(limits, lambda x: x <= F.col("doc_id"))).alias("range"), "doc_id", "text"
    )
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    order = Window.orderBy("range")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    guests = firsts.select(
        "doc_id",
        F.coalesce(F.lag("range").over(order), F.max("range").over(whole)).alias("range"),
    )
    guests = docs.select("doc_id", "text").join(F.broadcast(guests), "doc_id")
    rows = ranged.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    rows = rows.select("range", "guest", "doc_id", "text", *[c.alias(name) for name, c in columns.items()])
    following = Window.partitionBy("range").orderBy("guest", "doc_id")
    names = ["text", *columns]
    rows = rows.select("*", *[F.lead(name).over(following).alias(f"next_{name}") for name in names])
    return rows.where(~F.col("guest")).drop("guest", "range")


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Every document's sketch beside that of an edited text and that of the next document.

    The edited text has its last quarter of characters replaced by the beginning of the next
    document. It shows how far a fingerprint moves with a text. Null texts are empty; extra
    columns are dropped.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = with_next(docs.select("doc_id", text.alias("text")), {"sketch": sketch(F.col("text"))})
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next_text", F.lit(1), quarter)
    )
    rows = rows.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch"
    )
    return rows.withColumn("edited_sketch", sketch(F.col("edited")))

"""Quality scores of texts from compression with dictionaries of good and bad text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.llm.batches import with_text_columns

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 110_000
LEVEL = 3
SAMPLE_ROWS = 1500
SAMPLE_CHARS = 20_000
SMOOTHING_BYTES = 40
CURVE_POINTS = 24


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    differences: tuple[float, ...]
    probabilities: tuple[float, ...]


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn a model from documents and rows of (doc_id, label), label 1 for good, 0 for bad text.

    It learns from ``SAMPLE_ROWS`` documents of each label, chosen by a hash of the id; those
    without text or with more than ``SAMPLE_CHARS`` characters, and null labels, are passed
    over. Two thirds of them make the dictionaries and the rest the curve, and then the other
    way round, so that the curve is drawn from texts that its dictionaries have not seen. With
    fewer than three texts of a label there is nothing to compare, and every text scores the
    share of good rows (0.5 without rows).
    """
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    shares = {r["label"]: r["count"] for r in labels.where("label IN (0, 1)").groupBy("label").count().collect()}
    texts: dict[int, list[bytes]] = {}
    for wanted in (0, 1):
        chosen = labels.where(F.col("label") == wanted).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
        found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        found = found.where(F.length("text").between(1, SAMPLE_CHARS)).collect()
        texts[wanted] = [r["text"].encode() for r in sorted(found, key=lambda r: r["doc_id"])]
    share = shares.get(1, 0) / max(1, sum(shares.values())) if shares else 0.5
    if min(len(texts[0]), len(texts[1])) < 3:
        return QualityModel(b"", b"", (0.0,), (share,))
    measured, labels = [], []
    for part in range(3):
        compressors = [
            _compressor(_dictionary([t for i, t in enumerate(texts[k]) if i % 3 != part])) for k in (1, 0)
        ]
        for k in (0, 1):
            for body in texts[k][part::3]:
                measured.append(size_difference(body, *compressors))
                labels.append(k)
    weights = {k: shares[k] / len(texts[k]) for k in (0, 1)}
    curve = _rising_curve(np.array(measured), np.array(labels), weights)
    return QualityModel(_dictionary(texts[1]), _dictionary(texts[0]), *curve)


def _dictionary(texts: list[bytes]) -> bytes:
    """A zstandard dictionary of the texts, or their own end where they are too few to train one."""
    blocks = [text[i : i + BLOCK_BYTES] for text in texts for i in range(0, len(text), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(blocks)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=data, level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def size_difference(
    text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor
) -> float:
    """Bytes that the good dictionary saves over the bad one, per byte of text.

    Blocks are compressed apart, so that a long text does not outgrow the dictionaries.
    """
    saved = 0
    for i in range(0, len(text), BLOCK_BYTES):
        block = text[i : i + BLOCK_BYTES]
        saved += len(bad.compress(block)) - len(good.compress(block))
    return saved / (len(text) + SMOOTHING_BYTES)


def _rising_curve(x: np.ndarray, y: np.ndarray, weights: dict[int, float]) -> tuple[tuple, tuple]:
    """A rising curve through the share of good texts among those with similar differences.

    Neighbouring bins that would fall are merged until every bin's share exceeds the last.
    """
    order = np.argsort(x, kind="stable")
    weight = np.where(y == 1, weights[1], weights[0])
    bins: list[list[float]] = []
    for chunk in np.array_split(order, min(CURVE_POINTS, len(order))):
        total = weight[chunk].sum()
        bins.append([(x[chunk] * weight[chunk]).sum(), (y[chunk] * weight[chunk]).sum(), total])
        while len(bins) > 1 and bins[-2][1] * bins[-1][2] >= bins[-1][1] * bins[-2][2]:
            last = bins.pop()
            bins[-1] = [a + b for a, b in zip(bins[-1], last, strict=True)]
    return tuple(b[0] / b[2] for b in bins), tuple(float(b[1] / b[2]) for b in bins)


def with_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``: the probability, 0 to 1, that a text is good.

    Whole texts are scored. A null text scores as an empty one, whose difference is 0.
    An input column named ``score`` is replaced; the others stay (or those in ``keep``).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        fitted = shared.value
        if not fitted.good:
            return lambda texts: [[fitted.probabilities[0]] * len(texts)]
        good, bad = _compressor(fitted.good), _compressor(fitted.bad)

        def score(texts: list[bytes]) -> list:
            values = [size_difference(text, good, bad) for text in texts]
            return [np.interp(values, fitted.differences, fitted.probabilities)]

        return score

    return with_text_columns(docs, "score double", start, keep)

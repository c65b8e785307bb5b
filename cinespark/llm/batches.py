"""Helpers for operators that work on Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from tempfile import mkdtemp
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2_000_000
HASHED_BYTES = 500_000

#: What the tasks of one stage share in a Python process, and that stage's number.
_shared: dict = {}


@cache
def _ship_package(application: str) -> None:
    """Send this package to the executors of the running application, unless it came as an archive.

    Spark serves the archive from the driver for as long as the application runs.
    """
    package = Path(__file__).parents[1]
    if package.is_dir():
        archive = Path(mkdtemp(), f"{package.name}.zip")
        with ZipFile(archive, "w") as target:
            for source in package.rglob("*.py"):
                target.write(source, source.relative_to(package.parent))
        SparkContext.getOrCreate().addPyFile(str(archive))


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow(run, schema)`` for functions of this package, which need not be installed on executors.

    Python processes outlive their tasks, so each stage begins by letting go of what an
    earlier one shared.
    """
    _ship_package(df.sparkSession.sparkContext.applicationId)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_in_stage("", lambda: None)
        yield from run(batches)

    return df.mapInArrow(task, schema)


def shared_in_stage(name: str, make: Callable):
    """The value ``make()`` that tasks of the running stage share in this Python process."""
    stage = TaskContext.get().stageId()
    if _shared.get("stage") != stage:
        _shared.clear()
        _shared["stage"] = stage
    if name not in _shared:
        _shared[name] = make()
    return _shared[name]


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; a null is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def with_text_columns(
    df: DataFrame,
    added: str,
    start: Callable[[], Callable[[list[bytes]], list]],
    keep: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add columns computed from the text column, batch by batch, without a shuffle.

    ``start`` runs once per task and returns the function from a batch of texts to one
    list of values per added column. ``keep`` names the columns that stay (all when
    omitted); a kept column with the name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    arrow_types = [ARROW_TYPES[field.dataType.simpleString()] for field in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            values = compute(utf8_texts(batch.column(len(kept))))
            columns = [batch.column(i) for i in range(len(kept))]
            columns += [pa.array(v, type=t) for v, t in zip(values, arrow_types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text"))
    return map_batches(source, run, schema)


ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "array<bigint>": pa.list_(pa.int64()),
}


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of documents that no model learns from (by checksum of the id)."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes; one longer text is its own range."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x2545F4914F6CDD1D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_PUNCTUATION = _SPACE.copy()
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def word_hashes(texts: list[bytes], punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, and each text's number of words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case; without
    ``punctuation`` its ASCII characters separate words too. A word's
    hash is a polynomial of its bytes, taken from differences of one running sum.
    """
    joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = (_SPACE if punctuation else _PUNCTUATION)[joined]
    edges = np.flatnonzero(np.diff(space.view(np.int8), prepend=np.int8(1)))
    starts, ends = edges[0::2], edges[1::2]
    powers = np.full(len(joined) + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[joined]] * powers[:-1], out=sums[1:], dtype=np.uint64)
    inverse = np.full(len(joined) + 1, _BASE_INVERSE, dtype=np.uint64)
    inverse[0] = 1
    inverse = np.cumprod(inverse, dtype=np.uint64)
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    limits = np.cumsum([len(text) + 1 for text in texts])
    per_text = np.diff(np.searchsorted(starts, limits), prepend=0)
    return hashes, per_text


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, end to end, and each text's number of them.

    A shingle is ``words`` consecutive words; a text with fewer words has its whole
    sequence as its one shingle, and a text without words has none.
    """
    hashes, counts = word_hashes(texts)
    first = np.cumsum(counts) - counts
    size = np.minimum(counts, words)
    n_shingles = np.where(counts > 0, counts - size + 1, 0)
    owner = np.repeat(np.arange(len(texts)), n_shingles)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    at = first[owner] + within
    length = size[owner]
    values = length.astype(np.uint64)
    for k in range(words):
        more = length > k
        step = hashes[np.where(more, at + k, 0)] if len(hashes) else values
        values = np.where(more, mix(values * np.uint64(_BASE) + step), values)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[fresh], np.bincount(owner[fresh], minlength=len(texts))

"""Packing of tokenized documents into training sequences of several context lengths.

Documents are routed to the context length that suits them, every tier is packed from the
longest piece down, gaps in long windows are filled from shorter tiers, and sequences of one
length are put together into steps of equal token counts.
"""

from __future__ import annotations

import json
import os
import struct
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinespark.llm.batches import map_batches, shared_in_stage, slices, utf8_texts

CONTEXTS = (2048, 1024, 512, 256)
STEP_TOKENS = 64 * 2048
POOL_TOKENS = 2_000_000
CACHED_WORDS = 1_500_000
END_OF_TEXT = 1
# ASCII punctuation that is never part of a special token or of a contraction such as 's.
MARKS = b'.,;:!?()"$#*'
# What the file of a tokenizer has that ignores case and keeps letters apart from all else.
LETTERS_APART = ('"Lowercase"', r"[\\p{L}]+", r"[^\\s\\p{L}\\p{N}]+")
ID_BYTES = 4

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("context", pa.int32()),
        ("step_id", pa.int64()),
    ]
)
PIECES_DDL = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, context int, step_id bigint"
)


def _without_splits(tokenizer_json: str) -> str:
    """The tokenizer for words of lower-case ASCII letters, which need neither rewriting nor splitting."""
    spec = json.loads(tokenizer_json)
    steps = spec["pre_tokenizer"].get("pretokenizers", [])
    return json.dumps(spec | {"normalizer": None, "pre_tokenizer": {
        "type": "Sequence", "pretokenizers": [step for step in steps if step["type"] != "Split"]}})


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, word by word.

    It suits tokenizers that split at white space and drop it, where a text's ids are those
    of its words, so that each distinct word is tokenized once. Where the tokenizer also
    ignores case and keeps letters apart from punctuation, a word's ids are those of its lower-case
    letters and of the marks around them, so that fewer words are new. A task has one core,
    so the tokenizer starts no threads.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.ids: dict[bytes, bytes] = {}
        self.letters_apart = all(part in tokenizer_json for part in LETTERS_APART)
        self.of_letters = Tokenizer.from_str(_without_splits(tokenizer_json)) if self.letters_apart else self.tokenizer

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        split = [text.split() for text in texts]
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
        new = {word: self.parts(word) for word in set().union(*split) - self.ids.keys()}
        unknown = list(set().union(*new.values()) - self.ids.keys())
        plain = [self.letters_apart and word.isalpha() and word.islower() for word in unknown]
        for tokenizer, own in ((self.of_letters, True), (self.tokenizer, False)):
            words = [word for word, letters in zip(unknown, plain, strict=True) if letters == own]
            encodings = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
            for word, encoding in zip(words, encodings, strict=True):
                ids = encoding.ids
                self.ids[word] = struct.pack(f"<{len(ids)}I", *ids)
        for word, parts in new.items():
            self.ids[word] = b"".join(map(self.ids.__getitem__, parts))
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]

    def parts(self, word: bytes) -> tuple[bytes, ...]:
        """What a word's ids are made of: its letters and the marks around them, or the word itself."""
        core = word.strip(MARKS)
        if not self.letters_apart or not (core.isalpha() or core.decode("utf-8", "replace").isalpha()):
            return (word,)
        start = word.index(core)
        return word[:start], core.lower(), word[start + len(core) :]


class Piece(NamedTuple):
    """Consecutive ids of one document."""

    doc_id: int
    start: int
    ids: bytes
    doc_tokens: int


class SequencePacker:
    """Collects pieces and packs them into sequences; piece lengths index the pool.

    ``waiting`` has one bit per length that the pool holds, so that the longest piece that
    fits a gap is found without a search.
    """

    def __init__(self, task: int):
        self.pool: defaultdict[int, list[Piece]] = defaultdict(list)
        self.waiting = 0
        self.tokens = 0
        self.task = task
        self.sequences = 0
        self.steps: dict[int, tuple[int, int]] = {}
        self.n_steps = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        """Take a document: whole windows become sequences, the rest waits in the pool."""
        total, longest = len(ids) // ID_BYTES, CONTEXTS[0]
        for start in range(0, total - longest + 1, longest):
            part = ids[start * ID_BYTES : (start + longest) * ID_BYTES]
            self._close(longest, [Piece(doc_id, start, part, total)])
        rest = total % longest
        if rest:
            self._wait(Piece(doc_id, total - rest, ids[(total - rest) * ID_BYTES :], total))

    def _wait(self, piece: Piece) -> None:
        length = len(piece.ids) // ID_BYTES
        self.pool[length].append(piece)
        self.waiting |= 1 << length
        self.tokens += length

    def _take(self, most: int) -> Piece | None:
        """The longest waiting piece of at most ``most`` tokens."""
        length = (self.waiting & ((1 << (most + 1)) - 1)).bit_length() - 1
        if length < 0:
            return None
        piece = self.pool[length].pop()
        if not self.pool[length]:
            self.waiting ^= 1 << length
        self.tokens -= length
        return piece

    def pack(self, last: bool) -> None:
        """Pack what waits, longest pieces first, each in the shortest context that holds it.

        A gap takes the longest piece that fits; where none does, the longest waiting piece
        is cut to fill it. Only the last sequence of a task can stay unfilled.
        """
        while self.waiting and (last or self.tokens >= CONTEXTS[0]):
            pieces = [self._take(CONTEXTS[0])]
            gap = -len(pieces[0].ids) // ID_BYTES
            context = min(c for c in CONTEXTS if c + gap >= 0)
            gap += context
            while gap and self.waiting:
                piece = self._take(gap)
                if piece is None:
                    whole = self._take(CONTEXTS[0])
                    piece = whole._replace(ids=whole.ids[: gap * ID_BYTES])
                    self._wait(whole._replace(start=whole.start + gap, ids=whole.ids[gap * ID_BYTES :]))
                pieces.append(piece)
                gap -= len(piece.ids) // ID_BYTES
            self._close(context, pieces)

    def _close(self, context: int, pieces: list[Piece]) -> None:
        """Number a sequence, and put it into the open step of its context length."""
        step, filled = self.steps.get(context, (0, STEP_TOKENS))
        if filled + context > STEP_TOKENS:
            step, filled = self.task << 32 | self.n_steps, 0
            self.n_steps += 1
        self.steps[context] = step, filled + context
        sequence, offset = self.task << 32 | self.sequences, 0
        self.sequences += 1
        for piece in pieces:
            length = len(piece.ids) // ID_BYTES
            self.rows.append(
                (piece.doc_id, piece.start, length, piece.ids, piece.doc_tokens, sequence, offset, context, step)
            )
            offset += length

    def drain(self) -> pa.RecordBatch:
        """The pieces packed since the last call."""
        columns = list(zip(*self.rows, strict=True)) or [()] * len(PIECES)
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=field.type) for c, field in zip(columns, PIECES, strict=True)], schema=PIECES
        )


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack all documents into sequences of 2048, 1024, 512 or 256 tokens.

    ``tokenizer`` is a tokenizers file whose ids don't depend on white space. Each document
    is its ids and an end id; a null text is empty. One row per piece: its ids as
    little-endian 32-bit integers, its place in the document (``start``) and in the sequence
    (``offset``), the sequence's ``context`` length, and the training step (``step_id``) of
    equal token counts. Each task packs its own documents, so nothing is shuffled, and at
    most one sequence of a task stays unfilled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text("utf-8"))
    end = END_OF_TEXT.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_in_stage("words", lambda: WordEncoder(shared.value))
        packer = SequencePacker(TaskContext.get().partitionId())
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), utf8_texts(batch.column(1))
            for a, b in slices(texts):
                for doc_id, encoded in zip(ids[a:b], encoder.encode(texts[a:b]), strict=True):
                    packer.add(doc_id, encoded + end)
                if packer.tokens > POOL_TOKENS:
                    packer.pack(last=False)
                yield packer.drain()
        packer.pack(last=True)
        yield packer.drain()

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), run, PIECES_DDL)

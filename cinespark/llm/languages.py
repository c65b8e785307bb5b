"""Language identification by cross-parsing against samples of each language.

A text is cut greedily into the longest phrases that occur in a sample of a language; a
suffix automaton of the sample finds them. The language that needs the fewest phrases, each
counted with the bits that point into its sample, describes the text best.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.llm.batches import slices, with_text_columns

SAMPLE_LETTERS = 16_000
SAMPLE_ROWS = 60
SAMPLE_ROW_CHARS = 20_000
OWN_CODES = 80
CODES = 96
WINDOW = 512
SHARPNESS = 6.0
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """One table of automaton transitions for all languages.

    ``steps[state + code]`` is the next state, 0 where the phrase ends; ``restart[language,
    code]`` is the state after the first letter of a phrase. States are multiples of CODES.
    """

    languages: tuple[str, ...]
    letter_codes: np.ndarray
    steps: np.ndarray
    restart: np.ndarray
    phrase_bits: np.ndarray


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn every language that occurs in ``lang`` from rows of (doc_id, text, lang).

    ``SAMPLE_ROWS`` texts of up to ``SAMPLE_ROW_CHARS`` characters per language are taken, by
    a hash of the id, and ``SAMPLE_LETTERS`` letters of them. Rows without text or language
    are ignored.
    """
    rows = labelled.where(f"lang IS NOT NULL AND length(text) BETWEEN 1 AND {SAMPLE_ROW_CHARS}")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang", F.row_number().over(first).alias("n")).where(F.col("n") <= SAMPLE_ROWS)
    sample = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts: dict[str, str] = {}
    for row in sorted(sample.collect(), key=lambda r: (r["lang"], r["n"])):
        texts[row["lang"]] = texts.get(row["lang"], "") + "\n" + row["text"]
    return build_model(texts)


def build_model(texts: dict[str, str]) -> LanguageModel:
    """The model of one sample text per language; a sample without letters is left out."""
    letter_codes = _letter_codes("".join(texts.values()))
    coded = {lang: _codes(texts[lang], letter_codes)[:SAMPLE_LETTERS] for lang in sorted(texts)}
    coded = {lang: codes for lang, codes in coded.items() if codes.any()}
    tables, restart, offset = [np.zeros((1, CODES), dtype=np.int32)], [], 1
    for codes in coded.values():
        table = _automaton(codes.tolist())
        table[table > 0] += offset
        tables.append(table)
        restart.append(table[0] * CODES)
        offset += len(table)
    return LanguageModel(
        tuple(coded),
        letter_codes,
        (np.concatenate(tables) * CODES).ravel(),
        np.array(restart, dtype=np.int32).reshape(len(coded), CODES),
        np.log2([len(codes) + 1.0 for codes in coded.values()]),
    )


def _letter_codes(sample: str) -> np.ndarray:
    """A code for every code point: 0 for what is no letter, the same for both cases of a letter.

    The commonest letters of the sample have codes of their own; the others share the rest.
    """
    common = Counter(c for c in sample.lower() if c.isalpha()).most_common(OWN_CODES)
    own = {c: i + 1 for i, (c, _) in enumerate(common)}
    codes = np.zeros(0x110000, dtype=np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = letter.lower()[0]
            codes[point] = own.get(low) or OWN_CODES + 1 + ord(low) % (CODES - OWN_CODES - 1)
    return codes


def _codes(text: str, letter_codes: np.ndarray) -> np.ndarray:
    """The codes of a text's letters, with one 0 for each run of other characters."""
    codes = letter_codes[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    return codes[keep]


def _automaton(codes: list[int]) -> np.ndarray:
    """Transitions of the suffix automaton of a sequence, as rows of states; 0 where none leads on.

    Row 0 is the start. The last row, which leads nowhere, follows a first letter that the
    sequence doesn't have.
    """
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in following[at]:
            following[at][code] = new
            at = link[at]
        if at >= 0:
            target = following[at][code]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and following[at].get(code) == target:
                    following[at][code] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    table = np.zeros((len(following) + 1, CODES), dtype=np.int32)
    for state, steps in enumerate(following):
        for code, target in steps.items():
            table[state, code] = target
    table[0, table[0] == 0] = len(following)
    return table


def count_phrases(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text needs in each language, and whether the text has a letter.

    Windows of ``WINDOW`` letters are parsed side by side, one letter of all windows at a
    time; a phrase ends where its window ends.
    """
    coded = [_codes(text, model.letter_codes) for text in texts]
    sizes = np.array([len(codes) for codes in coded])
    lettered = np.array([bool(codes.any()) for codes in coded])
    windows = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), windows)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = (np.cumsum(sizes) - sizes)[owner] + within * WINDOW
    length = np.minimum(WINDOW, sizes[owner] - within * WINDOW)
    order = np.argsort(-length, kind="stable")
    owner, start, length = owner[order], start[order], length[order]
    letters = np.concatenate([*coded, np.zeros(1, np.uint8)]).astype(np.int32)
    phrases = np.ones((len(model.languages), len(owner)), dtype=np.int32)
    state = model.restart[:, letters[start]]
    active = np.searchsorted(-length, -np.arange(WINDOW + 1), side="left")
    for step in range(1, WINDOW):
        n = active[step]
        if not n:
            break
        code = letters[start[:n] + step]
        state = model.steps.take(state[:, :n] + code)
        ended = state == 0
        phrases[:, :n] += ended
        np.copyto(state, model.restart.take(code, axis=1), where=ended)
    totals = np.stack([np.bincount(owner, row, minlength=len(texts)) for row in phrases])
    return totals.T, lettered


def with_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the winner's weight among the languages).

    Whole texts are parsed. A null text, a text without letters, and every text under a
    model without languages is ``und`` with score 0. Equal languages go to the first by
    name. Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        fitted = shared.value

        def predict(bodies: list[bytes]) -> list:
            names: list[str] = []
            scores: list[float] = []
            for a, b in slices(bodies) if fitted.languages else ():
                phrases, lettered = count_phrases([t.decode("utf-8", "replace") for t in bodies[a:b]], fitted)
                bits = phrases * fitted.phrase_bits
                best = bits.argmin(axis=1)
                least = np.maximum(bits.min(axis=1, keepdims=True), 1.0)
                weight = np.exp(-SHARPNESS * (bits / least - 1.0))
                names += [fitted.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)]
                scores += np.where(lettered, weight.max(axis=1) / weight.sum(axis=1), 0.0).tolist()
            missing = len(bodies) - len(names)
            return [names + [UNKNOWN] * missing, scores + [0.0] * missing]

        return predict

    return with_text_columns(docs, "lang_pred string, score double", start, keep)

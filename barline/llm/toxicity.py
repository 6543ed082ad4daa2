"""Toxicity of texts, with disguised words restored before they are scored.

Writers hide words by digits and signs for letters (1d10t), by separators
(i.d.i.o.t, i d i o t) and by repeated letters (idiooot). Every word with a
letter and a sign, three equal letters in a row, or three single characters
opens a lattice of characters that it may stand for. A character language model,
counted over all documents, and the cost of each disguise choose the best path
(Viterbi). Words without any sign of disguise have one path only and stay.

A classifier then looks for telling words: words and word beginnings whose
texts are toxic so often that chance is no explanation. Logistic regression
weighs them, and a text's score is the chance it gives that the text is toxic.

A null or empty text holds no telling word and gets the lowest score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.llm.characters import count_sequences, probabilities
from barline.llm.words import ALPHANUMERIC_LOWER, chunks, find_words, pair_keys, span_keys, text_bytes
from barline.session import cut_lineage

#: Letters that digits and signs stand for.
DISGUISES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
#: Signs that are mostly punctuation where a word begins or ends.
MARKS = "!|+("
#: Log-costs of the channel: a sign for a letter, letters repeated, a digit or sign meant as such, a mark around a word, a word's end among spaced letters.
SIGN_COST, REPEAT_COST, LITERAL_COST, MARK_COST, BREAK_COST = -1.0, -1.0, -4.0, -1.0, -1.0

_SIGNS = re.escape("".join(DISGUISES))
_LETTER = re.compile(r"[^\W\d_]")
#: A word with a sign; the part before the first sign is never tried twice.
_SIGNED = re.compile(rf"(?<![\w{_SIGNS}])(?:(?![{_SIGNS}])\w)*+[{_SIGNS}][\w{_SIGNS}]*+")
_REPEATED = re.compile(r"([^\W\d_])\1\1")
_SPACED = re.compile(rf"(?<!\w)(?:[\w{_SIGNS}][ .*_-]){{2,}}[\w{_SIGNS}](?!\w)")
_WORD = re.compile(rf"[\w{_SIGNS}]+")

_OTHER = 27
SYMBOLS = 28
ORDER = 3

#: Labelled documents of each class that a classifier is fitted on, those with the smallest hashes of their ids.
SAMPLE = 10_000
#: Bytes of word beginnings that count beside whole words.
BEGINNINGS = (4, 5, 6)
#: Strength of the penalty on squared weights, and steps of the fit.
PENALTY, STEPS = 0.3, 400
#: Deviations by which a word's share of toxic texts must stand out.
SURENESS = 2.0


def letters() -> np.ndarray:
    """a-z as 1-26 in either case, bytes beyond ASCII as 27, all else as 0."""
    table = np.zeros(256, np.int64)
    for first in (65, 97):
        table[first : first + 26] = np.arange(1, 27)
    table[128:] = _OTHER
    return table


def _symbol(c: str) -> int:
    code = ord(c)
    return code - 96 if 97 <= code <= 122 else _OTHER if code > 127 else 0


class Restorer:
    """Finds the most likely word behind a disguised one."""

    def __init__(self, model: np.ndarray):
        self._log = np.log(model).tolist()
        self.word = lru_cache(50_000)(self._word)

    def _extend(self, state: int, text: str) -> tuple[int, float]:
        cost = 0.0
        for c in text:
            at = state * SYMBOLS + _symbol(c)
            cost += self._log[at]
            state = at % SYMBOLS ** (ORDER - 1)
        return state, cost

    def _options(self, c: str, count: int, outer: bool) -> list[tuple[str, float]]:
        """What a run of one character, the first or last of a word if ``outer``, may stand for, and the channel's cost."""
        if c in DISGUISES:
            meant = [(letter * n, SIGN_COST) for letter in DISGUISES[c] for n in {1, min(count, 2)}]
            return [*meant, (c * count, MARK_COST if outer and c in MARKS else LITERAL_COST)]
        if count < 3:
            return [(c * count, 0.0)]
        return [(c, REPEAT_COST), (c * 2, REPEAT_COST), (c * count, LITERAL_COST)]

    def best(self, word: str, apart: bool = False) -> tuple[str, float]:
        """The best path through a word's lattice, one state for each last two characters.

        Letters that stood ``apart`` may also belong to different words.
        """
        paths = {0: (0.0, "")}
        for run in re.finditer(r"(.)\1*", word.lower(), re.S):
            reached: dict[int, tuple[float, str]] = {}
            options = self._options(run[1], len(run[0]), run.start() == 0 or run.end() == len(word))
            if apart:
                options += [(f" {meant}", channel + BREAK_COST) for meant, channel in options]
            for meant, channel in options:
                for state, (cost, text) in paths.items():
                    state, step = self._extend(state, meant)
                    total = cost + step + channel
                    if state not in reached or total > reached[state][0]:
                        reached[state] = (total, text + meant)
            paths = reached
        cost, text = max((cost + self._extend(state, " ")[1], text) for state, (cost, text) in paths.items())
        return text, cost

    def _word(self, word: str) -> str:
        disguised = _SIGNED.search(word) and _LETTER.search(word) or _REPEATED.search(word)
        return self.best(word)[0] if disguised else word

    def _joined(self, found: re.Match) -> str:
        """Spaced letters as one word, if that is likelier than single letters."""
        parts = re.split(r"[ .*_-]", found[0])
        text, cost = self.best("".join(parts), apart=True)
        apart = sum(self.best(p)[1] for p in parts)
        return text if cost > apart else found[0]

    def text(self, text: str) -> str:
        """The text with disguised words restored."""
        text = _SPACED.sub(self._joined, text)
        return (_WORD if _REPEATED.search(text) else _SIGNED).sub(lambda m: self.word(m[0]), text)


class Model(NamedTuple):
    """The character model, keys of telling words in order, their weights, and the score's base in log-odds."""

    characters: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    base: float


def _text_keys(column: pa.Array, restorer: Restorer) -> Iterator[np.ndarray]:
    """Distinct keys of the words and word beginnings of each restored text."""
    for at in range(0, len(column), 1000):
        yield from _restored_keys([restorer.text(t or "") for t in column[at : at + 1000].to_pylist()])


def _restored_keys(texts: list[str]) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    for lo, hi in chunks(offsets):
        words = find_words(data, offsets[lo : hi + 1], ALPHANUMERIC_LOWER)
        value = ALPHANUMERIC_LOWER[words.data]
        found = [words.key]
        for size in BEGINNINGS:
            key = span_keys(value, words.start, np.minimum(words.start + size, words.end))
            found.append(np.where(words.end - words.start > size, pair_keys(key, np.uint64(size)), words.key))
        keys = np.stack(found, axis=1)
        for a, b in zip(words.first, words.first[1:]):
            yield np.unique(keys[a:b])


def least_share(toxic: Column, clean: Column, weights: tuple[float, float] = (1.0, 1.0)) -> Column:
    """Lower end of the Wilson interval for the share of toxic texts among those with a word.

    ``weights`` says how many texts each clean and each toxic one stands for.
    The share follows them, but they make no text count as more evidence than one.
    """
    toxic, clean, z = toxic * weights[1], clean * weights[0], SURENESS**2
    p = toxic / (toxic + clean)
    n = (toxic + clean) ** 2 / (toxic * weights[1] + clean * weights[0])
    return (p + z / (2 * n) - SURENESS * F.sqrt((p * (1 - p) + z / (4 * n)) / n)) / (1 + z / n)


def fit_weights(
    text: np.ndarray, word: np.ndarray, toxic: np.ndarray, words: int, weights: tuple[float, float] = (1.0, 1.0)
) -> tuple[np.ndarray, float]:
    """Logistic regression of texts' labels on which telling words they hold.

    ``text`` and ``word`` pair texts with their words, ``toxic`` has a label for
    each text, and ``weights`` says how many texts each clean and each toxic one
    stands for. Steps are bounded by how often words occur together, so the
    accelerated descent always converges.
    """
    counted = np.where(toxic == 1, weights[1], weights[0])
    held = counted * (np.bincount(text, minlength=len(toxic)) + 1.0)
    step = 1 / (np.bincount(word, held[text], words) / 4 + PENALTY)
    base_step = 4 / max(1.0, held.sum())
    fitted, base = np.zeros(words), 0.0
    ahead, base_ahead = fitted, base
    for i in range(STEPS):
        error = counted * (1 / (1 + np.exp(-base_ahead - np.bincount(text, ahead[word], len(toxic)))) - toxic)
        new = ahead - step * (np.bincount(word, error[text], words) + PENALTY * ahead)
        new_base = base_ahead - base_step * error.sum()
        pull = i / (i + 3)
        ahead, base_ahead = new + pull * (new - fitted), new_base + pull * (new_base - base)
        fitted, base = new, new_base
    return fitted, base


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn characters from all ``docs`` and telling words from those with ``labels`` (doc_id, toxic 0 or 1).

    At most ``SAMPLE`` labels of each class are used, weighted so that the classes
    keep their shares of all labels; copies of a text count once, and rows
    without a label or text are skipped.
    """
    counts = count_sequences(docs.select("text", F.lit(0).alias("part")), letters(), ORDER).toArrow()
    table = np.zeros(SYMBOLS**ORDER)
    table[counts["sequence"].to_numpy()] = counts["n"].to_numpy()
    characters = probabilities(table, SYMBOLS, ORDER)

    marks = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    sample = [marks.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for k in (0, 1)]
    labelled = dict(marks.groupBy("toxic").count().collect())
    weights = tuple(max(1.0, labelled.get(k, 0) / SAMPLE) for k in (0, 1))
    # At most 2 * SAMPLE small rows, so the texts need not move to meet them.
    known = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample[0].union(sample[1])), "doc_id")
    known = cut_lineage(known)

    def texts(toxic: int) -> DataFrame:
        rows = known.where(F.col("toxic") == toxic)
        return rows.groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text")).select("key", "text")

    def words(wanted: np.ndarray | None = None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            restorer = Restorer(characters)
            for batch in batches:
                own = list(_text_keys(batch.column("text"), restorer))
                if wanted is not None:
                    own = [keys[np.isin(keys, wanted)] for keys in own]
                text = np.repeat(batch.column("key").to_numpy(), [len(keys) for keys in own])
                flat = np.concatenate([np.zeros(0, np.uint64), *own]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(text), pa.array(flat)], names=["text", "word"])

        return run

    held = [texts(k).mapInArrow(words(), "text long, word long").select("word", F.lit(k).alias("toxic")) for k in (0, 1)]
    per_word = held[0].union(held[1]).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    telling = per_word.where(least_share(F.col("toxic"), F.col("clean"), weights) > 0.5).select("word").toArrow()
    keys = np.sort(telling["word"].to_numpy().view(np.uint64))
    found = [texts(k).mapInArrow(words(keys), "text long, word long").toArrow() for k in (0, 1)]
    own, text = np.unique(np.concatenate([f["text"].to_numpy() for f in found]), return_inverse=True)
    label = np.zeros(len(own))
    label[text[len(found[0]) :]] = 1
    # Texts without any telling word count too; they set the base.
    without = [texts(k).count() - n for k, n in ((0, (label == 0).sum()), (1, (label == 1).sum()))]
    label = np.concatenate([label, np.zeros(without[0]), np.ones(without[1])])
    word = np.searchsorted(keys, np.concatenate([f["word"].to_numpy() for f in found]).view(np.uint64))
    return Model(characters, keys, *fit_weights(text, word, label, len(keys), weights))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, from 0 to 1, for every text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters, keys, weights, base = sent.value
        restorer = Restorer(characters)
        for batch in batches:
            scores = []
            for own in _text_keys(batch.column(1), restorer):
                at = np.searchsorted(keys, own)
                at = at[(at < len(keys)) & (np.append(keys, 0)[at] == own)] if len(keys) else at[:0]
                scores.append(1 / (1 + np.exp(-base - weights[at].sum())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    rows = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, score double")


def held_out() -> Column:
    """Documents that never teach: those whose id, as text, has a CRC-32 divisible by 5."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """A model of the documents' characters and of the labels outside the held-out fold."""
    return fit(docs, labels.where(~held_out()))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and call every document, learning from the labels outside the held-out fold."""
    scores = score(docs, fit_on_labels(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

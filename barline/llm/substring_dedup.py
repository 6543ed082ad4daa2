"""Removal of word passages that occur more than once in a corpus.

Level by level, windows of words are counted by their keys, and only those that
repeat are looked at again at about twice the length, until the full length is
reached or none is left. Two devices keep the levels small without losing any
repeated window:

* A short window is counted only where its key is the smallest within some
  full-length window. Equal full-length windows hold the same smallest key at
  the same place, so one whose smallest key is unique is unique itself.
* Windows that repeat among the documents of one batch are settled there. The
  batch sends one row for each such key, to tell others, and ranges of places
  instead of single ones. A passage in a third of all documents thus gives a
  row for each batch, not for each document.

Words are runs of anything but ASCII white space and stay unchanged. Rows with
equal id and text share their fate, as each repeats the other. A null text has
no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.llm.words import SPACED, Words, column_words, mix, window_keys

#: Windows shorter than this repeat by chance, so levels start above it.
SHORTEST = 8
_MOST = np.uint64(0xFFFFFFFFFFFFFFFF)
_PLACES = "key long, window long, first int, last int, settled boolean"


def levels(length: int) -> list[int]:
    """Window lengths from short to full, each at most twice the one before."""
    found = [length]
    while found[0] // 2 >= SHORTEST:
        found.insert(0, (found[0] + 1) // 2)
    return found


def sliding(values: np.ndarray, run: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of each ``run`` consecutive values."""
    size = 1
    while size < run:
        step = min(size, run - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def _least_keys(words: Words, length: int, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of windows of the level; for each full-length window its smallest such key, and whether one text holds it."""
    key = window_keys(words.key, level)
    least = sliding(key, length - level + 1, np.minimum)
    end = words.first[np.searchsorted(words.first, np.arange(len(least)), side="right")]
    return key, least, np.arange(length, length + len(least)) <= end


def sought_places(words: Words, length: int, below: int, level: int, repeated: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and keys of the windows to count at a level, given where those of the level below repeat."""
    if len(words.key) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    key, least, candidate = _least_keys(words, length, level)
    if repeated is not None:
        under, least_under, _ = _least_keys(words, length, below)
        marked = np.where(repeated[: len(under)], under, _MOST)
        candidate = candidate & (sliding(marked, length - below + 1, np.minimum) == least_under)
    run = length - level + 1
    # A window is sought if it has the smallest key of some candidate that holds it.
    highest = np.zeros(len(least) + 2 * (run - 1), np.uint64)
    highest[run - 1 : run - 1 + len(least)] = np.where(candidate, least, np.uint64(0))
    place = np.flatnonzero((sliding(highest, run, np.maximum) == key) & (key != 0))
    return place, key[place]


def _ranges(words: Words, spans: list, size: int) -> np.ndarray:
    """Mark the places that spans, given for each text, cover."""
    edges = np.zeros(len(words.key) + 1, np.int32)
    for row, found in enumerate(spans):
        if found:
            at = np.array([(s["first"], s["last"]) for s in found]) + words.first[row]
            np.add.at(edges, at[:, 0], 1)
            np.add.at(edges, np.minimum(at[:, 1] + size, len(edges) - 1), -1)
    return np.cumsum(edges[:-1]) > 0


def _count_batches(batches: Iterator[pa.RecordBatch], length: int, below: int, level: int) -> Iterator[pa.RecordBatch]:
    """Windows of a level that a batch holds once, as rows to be counted; those it holds more often, settled."""
    for batch in batches:
        found = []
        for lo, hi, words in column_words(batch.column("text"), SPACED):
            repeated = None
            if below:
                repeated = _ranges(words, batch.column("spans")[lo:hi].to_pylist(), 1)
            place, window = sought_places(words, length, below, level, repeated)
            row = np.searchsorted(words.first, place, side="right") - 1
            found.append((row + lo, place - words.first[row], window))
        row, place, window = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(window, kind="stable")
        same = np.zeros(len(order) + 1, bool)
        same[1:-1] = window[order[1:]] == window[order[:-1]]
        often = np.zeros(len(order), bool)
        often[order] = same[1:] | same[:-1]
        teller = order[~same[:-1] & same[1:]]
        at = np.flatnonzero(often)
        # Neighbouring settled windows become one range; below full length, those not sought between them don't matter.
        apart = np.ones(len(at), bool)
        apart[1:] = (row[at[1:]] != row[at[:-1]]) | (at[1:] != at[:-1] + 1)
        if level == length:
            apart[1:] |= place[at[1:]] != place[at[:-1]] + 1
        first, last = at[apart], at[np.append(apart[1:], True)] if len(at) else at
        once = np.flatnonzero(~often)
        key = batch.column("key").to_numpy().view(np.uint64)
        none = np.zeros(len(teller), np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([key[row[first]], key[row[once]], none.view(np.uint64)]).view(np.int64)),
                # Settled ranges need no partner: a key of their own spreads them over the tasks.
                pa.array(np.concatenate([mix(key[row[first]] + place[first].astype(np.uint64)), window[once], window[teller]]).view(np.int64)),
                pa.array(np.concatenate([place[first], place[once], none - 1]), pa.int32()),
                pa.array(np.concatenate([place[last], place[once], none - 1]), pa.int32()),
                pa.array(np.arange(len(first) + len(once) + len(teller)) < len(first)),
            ],
            names=["key", "window", "first", "last", "settled"],
        )


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Documents (id, key, text) with ``spans``: ranges of places at which repeated windows start, null if none."""
    spans, below = None, 0
    for level in levels(length):
        rows = docs if spans is None else docs.join(spans, "key")
        places = rows.mapInArrow(
            lambda batches, below=below, level=level: _count_batches(batches, length, below, level), _PLACES
        )
        partners = F.count(F.when(~F.col("settled"), 1)).over(Window.partitionBy("window"))
        spans = (
            places.withColumn("partners", partners)
            .where((F.col("settled") | (F.col("partners") > 1)) & (F.col("first") >= 0))
            .groupBy("key")
            .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
        )
        below = level
    return docs.join(spans, "key", "left")


def _keep_batches(batches: Iterator[pa.RecordBatch], length: int, id_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for lo, hi, words in column_words(batch.column("text"), SPACED):
            gone = _ranges(words, batch.column("spans")[lo:hi].to_pylist(), length)
            total.append(np.diff(words.first))
            sums = np.concatenate([[0], np.cumsum(gone)])
            removed.append(np.diff(sums[words.first]))
            for row, text in enumerate(batch.column("text")[lo:hi]):
                left = (text.as_py() or "").encode().split()
                if removed[-1][row]:
                    left = compress(left, ~gone[words.first[row] : words.first[row + 1]])
                kept.append(b" ".join(left))
        columns = [
            batch.column("id"),
            pa.array(np.concatenate(total), pa.int64()),
            pa.array(np.concatenate(removed), pa.int64()),
            pa.array(kept, pa.binary()).cast(pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=[id_col, "n_words", "n_removed", "kept"])


def drop_repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words that lie in a repeated window of ``length`` words.

    A window repeats if its words also start anywhere else, in the same document
    or another. All copies go. Returns the id column, ``n_words``, ``n_removed``
    and ``kept``, the words left joined by single spaces.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    return repeated_spans(rows, length).mapInArrow(
        lambda batches: _keep_batches(batches, length, id_col),
        f"`{id_col}` {kind}, n_words long, n_removed long, kept string",
    )


def passage_digests(docs: DataFrame) -> DataFrame:
    """How many words each document has and loses to repeated passages of 35 words, and a hash of the rest."""
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

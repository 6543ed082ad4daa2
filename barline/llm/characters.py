"""Counts of character sequences over whole corpora, in tables of bounded size.

A byte class table maps every UTF-8 byte to one of a few symbols. A sequence of
``order`` symbols is a number below ``symbols ** order``, so there are never
more rows than that, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.words import chunks, text_bytes

#: Bytes counted together; larger than usual, as each step touches the whole table.
COUNT_BYTES = 1 << 22


def sequences(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences of ``order`` symbols over consecutive texts, and the range that belongs to each text.

    ``order - 1`` symbols 0 stand before and after each text, so no sequence
    joins two of them. A text's range has one sequence for each of its bytes,
    and one for its end.
    """
    pad, sizes = order - 1, np.diff(offsets)
    begins = offsets[:-1] - offsets[0] + np.arange(len(sizes)) * pad
    flat = np.zeros(len(data) + (len(sizes) + 1) * pad, np.int64)
    flat[np.repeat(begins + pad - offsets[:-1] + offsets[0], sizes) + np.arange(len(data))] = classes[data]
    symbols = int(classes.max()) + 1
    joined = flat[: len(flat) - pad].copy()
    for i in range(1, order):
        joined *= symbols
        joined += flat[i : len(flat) - pad + i]
    return joined, begins, begins + sizes + 1


def count_sequences(texts: DataFrame, classes: np.ndarray, order: int) -> DataFrame:
    """How often each sequence occurs in each group of texts.

    ``texts`` has the columns ``text`` and ``part``, a whole number from 0 on
    below 8 that names the group. Returns ``part``, ``sequence`` and ``n``.
    """
    size = (int(classes.max()) + 1) ** order

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            parts = batch.column("part").to_numpy()
            for part in np.unique(parts):
                own = batch.filter(pa.array(parts == part))
                data, offsets = text_bytes(own.column("text"))
                total = totals.setdefault(int(part), np.zeros(size, np.int64))
                for lo, hi in chunks(offsets, COUNT_BYTES):
                    found, _, _ = sequences(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1], classes, order)
                    total += np.bincount(found, minlength=size)
        for part, total in totals.items():
            at = np.flatnonzero(total)
            columns = [pa.array(np.full(len(at), part)), pa.array(at), pa.array(total[at])]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "sequence", "n"])

    counts = texts.select("text", F.col("part").cast("long").alias("part")).mapInArrow(
        count, "part long, sequence long, n long"
    )
    return counts.groupBy("part", "sequence").agg(F.sum("n").alias("n"))


def probabilities(counts: np.ndarray, symbols: int, order: int, strength: float = 5.0) -> np.ndarray:
    """Probability of each sequence's last symbol after the ones before it.

    Shorter contexts back up longer ones: each context adds ``strength`` draws
    from the distribution of the context that is one symbol shorter, down to a
    uniform one. So nothing has probability 0.
    """
    result = np.full(symbols, 1 / symbols)
    for length in range(1, order + 1):
        level = counts.reshape(-1, symbols**length).sum(axis=0).reshape(-1, symbols)
        backing = np.tile(result.reshape(-1, symbols), (len(level) // (result.size // symbols), 1))
        result = (level + strength * backing) / (level.sum(axis=1, keepdims=True) + strength)
    return result.ravel()

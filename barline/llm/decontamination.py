"""Benchmark passages inside training documents, found through suffix arrays.

Each task sorts the suffixes of its documents, word by word, that begin like
some benchmark passage. Binary search then places every benchmark passage
among them: the suffixes that begin with it are neighbours. Passages that
follow each other in both texts join into the longest verbatim matches.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased. A passage is ``window`` consecutive words of a benchmark item, or
the whole item if it has fewer. Null or wordless texts neither match nor are
matched. Equal items match together; items without an id mark words as hit but
aren't listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.llm.words import ALPHANUMERIC_LOWER, Words, column_words, mix, window_keys

#: Benchmark text that one pass over the documents looks for; more takes more passes.
BLOCK_BYTES = 32_000_000
_BITS = 22


class Passages(NamedTuple):
    """Distinct passages of one length, as rows of word keys, and where they stand in which items."""

    words: np.ndarray
    owner: np.ndarray
    item: np.ndarray
    place: np.ndarray


class Benchmark(NamedTuple):
    """Passages by length, ids of each distinct item, and which first words occur."""

    passages: dict[int, Passages]
    ids: list[list[str]]
    depth: int
    begins: np.ndarray


def read_benchmark(items: pa.Table, window: int) -> Benchmark:
    """Passages of the items, given as (id, text)."""
    ids, rows = defaultdict(set), {}
    column = items.column(1).combine_chunks()
    for lo, hi, words in column_words(column, ALPHANUMERIC_LOWER):
        for i in range(hi - lo):
            key = words.key[words.first[i] : words.first[i + 1]]
            if len(key):
                rows[key.tobytes()] = key
                name = items.column(0)[lo + i].as_py()
                ids[key.tobytes()].update([] if name is None else [str(name)])
    found = defaultdict(list)
    for number, key in enumerate(rows.values()):
        length = min(window, len(key))
        for place in range(len(key) - length + 1):
            found[length].append((key[place : place + length], number, place))
    depth = min([3, *found])
    begins, passages = np.zeros(1 << _BITS, bool), {}
    for length, entries in found.items():
        words, owner = np.unique(np.stack([e[0] for e in entries]), axis=0, return_inverse=True)
        order = np.argsort(owner.ravel(), kind="stable")
        passages[length] = Passages(
            words, owner.ravel()[order], np.array([e[1] for e in entries])[order], np.array([e[2] for e in entries])[order]
        )
        begins[_short(np.concatenate([window_keys(row[:depth], depth) for row in words]))] = True
    return Benchmark(passages, [sorted(ids[row]) for row in rows], depth, begins)


def _short(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _BITS)).astype(np.int64)


def suffix_array(words: Words, benchmark: Benchmark, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of a chunk: their places and first ``window`` word keys, 0 beyond a text's end.

    Only suffixes that begin like a benchmark passage are kept, as no other can match one.
    """
    n, depth = len(words.key), benchmark.depth
    if n < depth:
        return np.zeros(0, np.int64), np.zeros((0, window), np.uint64)
    place = np.flatnonzero(benchmark.begins[_short(window_keys(words.key, depth))])
    text_end = words.first[np.searchsorted(words.first, place, side="right")]
    at = place[:, None] + np.arange(window)
    rows = np.where(at < text_end[:, None], words.key[np.minimum(at, n - 1)], np.uint64(0))
    order = np.lexsort(rows.T[::-1])
    return place[order], rows[order]


def search(rows: np.ndarray, sought: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of word sequences in sorted suffixes: where those that begin so start, or end."""
    low, high = np.zeros(len(sought), np.int64), np.full(len(sought), len(rows))
    each = np.arange(len(sought))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(rows) - 1)
        head = rows[middle, : sought.shape[1]]
        differs = head != sought
        first = differs.argmax(axis=1)
        right = np.where(differs.any(axis=1), head[each, first] < sought[each, first], after)
        low = np.where(open_ & right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the ranges of ``count`` numbers from each ``start``, one range after another."""
    total = np.cumsum(count)
    return np.repeat(start - total + count, count) + np.arange(total[-1] if len(total) else 0)


def longest_matches(words: Words, benchmark: Benchmark, window: int) -> tuple[np.ndarray, ...]:
    """Item, start and end of each longest match between a chunk's texts and the benchmark."""
    places, rows = suffix_array(words, benchmark, window)
    found = []
    for length, passages in benchmark.passages.items() if len(places) else ():
        low, high = search(rows, passages.words, False), search(rows, passages.words, True)
        hit = np.flatnonzero(high > low)
        where = places[spread(low[hit], high[hit] - low[hit])]
        which = np.repeat(hit, high[hit] - low[hit])
        first = np.searchsorted(passages.owner, which)
        count = np.searchsorted(passages.owner, which, side="right") - first
        entry = spread(first, count)
        where = np.repeat(where, count)
        found.append(np.stack([passages.item[entry], where - passages.place[entry], where, where + length]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    item, shift, start, end = np.concatenate(found, axis=1)
    order = np.lexsort((start, shift, item))
    item, shift, start, end = item[order], shift[order], start[order], end[order]
    text = np.searchsorted(words.first, start, side="right")
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)
    last = np.append(new[1:], True) if len(new) else new
    return item[new], start[new], end[last]


def _match_batches(batches: Iterator[pa.RecordBatch], benchmark: Benchmark, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, found = np.zeros(len(batch), np.int64), [[] for _ in range(len(batch))]
        for lo, hi, words in column_words(batch.column("text"), ALPHANUMERIC_LOWER):
            counts[lo:hi] = np.diff(words.first)
            for item, start, end in zip(*longest_matches(words, benchmark, window)):
                row = int(np.searchsorted(words.first, start, side="right")) - 1
                shift = words.first[row]
                names = benchmark.ids[item] or [None]
                found[lo + row].extend({"item": i, "start": start - shift, "end": end - shift} for i in names)
        kind = batch.schema.field("matches").type
        matches = [(old or []) + new for old, new in zip(batch.column("matches").to_pylist(), found)]
        columns = [*batch.columns[:-2], pa.array(counts), pa.array(matches, kind)]
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 10,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Longest verbatim matches of every document with benchmark items.

    Returns the id column, ``text``, ``n_words`` and ``matches`` (item id as
    text, start and end in words). The benchmark is read in blocks of bounded
    size, each sent to all tasks and searched for in its own pass.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    rows = docs.select(
        F.col(id_col),
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<item:string,start:int,end:int>>").alias("matches"),
    )
    schema = f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, text string, n_words long, matches array<struct<item:string,start:int,end:int>>"
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b) if blocks > 1 else items
        sent = docs.sparkSession.sparkContext.broadcast(read_benchmark(block.toArrow(), window))
        rows = rows.mapInArrow(lambda batches, sent=sent: _match_batches(batches, sent.value, window), schema)
    return rows


def words_hit(matches: Column) -> Column:
    """How many words the matches cover together."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))

    def add(so_far: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["end"] - F.greatest(so_far["at"], span["start"]))
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), (so_far["n"] + fresh).alias("n"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit(0).alias("n")), add, lambda s: s["n"])


def match_digests(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document inside benchmark passages, and a hash of the items they come from."""
    found = find_matches(docs, benchmark)
    named = F.filter(F.transform("matches", lambda m: m["item"]), lambda i: i.isNotNull())
    items = F.array_sort(F.array_distinct(named))
    return found.select(
        "doc_id",
        "n_words",
        words_hit(F.col("matches")).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )

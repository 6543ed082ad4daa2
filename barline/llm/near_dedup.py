"""Groups of documents whose word sets nearly agree.

A document's set holds its distinct pairs of consecutive words. Two documents
are linked if their sets share enough of their union, and groups are what links
connect.

Sketches find candidates. In each of several rounds, every element of a set is
hashed into some coordinate with a value that grows from round to round, and a
coordinate keeps its smallest value. Late rounds serve one coordinate each, so
all are filled in the end, yet large sets need a few rounds only. The share of
equal coordinates is close to the sets' similarity. Bands of coordinates then
bring similar documents together: at the least similarity that counts, a pair
shares no band with a chance below one in a million.

Bands only say which documents to compare. Candidates that hang together meet
in groups of bounded size, where full sets decide: a product of matrices counts
what each two sets share. What comes out are links that connect each group, not
all pairs. Documents with equal sets are treated as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.components import components
from barline.llm.words import SPACED_LOWER, column_words, mix, pair_keys
from barline.session import cut_lineage

BANDS, ROWS = 48, 6
#: Documents of a candidate cluster that are compared with as many others at once.
BLOCK = 1024


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted keys of each text's distinct runs of ``length`` words; the whole text is one if it is shorter."""
    for _, _, words in column_words(column, SPACED_LOWER):
        key = words.key
        runs = np.full(len(key), length, np.uint64)
        for i in range(length):
            runs = pair_keys(runs, np.append(key[i:], key[:i]))
        for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
            if b - a >= length:
                yield np.unique(runs[a : b - length + 1])
            elif b > a:
                short = np.full(1, b - a, np.uint64)
                for i in range(a, b):
                    short = pair_keys(short, key[i : i + 1])
                yield short
            else:
                yield key[:0]


def sketch(sets: list[np.ndarray], size: int) -> np.ndarray:
    """A row of ``size`` numbers for each set; two sets agree in about as many as their similarity says."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    rows = np.full(len(sets) * size, empty)
    element = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * size):
        if not len(element):
            break
        hashed = mix(element + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = (hashed >> np.uint64(32)) % np.uint64(size) if turn < size else np.uint64(turn - size)
        value = (np.uint64(turn) << np.uint64(32)) | (hashed & np.uint64(0xFFFFFFFF))
        np.minimum.at(rows, owner * size + np.asarray(place).astype(np.int64), value)
        unfilled = (rows.reshape(-1, size) == empty).any(axis=1)[owner]
        element, owner = element[unfilled], owner[unfilled]
    return rows.reshape(-1, size)


def _sketched(docs: DataFrame, length: int) -> DataFrame:
    """For each row of (id, text): its set's size, two numbers that identify the set, and its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                sets = list(shingle_sets(part.column("text"), length))
                coordinates = sketch(sets, BANDS * ROWS).reshape(-1, BANDS, ROWS)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), coordinates.shape[:2])
                for i in range(ROWS):
                    bands = pair_keys(bands, coordinates[:, :, i])
                sums = [np.array([mix(s + np.uint64(seed)).sum(dtype=np.uint64) for s in sets], np.uint64) for seed in (1, 2)]
                ends = pa.array(np.arange(len(part) + 1) * BANDS, pa.int32())
                columns = [
                    part.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(s.view(np.int64)) for s in sums),
                    pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "set1", "set2", "bands"])

    return docs.mapInArrow(run, "id long, n long, set1 long, set2 long, bands array<long>")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share, by products of membership matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # An element of one set adds to that set's own count only.
    common = count[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        a, b = np.searchsorted(column, (lo, lo + 1024))
        member = np.zeros((len(sets), 1024), np.float32)
        member[owner[a:b], column[a:b] - lo] = 1
        shared += member @ member.T
    return shared


def connecting_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents which similar sets connect, fewer than there are documents."""
    shared = shared_counts(sets)
    size = np.array([len(s) for s in sets], np.float32)
    linked = (100 + percent) * shared >= percent * (size[:, None] + size)
    links, unseen = [], np.ones(len(ids), bool)
    for start in range(len(ids)):
        reached = [start] if unseen[start] else []
        unseen[start] = False
        while reached:
            i = reached.pop()
            new = np.flatnonzero(linked[i] & unseen)
            unseen[new] = False
            links.extend((ids[i], ids[j]) for j in new)
            reached.extend(new.tolist())
    return links


def _verified(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (a, b) among the rows (cluster, low, high, id, text) that share their first three columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, sets = None, [], []

        def close() -> pa.RecordBatch:
            links = connecting_links(ids, sets, percent)
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            groups = zip(*(batch.column(i).to_pylist() for i in range(3)))
            rows = zip(groups, batch.column("id").to_pylist(), shingle_sets(batch.column("text"), length))
            for group, id_, keys in rows:
                if group != held:
                    if len(ids) > 1:
                        yield close()
                    held, ids, sets = group, [], []
                ids.append(id_)
                sets.append(keys)
        if len(ids) > 1:
            yield close()

    group = ["cluster", "low", "high"]
    return texts.repartition(*group).sortWithinPartitions(*group, "id").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, length: int = 2, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document with the group of near duplicates it belongs to.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Returns
    the id column, ``n_shingles`` (the set's size), ``component_id`` (the
    smallest id that links reach) and ``kept`` (whether that is its own). Texts
    without words link with nothing. Rows with the same id count as one
    document, linked to whatever any of them is; rows without id keep to
    themselves and have no component.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = cut_lineage(_sketched(rows, length))
    same = ["n", "set1", "set2"]
    usable = sketches.where("n > 0 and id is not null")
    sets = cut_lineage(usable.groupBy(*same).agg(F.min("id").alias("set"), F.first("bands").alias("bands")))

    banded = sets.select(F.col("set").alias("a"), F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b != last")
    clusters = cut_lineage(components(banded.join(hubs.select("band", "b"), "band").select("a", "b").distinct()))

    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = clusters.join(blocks, "component").select(
        F.col("component").alias("cluster"),
        F.col("node").alias("id"),
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    texts = rows.join(members, "id").select(
        "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "text"
    )
    links = _verified(texts, length, percent)
    # Different rows of one id connect the sets they hold.
    of_set = usable.select("id", *same).join(sets.select(*same, "set"), same).select("id", "set")
    groups = components(links.union(of_set)).select(F.col("node").alias("id"), "component")
    return (
        sketches.select("id", "n")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(False)).alias("kept"),
        )
    )

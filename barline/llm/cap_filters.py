"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it takes the vectors that lie within a cap around it.
Filters come from a product code: a vector is cut in two halves (after a random
rotation), each half has a list of random directions, and every pair of them is
a filter. So a few hundred half directions make many thousands of filters, and
those that a vector is nearest to follow from the best scores of its halves
without looking at the rest. Near vectors share filters, and only vectors that
share one are compared, by exact cosine.

Every vector goes to equally many filters, its nearest ones. How many is fitted
on a bounded sample, so that nearly every partner at exactly the least cosine
shares one. The code grows with the table, so filters hold about equally many
vectors at every size and each vector travels equally often.

First all vectors travel in half a byte for each dimension, to find those that
may have a partner and where; then only these travel in full. Crowded filters are
split into parts that meet pairwise, and what comes out are counts and a few
connecting links per vector, never all pairs. Equal vectors travel once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.components import components
from barline.llm.runs import equal_runs
from barline.llm.vector_search import usable
from barline.session import cut_lineage

#: Vectors that the number of filters is fitted on, and the share of partners at the least cosine that must share one.
SAMPLE, RECALL = 2000, 0.999
#: Vectors for each filter of the code, and rows of one part of a crowded filter.
SPREAD, PART = 64, 2048
#: Vectors whose filters are listed at once.
ROWS = 4096
#: Vectors with a possible partner that are sent to all tasks, so that the others need not travel to meet them.
FEW = 200_000


class Code(NamedTuple):
    """A centre, a rotation, directions for either half of a rotated vector, and how many filters take a vector."""

    centre: np.ndarray
    rotation: np.ndarray
    first: np.ndarray
    second: np.ndarray
    count: int

    def filters(self, unit: np.ndarray) -> np.ndarray:
        """Numbers of the filters nearest to each unit vector, in ascending order."""
        turned, cut = (unit - self.centre) @ self.rotation, self.first.shape[1]
        halves = turned[:, :cut] @ self.first.T, turned[:, cut:] @ self.second.T
        # The best sums are made of the best scores of both halves.
        most = min(self.count, len(self.first))
        best = [np.argsort(-h, axis=1)[:, :most] for h in halves]
        a, b = (np.take_along_axis(h, i, axis=1) for h, i in zip(halves, best))
        sums = (a[:, :, None] + b[:, None, :]).reshape(len(unit), most * most)
        place = np.argsort(-sums, axis=1)[:, : self.count]
        number = np.take_along_axis(best[0], place // most, axis=1) * len(self.second) + np.take_along_axis(best[1], place % most, axis=1)
        return np.sort(number, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_code(sample: np.ndarray, total: int, cosine: float, seed: int = 0) -> Code:
    """A code for ``total`` vectors like the unit vectors of the sample."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
    cut = (width + 1) // 2
    size = int(np.clip(np.sqrt(total / SPREAD), 4, 1 << 15))
    halves = [rng.normal(size=(size, w)) for w in (cut, width - cut)]
    first, second = (h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-300) for h in halves)
    side = rng.normal(size=sample.shape)
    side -= (side * sample).sum(axis=1, keepdims=True) * sample
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-300)
    partner = cosine * sample + np.sqrt(1 - cosine**2) * side
    for count in range(2, size * size + 1):
        code = Code(sample.mean(axis=0), rotation, first, second, count)
        # Each filter is listed once for a vector, so one that both have stands twice in a row.
        both = np.sort(np.concatenate([code.filters(sample), code.filters(partner)], axis=1), axis=1)
        if (np.diff(both, axis=1) == 0).any(axis=1).mean() >= RECALL:
            break
    return code


def _rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors in half a byte for each dimension, the value of one step, and how far rounding moved each."""
    step = (np.abs(unit).max(axis=1) / 7).astype(np.float32)
    level = np.clip(np.rint(unit / step[:, None]), -7, 7)
    off = np.linalg.norm(unit - level * step[:, None], axis=1).astype(np.float32)
    level = np.pad(level + 8, ((0, 0), (0, unit.shape[1] % 2)), constant_values=8).astype(np.uint8)
    return level[:, ::2] << 4 | level[:, 1::2], step, off


def _restored(small: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The rounded vectors, with a zero more where the width is odd."""
    level = np.stack([small >> 4, small & 15], axis=2).reshape(len(small), -1)
    return (level.astype(np.float32) - 8) * step[:, None]


def _coarse(rows: DataFrame, code: Code) -> DataFrame:
    """Rows (id, vector) rounded, for each of their filters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), ROWS):
                part = batch.slice(lo, ROWS)
                unit = unit_vectors(_matrix(part.column("vector")))
                number = code.filters(unit)
                taken = np.repeat(np.arange(len(part)), number.shape[1])
                small, step, off = _rounded(unit)
                ends = (np.arange(len(taken) + 1) * small.shape[1]).astype(np.int32)
                columns = [
                    pa.array(number.ravel()),
                    part.column("id").take(pa.array(taken)),
                    pa.Array.from_buffers(pa.binary(), len(taken), [None, pa.py_buffer(ends), pa.py_buffer(small[taken])]),
                    pa.array(step[taken]),
                    pa.array(off[taken]),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["place", "id", "small", "step", "off"])

    return rows.mapInArrow(run, "place long, id long, small binary, step float, off float")


def _smallest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a matrix of links, the smallest id that links reach."""
    label = ids
    while True:
        least = np.minimum(label, np.where(linked, label, np.iinfo(np.int64).max).min(axis=1))
        if (least == label).all():
            return label
        label = least


def compare(rows: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links among the rows of one filter: ids, for each how many vectors it links with, and an id that it hangs on.

    A pair counts only at the first of all filters that it shares, so adding up
    the counts of all filters is right. If the rows are of two parts, pairs within
    a part are left to another group.
    """
    place, low, high = (rows[c][0].as_py() for c in ("place", "low", "high"))
    ids, copies, part = (rows[c].to_numpy() for c in ("id", "copies", "part"))
    unit = unit_vectors(_matrix(rows["vector"].combine_chunks()))
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    if low != high:
        linked &= part[:, None] != part
    # Filters before this one that both rows of a pair share.
    filters = rows["filters"].combine_chunks()
    owner = np.repeat(np.arange(len(ids)), filters.value_lengths().to_numpy())
    number = filters.flatten().to_numpy()
    before = number < place
    _, column, count = np.unique(number[before], return_inverse=True, return_counts=True)
    shared = count[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    row = owner[before][shared]
    seen = np.zeros(linked.shape, np.float32)
    for lo in range(0, int(column.max()) + 1 if len(column) else 0, PART):
        inside = (column >= lo) & (column < lo + PART)
        held = np.zeros((len(ids), PART), np.float32)
        held[row[inside], column[inside] - lo] = 1
        seen += held @ held.T
    some = linked.any(axis=1)
    return ids[some], ((linked & (seen == 0)) @ copies)[some], _smallest_linked(linked, ids)[some]


def with_partner(rows: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the rows of one filter that may be linked there, and the filter: rounding can hide no link, but invent one."""
    ids, part, step, off = (rows[c].to_numpy() for c in ("id", "part", "step", "off"))
    small = np.frombuffer(b"".join(rows["small"].to_pylist()), np.uint8).reshape(len(ids), -1)
    near = _restored(small, step)
    # The cosine of two vectors differs from that of the rounded ones by less than this, whatever their directions.
    linked = near @ near.T >= cosine - 1e-5 - off[:, None] - off - off[:, None] * off
    np.fill_diagonal(linked, False)
    if rows["low"][0] != rows["high"][0]:
        linked &= part[:, None] != part
    some = linked.any(axis=1)
    return ids[some], np.full(some.sum(), rows["place"][0].as_py())


def _meet(placed: DataFrame, task, schema: str) -> DataFrame:
    """Apply ``task`` to the rows of each filter; crowded ones are split into parts that meet pairwise."""
    crowds = placed.groupBy("place").agg(F.count("*").alias("held")).where(F.col("held") > PART)
    parts = crowds.select("place", F.ceil(F.col("held") / PART).cast("long").alias("parts"))
    met = placed.join(F.broadcast(parts), "place", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    met = met.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    met = met.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    keys, names = ["place", "low", "high"], [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in equal_runs(batches, keys):
            if len(group) > 1:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in task(group)], names=names)

    return met.drop("parts", "other").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _links(rows: DataFrame, code: Code, cosine: float) -> DataFrame:
    """For the rows (id, copies, vector): (id, n, other), counts to add up and ids that connect what is linked.

    Few vectors have near duplicates. A first meeting of all vectors, rounded,
    finds out which may and in which filters; only they meet there in full.
    """
    found = _meet(_coarse(rows, code), lambda group: with_partner(group, cosine), "id long, place long")
    some = cut_lineage(found.groupBy("id").agg(F.collect_set("place").alias("filters")))
    some = F.broadcast(some) if some.count() <= FEW else some
    placed = rows.join(some, "id").withColumn("place", F.explode("filters"))
    return _meet(placed, lambda group: compare(group, cosine), "id long, n long, other long")


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Every vector with the group of near duplicates that it belongs to.

    Vectors are linked if their cosine is at least ``cosine``. Returns the id
    column, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id that links reach, its own included) and ``kept`` (whether that is
    its own). Vectors that are null, all zero, hold a null, NaN or infinite
    entry, or have another length than most link with nothing; so do rows without
    id, which have no component. Repeated rows count as linked vectors, and rows
    that share an id share its links.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    fit = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    usual = fit.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    fit = fit.where(F.size("vector") == (usual["size"] if usual else 0))
    distinct = cut_lineage(fit.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    total = distinct.count()
    if not total:
        links = vectors.sparkSession.createDataFrame([], "id long, n long, other long")
    else:
        share = min(1.0, SAMPLE / total)
        picked = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) <= share * (1 << 30)
        sample = distinct.where(picked).select("vector").limit(2 * SAMPLE).toArrow()["vector"].combine_chunks()
        sample = unit_vectors(_matrix(sample)) if len(sample) else np.eye(usual["size"])
        links = cut_lineage(_links(distinct, fit_code(sample, total, cosine), cosine))
    groups = components(links.select(F.col("id").alias("a"), F.col("other").alias("b"))).toDF("set", "component")
    counts = links.groupBy(F.col("id").alias("set")).agg(F.sum("n").alias("n"))
    # Copies of a vector are linked with each other and with whatever the one that travelled is.
    # They are told by two hashes, so that vectors need not travel again.
    hashes = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    copied = distinct.where("copies > 1").select(*hashes, F.col("id").alias("first"), (F.col("copies") - 1).alias("others"))
    whole = F.col("id").isNotNull() & F.coalesce(usable(F.col("vector")), F.lit(False)) & (F.size("vector") == (usual["size"] if usual else 0))
    hashed = rows.select("id", *(F.when(whole, h).alias(n) for h, n in zip(hashes, ("h1", "h2"))))
    known = hashed.join(copied, ["h1", "h2"], "left").select(
        "id", F.coalesce("first", "id").alias("set"), F.coalesce("others", F.lit(0)).alias("others")
    )
    component = F.coalesce("component", "set")
    return (
        known.join(counts, "set", "left")
        .join(groups, "set", "left")
        .select(
            F.col("id").alias(id_col),
            (F.coalesce("n", F.lit(0)) + F.col("others")).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
        )
    )

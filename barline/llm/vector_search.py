"""Nearest neighbours by multiprobe hashing with p-stable projections.

Several tables each cut space into buckets along a few random Gaussian
directions. A query visits its own bucket and then perturbed ones in the order
in which they are likely to hold neighbours: the less it takes to cross into a
bucket, the sooner. Candidates of all tables are merged and ranked by exact
distance.

How far to probe is fitted on a bounded sample: far enough that the wanted
share of true neighbours is found there. Data with clear neighbours need few
buckets, data without structure need most of them.

Equal vectors count once per table with their smallest ids, and large buckets
are split, so no task depends on how vectors repeat or cluster. Vectors that
are null, all zero, hold a null, NaN or infinite component, or have another
length than most take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barline.session import cut_lineage

TABLES = 2
DIRECTIONS = 4
#: Width of a bucket in distances between neighbours.
WIDTH = 1.5
#: Vectors that the index is fitted on, and how many of them serve as queries.
SAMPLE, SAMPLE_QUERIES = 20_000, 300
#: Share of true neighbours that probing finds on the sample.
RECALL = 0.96
#: Candidates, or queries, that one task compares at once.
GROUP = 16_384
#: Buckets to either side that a perturbation may reach in one direction.
REACH = 3


class Index(NamedTuple):
    """Directions and shifts in units of bucket widths, and the squared distance to probe."""

    directions: np.ndarray
    shifts: np.ndarray
    radius: float

    def positions(self, vectors: np.ndarray) -> np.ndarray:
        """Where vectors lie along each table's directions: whole parts name buckets."""
        return np.einsum("nd,tdm->tnm", vectors, self.directions) + self.shifts[:, None]


def _matrix(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros((0, 1))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``, but for rounding."""
    return np.maximum(0, (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T)


def fit_index(sample: np.ndarray, k: int, seed: int = 0) -> Index:
    """An index for vectors like those of the sample."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1] if sample.size else 1
    directions, shifts = rng.normal(size=(TABLES, width, DIRECTIONS)), rng.uniform(size=(TABLES, DIRECTIONS))
    sample = np.unique(sample, axis=0)
    if len(sample) < 3:
        return Index(directions, shifts, 1.0)
    queries = sample[rng.permutation(len(sample))[:SAMPLE_QUERIES]]
    apart = _distances(queries, sample)
    near = np.argpartition(apart, min(k, len(sample) - 1), axis=1)[:, : k + 1]
    typical = np.sqrt(np.median(np.take_along_axis(apart, near, 1).max(axis=1))) or 1.0
    index = Index(directions / (WIDTH * typical), shifts, 0.0)
    buckets, own = np.floor(index.positions(sample)), index.positions(queries)
    cost = np.full(near.shape, np.inf)
    for table in range(TABLES):
        gap = buckets[table][near] - own[table][:, None]
        cost = np.minimum(cost, (np.maximum(0, np.maximum(gap, -gap - 1)) ** 2).sum(axis=2))
    return index._replace(radius=float(np.quantile(cost, RECALL)) + 1e-9)


def usable(vector: Column) -> Column:
    """Whether a vector can take part."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _bucket_keys(table: int, buckets: np.ndarray) -> np.ndarray:
    """Small whole numbers of each row packed into one."""
    key = np.full(len(buckets), table + 1, np.int64)
    for column in buckets.T.astype(np.int64):
        key = key * 1_000_003 + column
    return key


def _place(rows: DataFrame, index: Index, probe: bool) -> DataFrame:
    """Rows (id, vector) for each bucket they lie in, or that they probe as queries."""
    offsets = np.array(list(product(range(-REACH, REACH + 1), repeat=DIRECTIONS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = index.positions(_matrix(batch.column("vector"))) if len(batch) else ()
            for table, own in enumerate(positions):
                row, bucket = np.arange(len(own)), np.floor(own)
                if probe:
                    inside = own - bucket
                    row, bucket = [], []
                    for i, part in enumerate(inside):
                        gap = offsets - part
                        cost = (np.maximum(0, np.maximum(gap, -gap - 1)) ** 2).sum(axis=1)
                        order = np.argsort(cost, kind="stable")
                        visited = offsets[order[: np.searchsorted(cost[order], index.radius, side="right")]]
                        row.append(np.full(len(visited), i))
                        bucket.append(np.floor(own[i]) + visited)
                    row, bucket = np.concatenate(row), np.concatenate(bucket)
                keys = pa.array(_bucket_keys(table, bucket))
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([keys, *taken.columns], names=["bucket", "id", "vector"])

    return rows.mapInArrow(run, "bucket long, id long, vector array<double>")


def _nearest_in_buckets(candidates: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest candidates (id, vector) of each query (id, vector) within equal buckets.

    Buckets with many candidates or queries are split into parts of bounded size
    that meet pairwise.
    """

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count("*") / GROUP).cast("int").alias(name))

    sizes = parts(candidates, "own").join(parts(probes, "other"), "bucket")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(sizes, "bucket").select(
            "bucket",
            F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
            "id",
            "vector",
        ).groupBy("bucket", "own", "other")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, vectors = left["id"].to_numpy(), _matrix(left["vector"].combine_chunks())
        asked, queries = right["id"].to_numpy(), _matrix(right["vector"].combine_chunks())
        found = []
        for lo in range(0, len(asked) if len(ids) else 0, 256):
            rough = _distances(queries[lo : lo + 256], vectors)
            limit = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            for i, near in enumerate(rough <= (limit + 1e-6 * (1 + limit))[:, None]):
                near = np.flatnonzero(near)
                exact = np.sqrt(((vectors[near] - queries[lo + i]) ** 2).sum(axis=1))
                order = np.lexsort((ids[near], exact))[:k]
                found.append((np.full(len(order), asked[lo + i]), ids[near][order], exact[order]))
        query, other, score = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pa.table({"query": pa.array(query, pa.int64()), "id": pa.array(other, pa.int64()), "score": pa.array(score, pa.float64())})

    pairs = dealt(candidates, "own", "other").cogroup(dealt(probes, "other", "own")).applyInArrow(
        compare, "query long, id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    return pairs.distinct().withColumn("rank", rank).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, the query's own id left out.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``, the
    Euclidean distance. Ties go to the smaller id, and repeated rows count once. A query whose buckets hold
    too few vectors is compared with all of them, in blocks.
    """
    spark = vectors.sparkSession

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector")))

    rows, asked = clean(vectors), clean(queries)
    total = rows.count()
    share = min(1.0, SAMPLE / max(1, total))
    sampled = rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20)).select("vector").toArrow()
    lengths = sampled["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False) if len(sampled) else np.array([1])
    width = int(np.bincount(lengths.astype(int)).argmax())
    sampled = sampled.filter(pa.array(lengths == width)) if len(sampled) else sampled
    index = fit_index(_matrix(sampled["vector"].combine_chunks()), k)
    rows, asked = rows.where(F.size("vector") == width), asked.where(F.size("vector") == width)

    # Of equal vectors only the smallest ids can be among the k nearest, one more as a query skips itself.
    rows, asked = rows.distinct(), asked.distinct()
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = rows.withColumn("copy", copies).where(F.col("copy") <= k + 1).select("id", "vector")
    asked = asked.withColumn("asked", F.xxhash64("vector"))
    distinct = asked.groupBy("vector").agg(F.first("asked").alias("id")).select("id", "vector")

    found = cut_lineage(_nearest_in_buckets(_place(rows, index, False), _place(distinct, index, True), k + 1))
    enough = found.where(F.col("rank") == min(k + 1, total)).select(F.col("query").alias("id"))
    rest = distinct.join(enough, "id", "left_anti")
    if not rest.isEmpty():
        blocks = -(-total // GROUP)
        everything = rows.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        everywhere = rest.withColumn("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        missed = _nearest_in_buckets(everything, everywhere, k + 1)
        found = found.join(rest.select(F.col("id").alias("query")), "query", "left_anti").unionByName(missed)

    matches = asked.select(F.col("id").alias("query_id"), F.col("asked").alias("query")).join(found.drop("rank"), "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (
        matches.where(F.col("id") != F.col("query_id"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def every_hundredth(vectors: DataFrame) -> DataFrame:
    """The ten nearest vectors for each vector whose id is divisible by 100."""
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))

"""Shards of near-equal size from a consistent-hash ring with bounded loads.

The ring has a fixed number of arcs. A document's id decides its arc, and each
shard owns many points on the ring; an arc belongs to the first point at or
after it. No shard takes more than its even share of all bytes plus a small
slack: arcs that no longer fit continue clockwise to the next shard with room.
So sizes stay near equal however the documents vary, and another shard moves
few documents except into itself.

Only totals by arc, at most ``ARCS`` rows, reach the driver. Ranks inside a
shard come from the arcs' counts and from ranks within each arc, so no task
holds a whole shard. Equal ids share an arc; a null text is empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.llm.words import mix

#: Arcs of the ring: 2**16, so that an arc holds a tiny part of a shard.
ARCS = 1 << 16
#: Points that each shard owns on the ring.
POINTS = 256


def ring(shards: int) -> np.ndarray:
    """Shards in ring order for each arc's first owner: the owner of the first point at or after the arc."""
    owner = np.repeat(np.arange(shards), POINTS)
    number = owner * POINTS + np.tile(np.arange(POINTS), shards)
    spot = (mix(number.astype(np.uint64) + np.uint64(1)) % np.uint64(ARCS)).astype(np.int64)
    order = np.lexsort((owner, spot))
    return np.stack([spot[order], owner[order]])


def assign(arcs: np.ndarray, sizes: np.ndarray, shards: int, slack: float) -> np.ndarray:
    """The shard of each arc, given the arcs' sizes.

    Large arcs choose first, so small ones fill what room is left; an arc that
    fits nowhere goes to the emptiest shard.
    """
    spots, owners = ring(shards)
    limit = sizes.sum() / shards * (1 + slack)
    load = np.zeros(shards)
    chosen = np.zeros(len(arcs), np.int64)
    first = np.searchsorted(spots, arcs) % len(spots)
    for i in np.lexsort((arcs, -sizes)):
        at, tried = first[i], set()
        while len(tried) < shards:
            shard = owners[at]
            if load[shard] + sizes[i] <= limit:
                break
            tried.add(shard)
            at = (at + 1) % len(owners)
        else:
            shard = int(load.argmin())
        load[shard] += sizes[i]
        chosen[i] = shard
    return chosen


def shard_documents(
    docs: DataFrame, shards: int = 16, slack: float = 0.001, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's shard and its slot in it.

    Returns the id column, ``size`` (bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (0, 1, ... without gaps in each shard).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.col(id_col)).alias("spot"),
    ).withColumn("arc", F.pmod("spot", F.lit(ARCS)))
    totals = rows.groupBy("arc").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).toArrow()
    arcs, sizes, counts = (totals.column(i).to_numpy() for i in range(3))
    shard = assign(arcs, sizes.astype(float), shards, slack)
    order = np.lexsort((arcs, shard))
    before = np.cumsum(counts[order]) - counts[order]
    starts = np.searchsorted(shard[order], np.arange(shards))
    offset = before - np.append(before, 0)[np.minimum(starts, len(before))][shard[order]]
    placed = pa.table({"arc": arcs[order], "shard": shard[order].astype(np.int32), "offset": offset.astype(np.int64)})
    placed = docs.sparkSession.createDataFrame(placed)
    rank = F.row_number().over(Window.partitionBy("arc").orderBy("spot", id_col, "text_crc32", "size"))
    return (
        rows.withColumn("rank", rank)
        .join(F.broadcast(placed), "arc")
        .select(F.col(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("rank") - 1).cast("long").alias("slot"))
    )


def balanced_shards(docs: DataFrame) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard_documents(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

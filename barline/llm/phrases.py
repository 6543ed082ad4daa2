"""Collocations by dynamic itemset counting.

The corpus is cut into shards that are scanned in turn, again and again. Single
words count from the first scan on. As soon as both parts of a longer phrase,
all but its last word and all but its first, have reached the least count, the
phrase is active: it counts from the next scan on, whichever shard that is, and
is complete once it has seen every shard. So phrases of all lengths are counted
in the same scans, and most long phrases never count at all.

Each task adds up its own phrases before anything is shuffled, and phrases
travel packed: one row holds thousands of them as arrays of bytes. Which parts
have reached the count is kept in a table of fixed size, a cell for many
phrases. A cell shared by chance makes some phrases count needlessly, for a full
cycle as any other, so results are exact however full the table is.

Words and phrases have 64-bit keys, made from the language and the word, or from
the keys of both parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.llm.runs import equal_runs
from barline.llm.words import byte_values, column_words, pair_keys
from barline.session import cut_lineage, work_dir

BREAKS = b".,;:!?\n\v\f\r"
#: Shards of the corpus. More of them activate long phrases sooner, but unfinished counts travel more often.
SHARDS = 2
#: Bytes of text that one task counts, and phrases that it gathers before it adds up equal ones.
TASK_BYTES, HELD = 32 << 20, 500_000
#: Bytes of text for one cell of the table of reached counts, and its greatest size as a power of two.
CELL_BYTES, MOST_CELLS = 64, 26
NEVER = 255

PACKED = "part long, length long, start long, left binary, right binary, n binary, text array<string>"
COUNTED = PACKED + ", done boolean, reached binary"


class Tally:
    """Counts of phrases, each a pair of keys; words and languages also have a text."""

    def __init__(self) -> None:
        self.parts: list[tuple] = []
        self.fresh, self.summed = 0, 0

    def add(self, left: np.ndarray, right: np.ndarray, n: np.ndarray | None = None, text: pa.Array | None = None) -> None:
        self.parts.append((left, right, np.ones(len(left), np.int64) if n is None else n, text))
        self.fresh += len(left)
        if self.fresh > max(HELD, self.summed):
            self.parts = [self.total()[1:]]
            self.fresh, self.summed = 0, len(self.parts[0][0])

    def total(self) -> tuple:
        """Sorted keys of the phrases, their two parts, counts and texts."""
        left, right, n = (np.concatenate([p[i] for p in self.parts]) for i in range(3))
        key = pair_keys(left, right)
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        taken = order[first]
        text = None if self.parts[0][3] is None else pa.concat_arrays([p[3] for p in self.parts]).take(pa.array(taken))
        return key[first], left[taken], right[taken], np.add.reduceat(n[order], first) if len(first) else n, text


def _texts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Spans of bytes, A-Z lower-cased, as strings."""
    size = end - start
    offsets = np.append(0, np.cumsum(size))
    taken = data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
    taken = np.where((taken >= 65) & (taken <= 90), taken + 32, taken).astype(np.uint8)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken))


def _packed(part: int, length: int, start: int, left, right, n, text) -> dict:
    n = n.astype(np.min_scalar_type(int(n.max()))) if len(n) else n
    return dict(part=part, length=length, start=start, left=left.tobytes(), right=right.tobytes(), n=n.tobytes(), text=text)


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    left, right = (np.frombuffer(row[c], np.uint64) for c in ("left", "right"))
    width = len(row["n"]) // max(1, len(left))
    return left, right, np.frombuffer(row["n"], f"u{width or 8}").astype(np.int64)


def _record(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}
    fields = [c.split() for c in schema.split(", ")]
    columns = []
    for name, kind in fields:
        if kind == "array<string>":
            ends = np.append(0, np.cumsum([len(r[name]) if r[name] is not None else 0 for r in rows])).astype(np.int32)
            values = pa.concat_arrays([pa.array([], pa.string()), *(r[name] for r in rows if r[name] is not None)])
            columns.append(pa.ListArray.from_arrays(pa.array(ends), values))
        else:
            columns.append(pa.array([r[name] for r in rows], kinds[kind]))
    return pa.RecordBatch.from_arrays(columns, names=[f[0] for f in fields])


def _cells(key: np.ndarray, bits: int) -> np.ndarray:
    return (key >> np.uint64(64 - bits)).astype(np.int64)


def _scan(docs: DataFrame, step: int, shards: int, longest: int, when, bits: int, part_bits: int) -> DataFrame:
    """Packed counts of the phrases of (scope, lang, text) rows that are active in this step."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(b" \t" + BREAKS, lower=True)
        breaks = np.isin(np.arange(256), list(BREAKS))
        reached = when.value
        tallies: dict[tuple[int, int], Tally] = {}
        for batch in batches:
            scopes = batch.column("scope").to_numpy().view(np.uint64)
            for lo, hi, words in column_words(batch.column("text"), values):
                count = np.diff(words.first)
                scope = np.repeat(scopes[lo:hi], count)
                key = pair_keys(scope, words.key)
                if step < shards:
                    used, first, which = np.unique(scopes[lo:hi], return_index=True, return_inverse=True)
                    sums = np.bincount(which, weights=count).astype(np.int64)
                    names = batch.column("lang").slice(lo, hi - lo).take(pa.array(first))
                    tallies.setdefault((0, 0), Tally()).add(used, np.zeros_like(used), sums, names)
                    _, first, sums = np.unique(key, return_index=True, return_counts=True)
                    names = _texts(words.data, words.start[first], words.end[first])
                    tallies.setdefault((1, 0), Tally()).add(scope[first], words.key[first], sums, names)
                before = np.append(0, np.cumsum(breaks[words.data]))
                joined = before[words.start[1:]] == before[words.end[:-1]]
                bounds = words.first[1:-1]
                joined[bounds[(bounds > 0) & (bounds < len(key))] - 1] = False
                together = joined
                for length in range(2, longest + 1):
                    at = np.flatnonzero(together)
                    cell = reached[length - 2][_cells(key, bits)]
                    start = np.maximum(cell[at], cell[at + 1])
                    live = (start <= step) & (start + np.int64(shards) > step)
                    for since in np.unique(start[live]).tolist():
                        own = at[live & (start == since)]
                        tallies.setdefault((length, since), Tally()).add(key[own], key[own + 1])
                    if length < longest:
                        key = pair_keys(key[:-1], key[1:])
                        together = together[:-1] & joined[length - 1 :]
        for (length, since), tally in tallies.items():
            key, left, right, n, text = tally.total()
            edges = np.searchsorted(_cells(key, part_bits), np.arange((1 << part_bits) + 1))
            for part in np.flatnonzero(np.diff(edges)).tolist():
                own = slice(edges[part], edges[part + 1])
                names = None if text is None else text[own]
                yield _record([_packed(part, length, since, left[own], right[own], n[own], names)], PACKED)

    return docs.mapInArrow(run, PACKED)


def _merged(rows: DataFrame, step: int, shards: int, least: int, bits: int, part_bits: int) -> DataFrame:
    """Counts so far of all packed phrases. Complete ones below the least count are dropped."""
    keys = ["part", "length", "start"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in equal_runs(batches, keys):
            tally = Tally()
            part, length, start = (group[c][0].as_py() for c in keys)
            for i in range(len(group)):
                row = {c: group[c][i].as_py() for c in ("left", "right", "n")}
                tally.add(*_unpacked(row), group["text"][i].values if length < 2 else None)
            key, left, right, n, text = tally.total()
            frequent = n >= least
            done = step == start + shards - 1
            reached = np.zeros(1 << (bits - part_bits), bool)
            reached[_cells(key[frequent], bits) - (part << (bits - part_bits))] = True
            if done and length:
                left, right, n = left[frequent], right[frequent], n[frequent]
                text = None if text is None else text.filter(pa.array(frequent))
            out = _packed(part, length, start, left, right, n, text)
            yield _record([out | dict(done=done, reached=np.packbits(reached).tobytes())], COUNTED)

    return rows.repartition("part").sortWithinPartitions(*keys).mapInArrow(run, COUNTED)


def count_phrases(docs: DataFrame, least: int, longest: int, shards: int = SHARDS) -> DataFrame:
    """Counts of all phrases of up to ``longest`` words that occur at least ``least`` times in their language.

    ``docs`` has lang, text and shard, any whole number. Returns (length, key,
    left, right, n, text): the keys of a phrase and of its parts without the last
    and without the first word; for words, the language and the word instead.
    Length 0 stands for a language with all its words.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    part_bits = int(tasks * 2 - 1).bit_length()
    bits = max(part_bits + 3, min(MOST_CELLS, (size // CELL_BYTES).bit_length()))
    docs = docs.select(F.xxhash64("lang").alias("scope"), "lang", "text", F.pmod("shard", F.lit(shards)).alias("shard"))
    since = np.full((longest - 1, 1 << bits), NEVER, np.uint8)
    folder, tables, unfinished, latest = work_dir(spark, "phrases"), [], None, -1
    for step in range(shards * longest):
        when = spark.sparkContext.broadcast(since)
        turn = docs.where(F.col("shard") == step % shards).drop("shard").coalesce(tasks)
        rows = _scan(turn, step, shards, longest, when, bits, part_bits)
        rows = rows if unfinished is None else rows.unionByName(unfinished)
        tables.append(f"{folder}/{step}")
        _merged(rows, step, shards, least, bits, part_bits).write.parquet(tables[-1])
        when.destroy()
        counted = spark.read.schema(COUNTED).parquet(tables[-1])
        unfinished = counted.where("not done").select(*(c.split()[0] for c in PACKED.split(", ")))
        width = 1 << (bits - part_bits)
        for row in counted.where(f"length between 1 and {longest - 1}").select("part", "length", "reached").toLocalIterator():
            cells = since[row.length - 1, row.part * width : (row.part + 1) * width]
            new = (cells == NEVER) & np.unpackbits(np.frombuffer(row.reached, np.uint8), count=width).astype(bool)
            cells[new] = step + 1
            latest = step if new.any() else latest
        # What became active last has seen every shard.
        if step == latest + shards:
            break
    done = spark.read.schema(COUNTED).parquet(*tables).where("done")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].as_py() for c in ("length", "left", "right", "n")}
                left, right, n = _unpacked(row)
                text = batch.column("text")[i].values if row["length"] < 2 else pa.nulls(len(n), pa.string())
                columns = [np.full(len(n), row["length"]), pair_keys(left, right).view(np.int64), left.view(np.int64), right.view(np.int64), n, text]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["length", "key", "left", "right", "n", "text"])

    return done.mapInArrow(run, "length long, key long, left long, right long, n long, text string")


def collocations(
    docs: DataFrame,
    least: int = 10,
    longest: int = 3,
    top: int = 2000,
    covered: int = 50,
    shards: int = SHARDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words whose words belong together most, for each language.

    Words are runs of anything but blanks and tabs, A-Z lower-cased; phrases
    don't reach across punctuation or line ends. A phrase that occurs ``a`` times
    and is cut in two parts, which occur ``l`` and ``r`` times, scores
    floor(1000000 * a * a / (l * r)); the cut with the lowest score counts, of
    equal ones the first. Phrases below ``least`` occurrences don't take part, nor
    do those that a longer one contains at ``covered`` per cent of their
    occurrences or more. Returns lang, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``. Texts without a language
    count as ``und``, null texts as empty; repeated rows count each time.
    """
    rows = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.col(text_col).alias("text"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("shard"),
    )
    counted = cut_lineage(count_phrases(rows, least, longest, shards))
    known = counted.where("length = 1").selectExpr(
        "key", "left as scope", "text as phrase", "text as last", "array() as heads", "array() as rests", "n"
    )
    found = None
    for length in range(2, longest + 1):
        # Counts of the beginnings and of the rests that cuts after each word leave.
        left = known.selectExpr("key as left", "scope", "phrase as head", "heads || array(n) as heads")
        right = known.selectExpr("key as right", "last", "array(n) || rests as rests")
        both = counted.where(F.col("length") == length).select("key", "left", "right", "n").join(left, "left").join(right, "right")
        known = both.selectExpr("key", "scope", "head || ' ' || last as phrase", "last", "heads", "rests", "n")
        found = known if found is None else found.unionByName(known)
    longer = counted.where("length > 2").select(F.explode(F.array("left", "right")).alias("key"), "n")
    longer = longer.groupBy("key").agg(F.max("n").alias("longer"))
    found = found.join(longer, "key", "left").where(f"longer is null or 100 * longer < {covered} * n")
    # Squares and products of counts may pass 64 bits, so they are decimals.
    count = "cast({} as decimal(19, 0))".format
    score = f"(1000000bd * {count('n')} * {count('n')}) div ({count('l')} * {count('rests[i]')})"
    found = found.withColumn("cut", F.expr(f"array_min(transform(heads, (l, i) -> struct({score} as score, i, l, rests[i] as r)))"))
    found = found.select("scope", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    rank = F.row_number().over(Window.partitionBy("scope").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    languages = counted.where("length = 0").select(F.col("left").alias("scope"), F.col("text").alias(lang_col), "n")
    return (
        found.withColumn("rank", rank.cast("long"))
        .where(F.col("rank") <= top)
        .join(languages, "scope")
        .select(lang_col, "rank", "phrase", "a", "l", "r", "n", "score")
    )

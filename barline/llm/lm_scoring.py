"""Documents scored by how much better a target language model predicts them than a background one.

Two models of words and pairs of words are matched: the target model counts the
chosen documents, the background model all others, and both fall back in the same
way on one shared model of the whole corpus. Their difference in loss, averaged
over a document's tokens, is low for documents like the target ones and high for
others; what neither side shows more of counts for neither. A document's own
words are taken out of all models before it is scored, so having been counted is
no advantage.

Both models grow with the corpus and are never gathered in one place. Documents
are dealt into blocks of similar size. A block sends its distinct words and pairs
with its own counts, packed by range of keys; the task of a range adds up all
blocks and answers each with totals in the order it asked, without keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.words import ALL_BYTES, chunks, pair_keys, span_keys, text_bytes

#: Bytes of text that a block has about.
BLOCK_BYTES = 1 << 23
#: Draws that each context adds from the distribution behind it.
STRENGTH = 5.0
#: Share of either model's pairs and words in its mixture with the shared one, which bounds what a single token can add.
SHARE = 0.5
#: The token before and after each text. Keys of words are even, those of pairs odd.
EDGE = np.uint64(2)
PACKED = "part long, block long, length long, ngram binary, target binary, background binary"

_SPACE, _WORD, _ALONE = 0, 1, 2


def _kinds() -> np.ndarray:
    """What a character is, by its first two bytes: white space, part of a word, or a token of its own.

    Alone stand ASCII signs, Thai, Lao, Burmese and Khmer characters, and all from U+2000 on:
    typographic signs, Chinese, Japanese and Korean characters, emoji.
    """
    table = np.full((256, 256), _WORD, np.uint8)
    table[:33] = table[127] = _SPACE
    table[[b for b in range(33, 127) if not chr(b).isalnum()]] = _ALONE
    table[0xC2, 0xA0] = _SPACE
    table[0xE0, 0xB8:] = table[0xE1, 0x80:0x83] = table[0xE1, 0x9E:0xA0] = _ALONE
    table[0xE2:] = _ALONE
    return table.ravel()


_KINDS = _kinds()


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tokens of consecutive texts, an edge before each text and after the last, and where each edge is."""
    data, bounds = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    heads = bounds[:-1][np.diff(bounds) > 0]
    first = (data & 0xC0) != 0x80
    first[heads] = True
    at = np.flatnonzero(first)
    kind = _KINDS[data[at].astype(np.int64) * 256 + np.append(data, 0)[at + 1]]
    joined = np.zeros(len(at) + 1, bool)
    joined[1:-1] = (kind[1:] == _WORD) & (kind[:-1] == _WORD)
    joined[np.searchsorted(at, heads)] = False
    start = at[(kind != _SPACE) & ~joined[:-1]]
    end = np.append(at[1:], len(data))[(kind != _SPACE) & ~joined[1:]]
    key = span_keys(ALL_BYTES[data], start, end) & ~np.uint64(1)
    edges = np.searchsorted(start, bounds)
    return np.insert(key, edges, EDGE), edges + np.arange(len(edges))


def column_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for the texts of a column, cut in chunks that stay in the CPU cache."""
    data, offsets = text_bytes(column)
    keys, edges, n = [], [], 0
    for lo, hi in chunks(offsets):
        key, edge = tokens(data, offsets[lo : hi + 1])
        keys.append(key[:-1])
        edges.append(edge[:-1] + n)
        n += len(key) - 1
    return np.concatenate([*keys, [EDGE]]), np.concatenate([*edges, [n]]).astype(np.int64)


def _pairs(key: np.ndarray) -> np.ndarray:
    return pair_keys(key[:-1], key[1:]) | np.uint64(1)


class Block:
    """Tokens of the documents of one block, and the distinct words and pairs among them."""

    def __init__(self, group: pa.Table):
        named = group["named"].to_numpy()
        targets, self.rows = group.filter(pa.array(named))["id"], group.filter(pa.array(~named))
        self.wanted = pc.is_in(self.rows["id"], value_set=targets.combine_chunks(), skip_nulls=True).to_numpy()
        texts = pa.concat_arrays([*self.rows["text"].chunks, pa.array([], group["text"].type)])
        key, self.edges = column_tokens(texts)
        self.size = np.diff(self.edges)
        # Every document ends with an edge of its own; the one before its first word belongs to it too.
        self.document = np.repeat(np.arange(len(self.size)), self.size)
        self.ngram, place = np.unique(np.concatenate([key[:-1], _pairs(key)]), return_inverse=True)
        self.first, self.pair = place[: len(key) - 1], place[len(key) - 1 :]
        self.last = np.append(self.first[1:], np.searchsorted(self.ngram, EDGE)) if len(self.first) else self.first

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each word and pair occurs in the chosen documents."""
        used = chosen[self.document]
        return sum(np.bincount(p[used], minlength=len(self.ngram)) for p in (self.first, self.pair))

    def own(self) -> list[np.ndarray]:
        """How often each token's document holds the word that follows it, the token itself, and both together."""
        found = []
        for place in (self.first, self.pair):
            _, which, n = np.unique(self.document * len(self.ngram) + place, return_inverse=True, return_counts=True)
            found.append(n[which])
        # A document's last token is followed by the edge, of which it has one.
        after = np.append(found[0][1:], 1) if len(found[0]) else found[0]
        after[self.edges[1:] - 1] = 1
        return [after, *found]


def _small(n: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the greatest needs: all last bytes, then all before them, and so on.

    Upper bytes are mostly zero and next to each other take hardly any space once compressed.
    """
    n = n.astype(np.min_scalar_type(int(n.max(initial=0))))
    return n.view(np.uint8).reshape(len(n), -1).T.tobytes()


def _numbers(data: bytes, length: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(-1, length)
    return np.ascontiguousarray(planes.T).view(f"u{len(planes)}").ravel().astype(np.int64)


def _within(keys: np.ndarray, bits: int) -> np.ndarray:
    """The 40 bits after those that name a range. Ranges grow in number with the corpus, so few keys in one agree in them."""
    return (keys << np.uint64(bits)) >> np.uint64(24)


def score_documents(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Losses per token under both models, in nats, and their difference.

    ``targets`` has the ids of the target documents in the same id column. Returns
    the id column, ``n_tokens`` (words, signs and the end), ``target_loss``,
    ``background_loss`` and ``loss_difference``. A null text is empty: its only
    token is the end. Repeated rows are documents of their own; a row without id
    is no target.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    bits = int(blocks).bit_length()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = targets.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    # Targets travel to the blocks as rows of their own, so texts need no join.
    both = rows.withColumn("named", F.lit(False)).unionByName(chosen.select("id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("named")))
    key = F.coalesce(F.xxhash64("id") + F.when(F.col("id").isNotNull(), 0), F.xxhash64("text"))
    placed = both.withColumn("block", F.pmod(key, F.lit(blocks))).repartition(blocks, "block")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                n = np.diff(column_tokens(batch.column("text"))[1])
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n)], names=["id", "n"])

    kind = rows.schema["id"].dataType.simpleString()
    tokens_of = rows.mapInArrow(sizes, f"id {kind}, n long").join(chosen.select("id", F.lit(1).alias("target")).hint("merge"), "id", "left")
    totals = [t or 0 for t in tokens_of.agg(F.sum(F.col("n") * F.col("target")), F.sum("n")).first()]

    def ask(group: pa.Table) -> pa.Table:
        block, number = Block(group), group["block"][0].as_py()
        counts = [block.counts(w) for w in (block.wanted, np.ones(len(block.wanted), bool))]
        edges = np.searchsorted(block.ngram >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
        parts = []
        for part, (a, b) in enumerate(zip(edges, edges[1:])):
            if b > a:
                steps = np.diff(_within(block.ngram[a:b], bits), prepend=np.uint64(0))
                parts.append((part, number, int(b - a), _small(steps), *(_small(c[a:b]) for c in counts)))
        if not parts:
            return pa.table([pa.array([], k) for k in (pa.int64(),) * 3 + (pa.binary(),) * 3], names=[c.split()[0] for c in PACKED.split(", ")])
        return pa.table([pa.array(c) for c in zip(*parts)], names=[c.split()[0] for c in PACKED.split(", ")])

    def answer(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_pylist()
        ngrams = [np.cumsum(_numbers(v, n)) for v, n in zip(group["ngram"].to_pylist(), lengths)]
        _, place = np.unique(np.concatenate(ngrams), return_inverse=True)
        ends = np.cumsum([len(n) for n in ngrams])[:-1]
        columns = []
        for name in ("target", "background"):
            own = np.concatenate([_numbers(v, n) for v, n in zip(group[name].to_pylist(), lengths)])
            total = np.bincount(place, own).astype(np.int64)
            columns.append(pa.array([_small(total[p]) for p in np.split(place, ends)]))
        return pa.table([group["part"], group["block"], group["length"], *columns], names=["part", "block", "length", "target", "background"])

    def score(group: pa.Table, known: pa.Table) -> pa.Table:
        block, known = Block(group), known.sort_by("part")
        wanted = block.wanted[block.document]
        lengths, own = known["length"].to_pylist(), block.own()

        def others(name: str, counted: np.ndarray) -> list[np.ndarray]:
            """Counts of each token's follower, of itself and of both together in all documents but its own."""
            n = np.concatenate([np.zeros(0, np.int64), *(_numbers(v, k) for v, k in zip(known[name].to_pylist(), lengths))])
            return [n[place] - counted * held for place, held in zip((block.last, block.first, block.pair), own)]

        (word, context, pair), (found, near, both) = others("background", np.ones(len(wanted), bool)), others("target", wanted)
        total = totals[1] - block.size[block.document]
        chosen = totals[0] - wanted * block.size[block.document]
        single = (word + STRENGTH / (totals[1] + 1)) / (total + STRENGTH)
        behind = (pair + STRENGTH * single) / (context + STRENGTH)
        losses = []
        for n, of, words, size in ((both, near, found, chosen), (pair - both, context - near, word - found, total - chosen)):
            pairs, words = (n + STRENGTH * behind) / (of + STRENGTH), (words + STRENGTH * single) / (size + STRENGTH)
            chance = SHARE * (pairs + words) / 2 + (1 - SHARE) * behind
            sums = np.append(0.0, np.cumsum(-np.log(chance)))
            losses.append(np.diff(sums[block.edges]) / block.size)
        return pa.table([block.rows["id"], block.size, *losses, losses[0] - losses[1]], names=names)

    names = [id_col, "n_tokens", "target_loss", "background_loss", "loss_difference"]
    asked = placed.groupBy("block").applyInArrow(ask, PACKED)
    known = asked.groupBy("part").applyInArrow(answer, "part long, block long, length long, target binary, background binary")
    return placed.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"`{id_col}` {kind}, n_tokens long, target_loss double, background_loss double, loss_difference double"
    )


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document scored against those that ``labels`` marks as good (quality 1)."""
    return score_documents(docs, labels.where("quality = 1"))

"""Byte-level BPE encoding and decoding.

Texts are cut into pieces without regular expressions. Every character becomes
a symbol that also tells what follows it; a small automaton reads the symbols
and marks where pieces begin. Its steps are functions from state to state, and
such functions can be composed in any grouping, so blocks of characters are
scanned side by side and joined afterwards. Pieces are then merged into tokens
once and looked up from then on.

The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A null or empty text has no tokens and decodes to an empty text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.words import ALL_BYTES, chunks, span_keys, text_bytes

#: Pieces that a worker remembers before it starts afresh.
CACHE_PIECES = 300_000
#: Characters that one lane of the automaton reads one after another.
BLOCK = 64

LETTER, NUMBER, OTHER, GAP, LEAD, BREAK, SHORT, LONG = range(8)
_FIRST = 8
_STATES = 8


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece begins, for each symbol and state.

    States: 0 closed, 1 letters, 2 numbers, 3 other characters, 4 white space,
    5 a blank that the next piece takes in, 6 and 7 one or two letters of a
    contraction to come. Symbols from 8 on are those of a text's first character.
    """
    step = np.zeros((16, _STATES), np.uint8)
    begin = np.ones((16, _STATES), bool)
    for symbol, run in ((LETTER, 1), (NUMBER, 2), (OTHER, 3), (GAP, 4)):
        step[symbol] = run
        begin[symbol, run] = False
    for symbol in (LETTER, NUMBER, OTHER):
        begin[symbol, 5] = False
    step[LETTER, 6], step[LETTER, 7] = 0, 6
    begin[LETTER, 6:] = False
    step[LEAD], step[BREAK] = 5, 0
    for symbol, left in ((SHORT, 6), (LONG, 7)):
        step[symbol] = left
        step[symbol, [3, 5]] = 3
        begin[symbol, [3, 5]] = False
    step[_FIRST:] = step[:_FIRST, :1]
    return step.ravel(), begin.ravel()


_STEP, _BEGIN = _automaton()


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or other for every code point, as the tokenizer's own pattern engine sees it."""
    known = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)))
    single_bytes = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (GAP, r"\s+")):
        matcher = tiktoken.Encoding("characters", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(matcher.encode_ordinary(every)).decode()
        known[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return known


def _symbols(points: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Symbols of characters, given their code points and where texts begin."""
    kind = _kinds()[points]
    first = np.zeros(len(points) + 2, bool)
    first[heads] = True
    first[len(points)] = True
    after = np.append(kind[1:], GAP)
    after[first[1 : len(points) + 1]] = GAP
    symbol = kind.copy()
    last = (kind == GAP) & (after != GAP)
    symbol[last] = np.where(points[last] == 32, LEAD, BREAK)
    quotes = np.flatnonzero(points == 39)
    if len(quotes):
        padded = np.append(points, [0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        one = np.where(first[quotes + 1], 0, one)
        two = np.where(first[quotes + 1] | first[quotes + 2], 0, two)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        symbol[quotes[short]] = SHORT
        symbol[quotes[long]] = LONG
    symbol[heads] += _FIRST
    return symbol


def _scan(symbol: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each character."""
    n = len(symbol)
    lanes = -(-n // BLOCK)
    padded = np.zeros(lanes * BLOCK, np.uint8)
    padded[:n] = symbol
    rows = np.ascontiguousarray(padded.reshape(lanes, BLOCK).T) * np.uint8(_STATES)
    # What each lane does to every state it may be entered in.
    whole = np.tile(np.arange(_STATES, dtype=np.uint8), (lanes, 1))
    for row in rows:
        whole = _STEP.take(whole + row[:, None])
    # Compose lanes with those before them, over distances that double.
    distance = 1
    while distance < lanes:
        whole[distance:] = np.take_along_axis(whole[distance:], whole[:-distance], axis=1)
        distance *= 2
    state = np.zeros(lanes, np.uint8)
    state[1:] = whole[:-1, 0]
    begin = np.empty((BLOCK, lanes), bool)
    for i, row in enumerate(rows):
        at = state + row
        begin[i] = _BEGIN.take(at)
        state = _STEP.take(at)
    return begin.T.ravel()[:n]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets at which the pieces of consecutive UTF-8 texts begin."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    heads = np.unique(np.searchsorted(at, offsets[:-1][offsets[:-1] < offsets[1:]]))
    return at[_scan(_symbols(points, heads))]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary(dict):
    """Token ids of pieces, merged on first sight; also bytes of tokens."""

    def __init__(self, path: str):
        super().__init__()
        ranks = read_ranks(path)
        self._merge = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self._ids, self._ends = array("i"), array("q", [0])

    def __missing__(self, piece: bytes) -> int:
        self._ids.extend(self._merge.encode_ordinary(piece.decode()))
        self._ends.append(len(self._ids))
        self[piece] = place = len(self._ends) - 2
        return place

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of consecutive texts, and where each text's ids begin and end."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        if len(self) > CACHE_PIECES:
            self._forget()
        starts = piece_starts(data, offsets)
        text = data.tobytes()
        ends = np.append(starts[1:], len(text))
        _, once, which = np.unique(span_keys(ALL_BYTES[data], starts, ends), return_index=True, return_inverse=True)
        pieces = (text[a:b] for a, b in zip(starts[once].tolist(), ends[once].tolist()))
        places = np.fromiter(map(self.__getitem__, pieces), np.int64, len(once))[which]
        ids, ends = np.array(self._ids, np.int32), np.array(self._ends, np.int64)
        counts = ends[places + 1] - ends[places]
        total = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(ends[places] - total[:-1], counts) + np.arange(total[-1])
        return ids[at], total[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """Bytes of tokens, each written at its own offset."""
        length = self.length[ids]
        shift = np.repeat(starts - np.cumsum(length) + length, length)
        source = np.repeat(self.begin[ids] - starts, length)
        target = shift + np.arange(len(shift))
        out = np.zeros(size, np.uint8)
        out[target] = self.bytes[source + target]
        return out


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, read once by each worker."""
    return Vocabulary(path)


def encode_batches(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    """Batches of (id, text) as batches of (id, ids, offsets)."""
    known = vocabulary(ranks_path)
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for lo, hi in chunks(offsets):
            bounds = offsets[lo : hi + 1] - offsets[lo]
            ids, ends = known.encode(data[offsets[lo] : offsets[hi]], bounds)
            length = known.length[ids]
            begin = np.cumsum(length) - length - np.repeat(bounds[:-1], np.diff(ends))
            ends = pa.array(ends, pa.int32())
            columns = [
                batch.column(0).slice(lo, hi - lo),
                pa.ListArray.from_arrays(ends, pa.array(ids)),
                pa.ListArray.from_arrays(ends, pa.array(begin, pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[batch.schema.names[0], "ids", "offsets"])


def decode_batches(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    """The same batches with ``decoded`` added, the bytes of the tokens in ``ids`` placed by ``offsets``."""
    known = vocabulary(ranks_path)
    for batch in batches:
        texts = []
        for ids, starts in zip(list_rows(batch.column("ids")), list_rows(batch.column("offsets"))):
            size = int(starts[-1] + known.length[ids[-1]]) if len(ids) else 0
            texts.append(known.decode(ids, starts, size).tobytes())
        columns = [*batch.columns, pa.array(texts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "decoded"])


def list_rows(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The numbers of each list; null counts as empty."""
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    return (values[a:b] for a, b in zip(ends, ends[1:]))


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, and the byte offset at which each token begins.

    Returns the id column, ``ids`` and ``offsets``. Other columns are dropped;
    every input row gives one row, repeated ones too.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: encode_batches(batches, ranks_path),
        f"`{id_col}` {kind}, ids array<int>, offsets array<int>",
    )


def decode(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """Bytes of the texts that ``encode`` returned as ids and offsets, in ``decoded``."""
    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids", "offsets").mapInArrow(
        lambda batches: decode_batches(batches, ranks_path),
        f"`{id_col}` {kind}, ids array<int>, offsets array<int>, decoded binary",
    )


def encoding_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and SHA-256 of ids and of decoded bytes.

    Ids are hashed as little-endian unsigned 32-bit integers. ``ranks_path``
    defaults to the 50k byte-level ranks in the folder TOKENIZER_DIR. One
    Python worker does all steps, so ids and texts don't travel between them.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def digests(batches):
        for batch in decode_batches(encode_batches(batches, path), path):
            ids = list(list_rows(batch.column("ids")))
            columns = [
                batch.column(0),
                pa.array([len(i) for i in ids], pa.int64()),
                pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids], pa.string()),
                pa.array([hashlib.sha256(t.as_py()).hexdigest() for t in batch.column("decoded")], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )

"""Token ids of a corpus in binary files whose document boundaries take few bits.

A file holds the ids of consecutive documents back to back. Where each document
begins is an Elias-Fano code: the low bits of every boundary side by side, the
high bits as gaps in unary. Boundary i follows from the place of the i-th set bit
of the unary part; the places of every 256th set bit are kept as signposts, so a
reader decodes only what it asks for. That takes about two bits a document beyond
log2(ids / documents). The documents' keys, which ascend as well, are coded alike.

Layout, all numbers little-endian:

    7 x uint64          documents n, ids m, first key, then low bits and bytes of
                        the unary part for boundaries and for keys
    m x uint16 / uint32 ids (uint16 where the vocabulary allows)
    boundaries, keys    low bits, unary part, uint32 signposts of each

The number of bytes per id follows from the file's name: ``.u16`` or ``.u32``.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barline.llm.words import SPACED, Words, column_words, span_keys
from barline.session import work_dir

#: Number of ids at which a file is closed.
FILE_IDS = 1 << 22
_STRIDE = 256


class Ascending:
    """A sequence of whole numbers from 0 on that never falls, in Elias-Fano code."""

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, posts: np.ndarray, count: int):
        self.low_bits, self.low, self.high, self.posts, self.count = low_bits, low, high, posts, count

    @classmethod
    def encode(cls, values: np.ndarray) -> Ascending:
        values = values.astype(np.uint64)
        n, most = len(values), int(values[-1])
        low_bits = max(0, (most // n).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(ones[-1]) + 1, np.uint8)
        unary[ones] = 1
        return cls(low_bits, low, np.packbits(unary, bitorder="little"), ones[::_STRIDE].astype(np.uint32), n)

    @classmethod
    def read(cls, data: bytes, at: int, low_bits: int, unary: int, count: int) -> tuple[Ascending, int]:
        """The code that starts at a byte of a file, and where it ends."""
        sizes = [(count * low_bits + 7) // 8, unary, 4 * -(-count // _STRIDE)]
        low, high, posts = (np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at + sum(sizes[:i])) for i, (kind, size) in enumerate(zip((np.uint8, np.uint8, "<u4"), sizes)))
        return cls(low_bits, low, high, posts, count), at + sum(sizes)

    def tobytes(self) -> bytes:
        return b"".join([self.low.tobytes(), self.high.tobytes(), self.posts.astype("<u4").tobytes()])

    def select(self, lo: int, hi: int) -> np.ndarray:
        """Values lo up to hi: their high parts are the places of the set bits less their numbers."""
        post = lo // _STRIDE
        first, last = int(self.posts[post]), -(-hi // _STRIDE)
        end = int(self.posts[last]) if last < len(self.posts) else 8 * len(self.high)
        bits = np.unpackbits(self.high[first // 8 : end // 8 + 1], bitorder="little")
        bits[: first % 8] = 0
        ones = np.flatnonzero(bits)[lo - post * _STRIDE : hi - post * _STRIDE] + first // 8 * 8
        begin = lo * self.low_bits
        window = np.unpackbits(self.low[begin // 8 : (hi * self.low_bits + 7) // 8], bitorder="little")
        low = window[begin % 8 : begin % 8 + (hi - lo) * self.low_bits].reshape(hi - lo, self.low_bits)
        low = (low.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return ((ones - np.arange(lo, hi)).astype(np.uint64) << np.uint64(self.low_bits)) | low


class TokenFile:
    """One file of documents, opened from its bytes; ids are not copied."""

    def __init__(self, data: bytes, wide: bool):
        self.count, m, first, *codes = np.frombuffer(data, "<u8", 7).tolist()
        self._first = np.uint64(first)
        self.ids = np.frombuffer(data, "<u4" if wide else "<u2", m, 56)
        self.boundaries, at = Ascending.read(data, 56 + self.ids.nbytes, *codes[:2], self.count + 1)
        self._keys, _ = Ascending.read(data, at, *codes[2:], self.count)

    def keys(self, lo: int, hi: int) -> np.ndarray:
        return (self._keys.select(lo, hi) + self._first).view(np.int64)

    def __getitem__(self, i: int) -> np.ndarray:
        """Ids of document i."""
        start, end = self.boundaries.select(i, i + 2).tolist()
        return self.ids[start:end]


def file_bytes(keys: np.ndarray, ids: list[np.ndarray], wide: bool) -> bytes:
    """A file's content for documents given by ascending key and ids."""
    keys = keys.astype(np.int64).view(np.uint64)
    ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64)
    codes = [Ascending.encode(ends), Ascending.encode(keys - keys[0])]
    head = [len(keys), int(ends[-1]), int(keys[0]), *(v for c in codes for v in (c.low_bits, len(c.high)))]
    joined = np.concatenate(ids).astype("<u4" if wide else "<u2")
    return b"".join([np.array(head, "<u8").tobytes(), joined.tobytes(), *(c.tobytes() for c in codes)])


def _classes() -> np.ndarray:
    """What an ASCII byte is to the tokenizer: a letter, a digit or a sign. 0 separates, 4 needs a closer look."""
    table = np.full(256, 4, np.uint8)
    table[33:127] = 3
    table[[b for b in range(128) if chr(b).isalpha()]] = 1
    table[[b for b in range(128) if chr(b).isdigit()]] = 2
    table[[9, 10, 11, 12, 13, 32]] = 0
    # Apostrophes may begin an ending, bars belong to the names of special tokens.
    table[[ord("'"), ord("|")]] = 4
    return table


_CLASSES = _classes()


def pieces(words: Words) -> Words:
    """Words in lower case, cut where the tokenizer cuts them: between letters, single digits and signs.

    Words with an apostrophe, a bar or characters beyond ASCII stay as they are,
    since where to cut those depends on more than a byte.
    """
    kind = _CLASSES[words.data]
    n = len(kind)
    odd = np.append(0, np.cumsum(kind == 4))
    whole = odd[words.end] > odd[words.start]
    begins = np.zeros(n + 1, bool)
    begins[1:n] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    inside = np.zeros(n + 1, np.int8)
    inside[words.start] = 1
    inside[words.end] -= 1
    closed = np.zeros(n + 1, np.int8)
    closed[words.start[whole]] = 1
    closed[words.end[whole]] -= 1
    closed = np.cumsum(closed, dtype=np.int8) > 0
    begins &= (np.cumsum(inside, dtype=np.int8) > 0) & ~closed
    begins[words.start] = True
    start = np.flatnonzero(begins)
    ends = np.zeros(n + 1, bool)
    ends[words.end] = True
    begins[words.start] = False
    end = np.flatnonzero(ends | begins)
    first = np.searchsorted(start, np.append(words.start, n)[words.first])
    data = np.where((kind == 1) & ~closed[:n], words.data | 32, words.data)
    return Words(data, first, start, end, span_keys(SPACED[data], start, end))


class WordIds:
    """Ids of words or pieces of them, asked from the tokenizer on first sight.

    The tokenizer lower-cases, drops white space and joins nothing across it or
    between pieces, so the ids of a text are those of its pieces. New ones are
    encoded together, each followed by a mark; if one holds the mark itself, they
    are encoded one by one.
    """

    MARK = "\0"
    #: Pieces that a worker remembers before it forgets the half not used for longest.
    LIMIT = 1_000_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._mark = self._ids([self.MARK])[0]
        self.wide = self._tokenizer.get_vocab_size() > 1 << 16
        # Sorted keys, where their ids begin in the list of all, how many they are, and the last use.
        self._key = np.zeros(0, np.uint64)
        self._begin, self._size, self._used = (np.zeros(0, np.int64) for _ in range(3))
        self._flat, self._turn = array("i"), 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        """Keep the pieces used since the median of all last uses."""
        kept = self._used > np.median(self._used)
        self._key, begin, self._size, self._used = (v[kept] for v in (self._key, self._begin, self._size, self._used))
        self._begin, flat = self._gathered(begin, self._size)
        self._flat = array("i", flat.tobytes())

    def _gathered(self, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces that begin at the given places, one after another, and where each begins now."""
        total = np.append(0, np.cumsum(size))
        return total[:-1], np.asarray(self._flat)[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]

    def _learn(self, key: np.ndarray, texts: list[str]) -> None:
        ids = np.array(self._ids([f" {self.MARK} ".join([*texts, ""])])[0], np.int64)
        ends = np.flatnonzero(ids == self._mark[0]) if len(self._mark) == 1 else ()
        if len(ends) == len(texts):
            ids, ends = np.delete(ids, ends), ends - np.arange(len(texts))
        else:
            single = self._ids(texts)
            ids, ends = np.array([i for w in single for i in w], np.int64), np.cumsum([len(w) for w in single])
        begin = np.append(0, ends[:-1])
        at = np.searchsorted(self._key, key)
        self._begin = np.insert(self._begin, at, begin + len(self._flat))
        self._size = np.insert(self._size, at, ends - begin)
        self._used = np.insert(self._used, at, self._turn)
        self._key = np.insert(self._key, at, key)
        self._flat.frombytes(ids.astype(np.int32).tobytes())

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts, and where each text's ids begin and end."""
        words, self._turn = pieces(words), self._turn + 1
        if len(self._key) > self.LIMIT:
            self._forget()
        key, once, which = np.unique(words.key, return_index=True, return_inverse=True)
        at = np.searchsorted(self._key, key)
        new = np.append(self._key, 0)[at] != key
        new |= at == len(self._key)
        if new.any():
            data, once = words.data.tobytes(), once[new]
            self._learn(key[new], [data[a:b].decode() for a, b in zip(words.start[once].tolist(), words.end[once].tolist())])
            at = np.searchsorted(self._key, key)
        self._used[at] = self._turn
        begin, size = self._begin[at][which], self._size[at][which]
        starts, flat = self._gathered(begin, size)
        return flat, np.append(starts, len(flat))[words.first]


@lru_cache(2)
def word_ids(tokenizer_path: str) -> WordIds:
    """A tokenizer with its known words, read once by each worker."""
    return WordIds(tokenizer_path)


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    found, path = fs.FileSystem.from_uri(folder)
    return found, path


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all texts and write their ids to ``folder`` in ascending order of the id column.

    ``end_id`` closes each document. The folder must be one that every executor
    sees. Files get names of their own, and only those of tasks that ended well
    enter the table ``manifest`` beside them, so lost or repeated tasks do no
    harm. A null text is empty; a null id is kept as the smallest 64-bit number.
    """
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _filesystem(folder)
        known, part = word_ids(tokenizer_path), TaskContext.get().partitionId()
        store.create_dir(path, recursive=True)
        keys, ids, held, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"part-{part:05d}-{number:05d}-{uuid.uuid4().hex[:8]}.{'u32' if known.wide else 'u16'}"
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(file_bytes(np.array(keys), ids, known.wide))
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "name": name, "n_ids": held}])

        for batch in batches:
            column = batch.column("text")
            for lo, hi, words in column_words(column, SPACED):
                flat, ends = known.encode(words)
                for key, a, b in zip(batch.column("key")[lo:hi].to_pylist(), ends, ends[1:]):
                    keys.append(key)
                    ids.append(np.append(flat[a:b], end_id).astype(np.uint32))
                    held += int(b - a) + 1
                    if held >= FILE_IDS:
                        yield close()
                        keys, ids, held, number = [], [], 0, number + 1
        if keys:
            yield close()

    files = rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(
        write, "part long, number long, name string, n_ids long"
    )
    files.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: key, start (ids of all documents before it) and ids."""
    files = spark.read.parquet(f"{folder}/manifest")
    # One row for each file, so a single task can add them up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _filesystem(folder)
        for batch in batches:
            for name, start in zip(batch.column("name").to_pylist(), batch.column("before").to_pylist()):
                with store.open_input_file(f"{path}/{name}") as source:
                    file = TokenFile(source.read(), name.endswith(".u32"))
                for lo in range(0, file.count, _STRIDE):
                    hi = min(lo + _STRIDE, file.count)
                    bounds = file.boundaries.select(lo, hi + 1).astype(np.int64)
                    ids = pa.array(file.ids[bounds[0] : bounds[-1]].astype(np.int32))
                    columns = [
                        pa.array(file.keys(lo, hi)),
                        pa.array(start + bounds[:-1]),
                        pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), ids),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "ids"])

    spread = files.select("name", "before").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "key long, start long, ids array<int>")


def token_file_digests(docs: DataFrame, folder: str | None = None, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place, length and CRC-32.

    Without a folder, the files go to a new one under the session's checkpoint
    folder. The tokenizer defaults to the 49k word BPE in TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    folder = folder or work_dir(spark, "token-files")
    write_token_files(docs, folder, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids")
            ends, values = column.offsets.to_numpy(), column.values.to_numpy().astype("<u4")
            checks = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            columns = [*batch.columns[:2], pa.array(np.diff(ends), pa.int64()), pa.array(checks, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, folder).mapInArrow(
        digests, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )

import zlib
from collections import defaultdict

import numpy as np

from barline.llm.ring_sharding import assign, shard_documents


def test_shards_are_even_whole_and_gapless(documents):
    texts = [("é" * (i * 37 % 900)) or None for i in range(3000)] + ["same"] * 1500
    rows = shard_documents(documents(texts), shards=7, slack=0.01).collect()
    assert len(rows) == len(texts)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.03 * sum(sizes.values()) / 7
    # Six full shards leave the last one at least this much.
    assert min(sizes.values()) > (1 - 6 * 0.01) * sum(sizes.values()) / 7 - 2000


def test_odd_tables(documents):
    assert shard_documents(documents([])).count() == 0
    repeated = shard_documents(documents([None, "a", "a"], ids=[None, 5, 5]), shards=2).collect()
    assert sorted(r["size"] for r in repeated) == [1, 2, 2]
    assert len({r.shard for r in repeated if r.doc_id == 5}) == 1


def test_another_shard_moves_few_documents_elsewhere():
    rng = np.random.default_rng(1)
    arcs, sizes = np.arange(1 << 14) * 4, rng.integers(900, 1100, 1 << 14).astype(float)
    before, after = assign(arcs, sizes, 16, 0.05), assign(arcs, sizes, 17, 0.05)
    moved = before != after
    assert (after == 16).mean() > 0.04
    assert (moved & (after != 16)).mean() < 0.25

import random
import re

import pytest

from barline.llm.decontamination import find_matches, match_digests

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())
    return WORD.findall(lowered)


def expected(texts, items, window=10):
    out = {}
    for i, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for name, item in items:
            w = words(item)
            size = min(window, len(w))
            passages = {tuple(w[p : p + size]) for p in range(len(w) - size + 1)} if w else set()
            at = [p for p in range(len(own) - size + 1) if tuple(own[p : p + size]) in passages] if w else []
            hit.update(q for p in at for q in range(p, p + size))
            names.update([str(name)] if at else [])
        out[i] = (len(own), len(hit), sorted(names))
    return out


@pytest.mark.parametrize("window", [4, 10])
def test_matches_agree_with_a_direct_search(spark, documents, window):
    random.seed(window)
    vocabulary = ["A", "b", "Ü", "c-d", "7", "…", "e"]
    make = lambda n: " ".join(random.choice(vocabulary) for _ in range(n))
    items = [(i, make(random.randint(1, 25) if i else 3)) for i in range(12)] + [(90, None), (91, "!?"), (92, "")]
    texts = [make(random.randint(0, 60)) for _ in range(60)] + [t for _, t in items] + [None, "", items[3][1] * 3]
    texts += texts[:3]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_matches(documents(texts), benchmark, window).collect()
    want = expected(texts, items, window)
    assert len(rows) == len(texts)
    for row in rows:
        covered = {p for m in row.matches for p in range(m.start, m.end)}
        assert (row.n_words, len(covered), sorted({m.item for m in row.matches})) == want[row.doc_id]


def test_digests_of_clean_and_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string")
    texts = ["zero One two, three four five six seven eight nine ten eleven twelve", "one two three", None]
    rows = sorted(match_digests(documents(texts), benchmark).collect())
    assert [(r.n_words, r.n_hit, r.n_items, r.contaminated) for r in rows] == [(13, 11, 1, True), (3, 0, 0, False), (0, 0, 0, False)]
    assert match_digests(documents([]), benchmark).count() == 0
    nothing = benchmark.limit(0)
    assert {r.contaminated for r in match_digests(documents(texts), nothing).collect()} == {False}

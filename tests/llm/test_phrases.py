import re
from collections import Counter, defaultdict

import pytest

from barline.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n int, key string"


def brute(docs, least, longest, top, covered=50):
    """The same report from plain counts of all phrases."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09]+", piece)]
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        hidden = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= covered * f[p[i:j]]}
        rows = []
        for p, a in candidates.items():
            if p not in hidden:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shards, longest, top", [(1, 3, 2000), (2, 3, 50), (3, 4, 2000)])
def test_equals_plain_counts(spark, monkeypatch, shards, longest, top):
    monkeypatch.setattr(phrases, "HELD", 500)
    rng = __import__("random").Random(5)
    vocabulary = ["Der", "the", "of", "Straße", "straße", "été", "new", "York", "City", "a", "B", "x y", "日本", "-"]
    docs = []
    for _ in range(300):
        words = rng.choices(vocabulary, range(1, len(vocabulary) + 1), k=rng.randrange(0, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "!? "]) for w in words)
        docs.append((text, rng.choice(["en", "en", "de", None, "und", ""])))
    docs += [(None, "en"), ("", "fr"), ("New York City " * 40, "fr"), ("New York City " * 40, "fr"), ("...", None)]
    table = spark.createDataFrame([(i if i % 7 else None, t, l, 1, "") for i, (t, l) in enumerate(docs)], SCHEMA)
    got = phrases.collocations(table, longest=longest, top=top, shards=shards)
    assert sorted(map(tuple, got.collect())) == brute(docs, 10, longest, top)


def test_products_beyond_64_bits(spark, monkeypatch):
    counted = [(0, 9, 1, 0, 9 * 10**9, "en"), (1, 5, 1, 0, 4 * 10**9 + 1, "a"), (1, 6, 1, 0, 5 * 10**9 + 3, "b"), (2, 7, 5, 6, 4 * 10**9, None)]
    table = spark.createDataFrame(counted, "length long, key long, left long, right long, n long, text string")
    monkeypatch.setattr(phrases, "count_phrases", lambda *_: table)
    row = phrases.collocations(spark.createDataFrame([], SCHEMA)).first()
    assert row.score == 10**6 * 16 * 10**18 // ((4 * 10**9 + 1) * (5 * 10**9 + 3))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0

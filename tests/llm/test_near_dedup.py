import random

import numpy as np

from barline.llm.components import components
from barline.llm.near_dedup import near_duplicates, sketch


def expected(rows, length, percent):
    sets = []
    for _, text in rows:
        raw = (text or "").encode()
        w = bytes(b + 32 if 65 <= b <= 90 else b for b in raw).split()
        sets.append({tuple(w[i : i + length]) for i in range(len(w) - length + 1)} if len(w) >= length else {tuple(w)} if w else set())
    group = {i: i for i, _ in rows}
    changed = True
    pairs = [
        (a, b) for x, (a, _) in enumerate(rows) for y, (b, _) in enumerate(rows[:x])
        if sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y])
    ]
    while changed:
        changed = False
        for a, b in pairs:
            least = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = least
    return sorted((i, len(s), group[i], group[i] == i) for (i, _), s in zip(rows, sets))


def changed_copy(words, n):
    words = list(words)
    for _ in range(n):
        words[random.randrange(len(words))] = f"x{random.random()}"
    return " ".join(words)


def test_agrees_with_comparing_all_pairs(documents):
    random.seed(1)
    texts = []
    for _ in range(15):
        base = [f"w{random.randrange(3000)}" for _ in range(random.randint(20, 200))]
        texts += [changed_copy(base, random.randint(0, len(base) // 9)) for _ in range(random.randint(1, 20))]
    # A chain of copies of copies, whose ends are unlike.
    chain = [f"c{i}" for i in range(100)]
    for i in range(0, 60, 4):
        chain[i : i + 4] = [f"y{i + j}" for j in range(4)]
        texts.append(" ".join(chain))
    texts += ["One", "one", "two", "", None, " \n", "A b", "a B", "a b c"] + texts[:5]
    ids = random.sample(range(10_000), len(texts))
    rows = near_duplicates(documents(texts, ids)).collect()
    assert sorted(map(tuple, rows)) == expected(list(zip(ids, texts)), 2, 80)


def test_repeated_missing_and_no_rows(documents):
    rows = near_duplicates(documents(["a b c", "d e f", "d e f", "a b c"], [7, 7, 3, None])).collect()
    found = {(r.doc_id, r.component_id, r.kept) for r in rows}
    assert len(rows) == 4 and found == {(7, 3, False), (3, 3, True), (None, None, False)}
    assert near_duplicates(documents([])).count() == 0


def test_sketches_agree_as_much_as_sets():
    rng = np.random.default_rng(2)
    for n in (3, 40, 2000):
        a = rng.integers(0, 2**63, n).astype(np.uint64)
        b = np.concatenate([a[: 2 * n // 3], rng.integers(0, 2**63, n - 2 * n // 3).astype(np.uint64)])
        x, y = sketch([a, b], 2000)
        similarity = (2 * n // 3) / (2 * n - 2 * n // 3)
        assert abs((x == y).mean() - similarity) < 0.08


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5000, 4000), (4000, 4000)]
    random.Random(3).shuffle(edges)
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(301)}, **{1000 + i: 1000 for i in range(200)}, 4000: 4000, 5000: 4000}

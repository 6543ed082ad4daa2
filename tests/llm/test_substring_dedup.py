import random
from collections import Counter

import pytest

from barline.llm.substring_dedup import drop_repeated_passages, levels


def test_levels_at_most_double():
    assert levels(35) == [9, 18, 35]
    assert all(b <= 2 * a for n in range(1, 200) for a, b in zip(levels(n), levels(n)[1:]))


@pytest.mark.parametrize("length", [1, 5, 16, 35])
def test_agrees_with_counting_every_window(documents, length):
    random.seed(length)
    vocabulary = ["a", "B", "é", "c\0", "\x1f", "…", "d."]
    make = lambda n: random.choice([" ", "\n", "\t  "]).join(random.choices(vocabulary, k=n))
    shared = [make(n) for n in (length - 1, length, length + 1, 3 * length, 90)]
    texts = [" ".join([make(random.randint(0, 40)), random.choice(shared), make(20)]) for _ in range(60)]
    texts += shared + shared[:2] + ["a " * 200, "one two", "", None, None, "  "]
    split = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[p : p + length]) for w in split for p in range(len(w) - length + 1))
    rows = drop_repeated_passages(documents(texts).repartition(5), length).collect()
    assert len(rows) == len(texts)
    for row in rows:
        w = split[row.doc_id]
        gone = {q for p in range(len(w) - length + 1) if count[tuple(w[p : p + length])] > 1 for q in range(p, p + length)}
        kept = b" ".join(x for q, x in enumerate(w) if q not in gone).decode()
        assert (row.n_words, row.n_removed, row.kept) == (len(w), len(gone), kept)


def test_repeated_rows_and_empty_table(documents):
    text = " ".join(map(str, range(50)))
    rows = drop_repeated_passages(documents([text, text, "7 8"], ids=[4, 4, None])).collect()
    assert sorted(r.n_removed for r in rows) == [0, 50, 50]
    assert drop_repeated_passages(documents([])).count() == 0

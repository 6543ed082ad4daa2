import numpy as np
import pytest

from barline.llm.characters import probabilities, sequences
from barline.llm import lm_scoring
from barline.llm.lm_scoring import score_documents, tokens
from pyspark.sql import functions as F


def test_sequences_stay_inside_their_texts():
    data = np.frombuffer(b"abcab", np.uint8)
    classes = np.zeros(256, np.int64)
    classes[97:100] = [1, 2, 3]
    found, begin, end = sequences(data, np.array([0, 3, 3, 5]), classes, 3)
    rows = [[(x // 16, x // 4 % 4, x % 4) for x in found[a:b].tolist()] for a, b in zip(begin, end)]
    assert rows[0] == [(0, 0, 1), (0, 1, 2), (1, 2, 3), (2, 3, 0)]
    assert rows[1] == [(0, 0, 0)]
    assert rows[2] == [(0, 0, 1), (0, 1, 2), (1, 2, 0)]


def test_probabilities_follow_the_counts():
    counts = np.zeros(27)
    counts[[1, 2, 5]] = [60, 40, 7]
    p = probabilities(counts, 3, 3, strength=1.0).reshape(3, 3, 3)
    assert np.allclose(p.sum(axis=2), 1)
    assert p[0, 0, 1] == pytest.approx(0.6, abs=0.02)
    assert p[2, 2].argmax() == 1


def test_held_out_documents_are_told_apart(documents):
    rng = np.random.default_rng(7)
    good = lambda: " ".join(rng.choice(["river", "stone", "meadow", "quiet", "über"], 30))
    bad = lambda: " ".join(rng.choice(["xq7", "zzk", "!!qj", "vvx"], 30))
    texts = [good() for _ in range(60)] + [bad() for _ in range(60)] + [None, "", "r" * 100_000]
    docs = documents(texts)
    targets = docs.where(F.col("doc_id") < 40)
    rows = {r.doc_id: r for r in score_documents(docs, targets).collect()}
    assert len(rows) == len(texts)
    held_out = [rows[i].loss_difference for i in range(40, 60)]
    assert max(held_out) < min(rows[i].loss_difference for i in range(60, 120))
    assert [rows[i].n_tokens for i in (120, 121, 122)] == [1, 1, 2]
    assert rows[120].loss_difference == rows[121].loss_difference


def test_empty_table(documents):
    docs = documents([])
    targets = docs.where(F.lit(True))
    assert score_documents(docs, targets).count() == 0


def test_tokens_are_words_signs_and_characters_without_spaces():
    texts = ["Ja, ja", "", "это 東京", "a\u00a0b"]
    data = [t.encode() for t in texts]
    key, edges = tokens(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    assert np.diff(edges).tolist() == [4, 1, 4, 3]
    assert len({*key.tolist()}) == 9


def test_different_letters_are_told_apart(documents):
    docs = documents(["жар пар"] * 20 + ["вор бор"] * 20 + ["жар", "вор"])
    targets = docs.where(F.col("doc_id") < 20)
    rows = {r.doc_id: r.loss_difference for r in score_documents(docs, targets).collect()}
    assert rows[40] < 0 < rows[41]


def direct(texts, wanted):
    """Losses from plain counts of all other documents: for each text (target, background)."""
    def pairs(text):
        words = ["", *(text or "").split(), ""]
        return list(zip(words, words[1:]))

    total, out = sum(len(pairs(t)) for t in texts), []
    for i, text in enumerate(texts):
        rest = {side: [p for j, t in enumerate(texts) if j != i and side in (None, bool(wanted[j])) for p in pairs(t)] for side in (None, True, False)}

        def chances(side, first, last, single, pair):
            seen = rest[side]
            words = (sum(p[1] == last for p in seen) + 5 * single) / (len(seen) + 5)
            of = sum(p[0] == first for p in seen)
            return words, (seen.count((first, last)) + 5 * (words if pair is None else pair)) / (of + 5)

        losses = []
        for side in (True, False):
            loss = 0.0
            for p in pairs(text):
                single, behind = chances(None, *p, 1 / (total + 1), None)
                loss -= np.log(sum(chances(side, *p, single, behind)) / 4 + behind / 2)
            losses.append(loss / len(pairs(text)))
        out.append(tuple(losses))
    return out


@pytest.mark.parametrize("size", [1 << 24, 60])
def test_losses_follow_the_counts_of_all_other_documents(documents, monkeypatch, size):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", size)
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(list("abcdefgh"), rng.integers(0, 12))) for _ in range(40)] + ["a b", "a b", None, "zz zz zz"]
    wanted = [i % 3 == 0 for i in range(len(texts))]
    docs = documents(texts)
    targets = docs.where("doc_id % 3 = 0")
    rows = {r.doc_id: (r.target_loss, r.background_loss) for r in score_documents(docs, targets).collect()}
    assert np.allclose([rows[i] for i in range(len(texts))], direct(texts, wanted))


def test_counted_documents_have_no_advantage(documents):
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(2000)]
    texts = [" ".join(rng.choice(words, 40)) for _ in range(300)]
    docs = documents(texts)
    targets = docs.where(F.col("doc_id") < 150)
    scores = score_documents(docs, targets).toPandas().set_index("doc_id")["loss_difference"]
    assert abs(scores[:150].mean() - scores[150:].mean()) < 0.05

"""Texts, insults and labels here are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barline.llm import toxicity
from barline.llm.characters import probabilities, sequences
from barline.llm.toxicity import fit, score

PLAIN = "the river runs past quiet meadows where children play and old stones rest under green trees in summer".split()
RUDE = ["idiot", "moron", "clown"]


def corpus(seed, n):
    random.seed(seed)
    rows = []
    for i in range(n):
        words = random.choices(PLAIN, k=random.randint(5, 60))
        toxic = i % 4 == 0
        if toxic:
            words.insert(random.randrange(len(words)), random.choice(RUDE))
        rows.append((" ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark, documents):
    rows = corpus(1, 400)
    docs = documents([t for t, _ in rows])
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)] + [(0, None)], "doc_id long, toxic int")
    return fit(docs, labels)


def scores(documents, model, texts):
    return [r.score for r in sorted(score(documents(texts), model).collect(), key=lambda r: r.doc_id)]


def test_held_out_texts(documents, model):
    rows = corpus(2, 300)
    right = [(s >= 0.5) == bool(y) for s, (_, y) in zip(scores(documents, model, [t for t, _ in rows]), rows)]
    assert sum(right) >= 0.99 * len(rows)


def test_disguised_words_are_restored(documents, model):
    hidden = ["what an 1d10t he is", "you m0r0n", "such c l o w n again", "an i.d.i.o.t, really", "a moooooron", "CL0WN!!"]
    assert min(scores(documents, model, hidden)) > 0.5


def test_clean_odd_and_empty_texts(documents, model):
    clean = ["at 10:30 on 4 May", "a b c d e f", "the riverrrr", "", None, "\0", "é è ê ü", "x" * 200_000, "7" * 50_000]
    got = scores(documents, model, clean)
    assert len(got) == len(clean) and max(got) < 0.5


def test_empty_tables(spark, documents):
    nothing = documents([]).withColumn("toxic", F.lit(1))
    assert [r.score for r in score(documents(["a"]), fit(nothing, nothing)).collect()] == [pytest.approx(0.5, abs=0.5)]


def test_sampled_classes_keep_their_shares(spark, documents, monkeypatch):
    # "fool" stands in a fifth of the clean texts and in every toxic one, so most texts with it are clean.
    # Half the toxic texts hold a telling word besides.
    texts = [f"{'fool' if i % 10 in (0, 5) else 'stone'} number {i}" for i in range(900)]
    texts += [f"fool {'idiot' if i % 2 else 'stone'} number {i}" for i in range(900, 1000)]
    labels = spark.createDataFrame([(i, int(i >= 900)) for i in range(1000)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "SAMPLE", 100)
    fool, idiot = scores(documents, fit(documents(texts), labels), ["fool", "idiot"])
    assert fool < 0.5 < idiot


@pytest.fixture(scope="module")
def restorer():
    text = np.frombuffer(b"that twit is an ass! stop (or go) and sit, he said " * 200, np.uint8)
    found, _, _ = sequences(text, np.array([0, len(text)]), toxicity.letters(), toxicity.ORDER)
    table = np.bincount(found, minlength=toxicity.SYMBOLS**toxicity.ORDER)
    return toxicity.Restorer(probabilities(table, toxicity.SYMBOLS, toxicity.ORDER))


@pytest.mark.parametrize(
    ("hidden", "plain"),
    [("t w i t!", "twit!"), ('"t w i t"', '"twit"'), ("(t.w.i.t)", "(twit)"), ("a s s", "ass"), ("an a$$", "an ass"), ("twi7", "twit")],
)
def test_disguises_anywhere_in_a_word(restorer, hidden, plain):
    assert restorer.text(hidden) == plain


@pytest.mark.parametrize("plain", ["stop!", "(or go)", "sit, he said!", "at 10:30", "2027"])
def test_plain_text_stays(restorer, plain):
    assert restorer.text(plain) == plain


def test_rare_telling_words_stay_beside_many_common_ones(spark, documents):
    # 21,000 ordinary words stand in six texts of each class, a made-up insult in five toxic ones only.
    common = " ".join(f"w{i}" for i in range(21_000))
    texts = [f"{common} {i}" for i in range(12)] + [f"{i} zounderkite" for i in range(5)] + [f"{i} stone" for i in range(5)]
    toxic = [i % 2 for i in range(12)] + [1] * 5 + [0] * 5
    model = fit(documents(texts), spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int"))
    insult, stone = scores(documents, model, ["zounderkite", "stone"])
    assert stone < 0.6 < insult

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from barline.llm.token_files import Ascending, TokenFile, WordIds, file_bytes, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("most", [0, 1, 5, 1000, 10**7])
def test_boundaries_round_trip(most):
    values = np.sort(np.random.default_rng(most).integers(0, most + 1, 1500))
    values[0] = 0
    code = Ascending.encode(values)
    assert (code.select(0, 1500) == values).all()
    assert [int(code.select(i, i + 1)[0]) for i in range(1500)] == values.tolist()
    assert (code.select(200, 700) == values[200:700]).all()
    again, end = Ascending.read(b"ab" + code.tobytes(), 2, code.low_bits, len(code.high), 1500)
    assert end == 2 + len(code.tobytes()) and (again.select(0, 1500) == values).all()
    assert len(code.low) + len(code.high) < 1500 * (np.log2(most / 1500 + 1) + 3) / 8 + 8


def test_files_give_back_every_document():
    ids = [np.arange(n, dtype=np.uint32) for n in (3, 0, 70000, 1)]
    for wide in (False, True):
        keys = np.array([-(1 << 63), -5, 7, (1 << 63) - 1])
        file = TokenFile(file_bytes(keys, ids, wide), wide)
        assert file.keys(0, 4).tolist() == keys.tolist() and file.keys(2, 3).tolist() == [7]
        for i, want in enumerate(ids):
            assert (file[i] == (want if wide else want.astype(np.uint16))).all()


@pytest.mark.parametrize("limit", [400_000, 50])
def test_texts_are_encoded_as_the_tokenizer_does(spark, documents, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(WordIds, "LIMIT", limit)
    random.seed(5)
    parts = ["It's", " ", "  ", "\n", "Ünï", "é", "́", "漢字", "12", "!?", " ", "a\0b", "\0", "<|endoftext|>", "<|ENDOFTEXT|>", "Σ", "don't", "'S", "x'll", "!!'s", "ABC", "a1b22", "(Word),", "e.g.", "\x1c", "\x7f", "\x85", "İ"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(400)] + [None, "", "x" * 5000]
    ids = random.sample(range(-500, 5000), len(texts))
    folder = f"file://{tmp_path}/files"
    write_token_files(documents(texts, ids), folder, PATH)
    rows = sorted(read_token_files(spark, folder).collect())
    tokenizer, start = Tokenizer.from_file(PATH), 0
    for row, (key, text) in zip(rows, sorted(zip(ids, texts)), strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.key, row.start, row.ids) == (key, start, want)
        start += len(want)


def test_empty_table(spark, documents, tmp_path):
    write_token_files(documents([]), f"{tmp_path}/files", PATH)
    assert read_token_files(spark, f"{tmp_path}/files").count() == 0

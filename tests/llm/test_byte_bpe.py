import base64
import hashlib
import os
import random

import numpy as np
import tiktoken

from barline.llm.byte_bpe import encoding_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_equals_tiktoken(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(12)
    parts = ["It's", "don't", "'S", "'ll", " ", "  ", "\n", "\t", " ", " ", "Ünï", "é", "漢字", "٣", "½", "12", "345", "!?", "<|endoftext|>", "😀", "\0", "_", "word", "Word"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(500)] + [None, "", " " * 300, "ab" * 3000]
    rows = {r.doc_id: r for r in encoding_digests(documents(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = known.encode_ordinary(text or "")
        want = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert (rows[i].n_tokens, rows[i].ids_sha256, rows[i].decoded_sha256) == want, text


def test_empty_table(documents):
    assert encoding_digests(documents([])).count() == 0

"""Addresses, numbers and cards here are made up for the tests."""

import hashlib
import random
import re

from barline.llm.personal_data import span_digests

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain(text):
    """Counts of each kind and the digest of all spans, by regular expressions alone."""
    found = {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if valid(k, m[0])] for k, p in KINDS.items()}
    listed = ",".join(f"{k}:{a}:{b}" for k, spans in found.items() for a, b in spans)
    return (*map(len, found.values()), hashlib.sha256(listed.encode()).hexdigest())


def test_equals_plain_regular_expressions(documents):
    rng = random.Random(11)
    parts = [
        "jo.doe@mail.example.org", "a@b", "x@y..z", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
        "+49 (30) 1234567", "+1", "+12345678901234567", "00000000000000", "é", "日本", "😀", " ", " ", "-", ".", "12", "word", "\n", "IBAN DE89370400440532013000",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)] + [None, "", "7" * 5000, parts[0] * 500]
    rows = {r.doc_id: r for r in span_digests(documents(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        row = rows[i]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone, row.base_sha256) == plain(text), text


def test_empty_table(documents):
    assert span_digests(documents([])).count() == 0

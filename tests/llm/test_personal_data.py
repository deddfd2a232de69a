"""Spans of personal data against plain regular expressions. All addresses and numbers are made up."""

import hashlib
import random
import re

import pytest

from sitepulse.llm.personal_data import digest

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    d = [int(c) for c in digits[::-1]]
    return sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(d)) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    found = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(PLAIN.items())
             for m in re.finditer(p, text) if valid(k, m.group())]
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(found)]


def random_texts():
    r = random.Random(11)
    parts = ["a@b.example", "_x@y", "@", ".", "-", " ", "+", "1", "22", "4111 1111 1111 1111", "4111111111111111",
             "10.0.0.255", "256.1.1.1", "0001.2.3.4", "+1 (555) 010-9999", "é", "漢😀", "\n", "c.d", "00", "5-5", "(", ")"]
    return ["".join(r.choices(parts, k=r.randint(1, 14))) for _ in range(4000)]


@pytest.fixture(scope="module")
def texts(prose):
    return random_texts() + [None, "", "7" * 60_000, "a" * 60_000, "a." * 30_000 + "@b.c", "+" * 5_000,
                             prose(1, 5_000) + " last@end.example", "1.1" * 5_000, "a@b.c " * 300]


def test_always_reported_kinds_match_plain_patterns(make_docs, texts):
    for r in digest(make_docs(texts)).collect():
        want = plain_spans(texts[r.doc_id] or "")
        base = [s for s in r.spans.split(",") if s and s.split(":")[0] in PLAIN]
        assert base == want, texts[r.doc_id][:200]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(s.startswith(k + ":") for s in want) for k in PLAIN]


def test_checksums_and_context(make_docs):
    texts = ["pay to account GB82 WEST 1234 5698 7654 32 now", "code GB82WEST12345698765432", "GB83WEST12345698765432",
             "her SSN is 078-05-1120.", "part 078-05-1120"]
    spans = [r.spans for r in digest(make_docs(texts)).orderBy("doc_id").collect()]
    assert spans == ["iban:15:42", "iban:5:27", "", "national_id:11:22", ""]


def test_context_on_both_sides_and_in_lists(make_docs):
    texts = ["SSN 123-45-6789, 219-09-9999", "123-45-6789 (SSN)", "219-09-9999, 123-45-6789: social security",
             "SSN" + " " * 60 + "123-45-6789" + " " * 60 + "SSN", "é SSN: " + "123-45-6789 " * 40]
    spans = [r.spans for r in digest(make_docs(texts)).orderBy("doc_id").collect()]
    assert spans == ["national_id:4:15,national_id:17:28", "national_id:0:11", "national_id:0:11,national_id:13:24", "",
                     ",".join(f"national_id:{a}:{a + 11}" for a in range(7, 487, 12))]


def test_null_ids_and_empty_table(make_docs):
    assert digest(make_docs([])).collect() == []
    assert digest(make_docs(["x@y.example"] * 2, [None, None])).count() == 2


def test_tens_of_thousands_of_matches_in_one_text(make_docs):
    n = 40_000
    (row,) = digest(make_docs(["é a@b.ex\n" * n])).collect()
    assert row.n_email == n and row.spans.endswith(f",email:{9 * n - 7}:{9 * n - 1}")

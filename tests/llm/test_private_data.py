"""Known formats agree with plain regular expressions; contexts reveal further identifiers.

All personal data in these texts is made up for the test."""

import hashlib
import re

import pytest

from carelens.llm import private_data
from carelens.llm.jobs import personal_data
from tests.llm.cases import SCHEMA, odd_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        checked = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(checked) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, p in PATTERNS.items() for m in re.finditer(p, text) if holds(kind, m[0])]


TRICKY = [
    "a@b@c.com x@@y.z.de @q.com .@a.b a@b.c@d.e é.x@mail.example.com a@-.- b@c..d x%+@a_b.com",
    "1.2.3.4.5.6.7.8 256.1.1.1 0255.000.1.1 1.1.1 9.9.9.9. 1.2.3.4-5",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 41111111111111114111 0000000000000 4111 1111 1111 1111 7",
    "+1 (234) 555-0134 +12 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 +49.30.5550.134) ++1234567890- +x",
    "+1 4111111111111111 1.2.3.4@example.com", "", "@", "+", "1" * 5000 + ".1.1.1",
]


@pytest.mark.parametrize("text", TRICKY)
def test_formats_match_as_plain_patterns_do(text):
    if len(text) > 4000:  # too long for Python to read as a number
        assert private_data.formatted_spans(text) == []
    else:
        assert [f"{private_data.KINDS[k]}:{a}:{b}" for k, a, b in private_data.formatted_spans(text)] == plain_spans(text)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_formats_in_a_table(spark, data_root, table):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/{table}/documents.parquet").collect()}
    rows = personal_data(spark, f"{data_root}/{table}").collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in spans) for k in PATTERNS]
        assert row.spans.split(",")[:len(spans)] == (spans or row.spans.split(",")[:0])


def found(text: str, spans: str) -> set[str]:
    places = [s.split(":") for s in spans.split(",") if s.startswith("contextual")]
    return {text[int(a):int(b)] for _, a, b in places}


def test_contexts_lead_to_unseen_identifiers(spark):
    texts = [f"For questions please reach me at user{i}@mail.example.com today." for i in range(6)]
    # First step: values that stand where addresses stand.
    texts += [f"Or reach me at 555-0{i}42 instead." for i in range(3)]
    # Second step: a phrase that only such values support, and a value only it introduces.
    texts += [f"We noted customer callback: 555-0{i}42 yesterday." for i in range(3)] + ["We noted customer callback: KX-9981723 yesterday."]
    # Numbers that follow words of any kind stay.
    texts += [f"The town sold {i}4000 tickets to 1500{i} people at noon" for i in range(9)] + ["He ate at noon and sat at home at 12:30:15 at last"] * 9
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {texts[r.doc_id]: found(texts[r.doc_id], r.spans) for r in private_data.private_spans(docs).collect()}
    assert set().union(*got.values()) == {"555-0042", "555-0142", "555-0242", "KX-9981723"}
    assert all(values for text, values in got.items() if "callback" in text or "instead" in text)


def test_odd_documents_and_many_values(spark):
    many = " ".join(f"mail a{i}@b.example.com or {i:07d}" for i in range(3000))
    rows = odd_documents() + [(5000, many, "en", "a", 0)] * 2
    rows += [(6000 + i, f"{before}1234567 x@a.com", "en", "a", 0) for i, before in enumerate(["", " ", "word ", " " * 500, "x" * 500 + " ", "\"", "( \""])]
    got = private_data.private_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert [r.n_email for r in got if r.doc_id == 5000] == [3000, 3000]
    assert private_data.private_spans(spark.createDataFrame([], SCHEMA)).count() == 0

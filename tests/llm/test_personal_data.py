"""Personal data against plain regular expressions; all data is made up for the test."""

import re

from civicpulse.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "", None, "nothing here", "a@b.com_x@d.com a@b@c.com x@y .a@b.c.", "1.2.3.4.5.6.7.8 300.1.1.1.2 0001.02.3.4",
    "é😀 +1 (310) 555-4510 4111 1111 1111 1111 😀 a@b.de", "+1+1+1234567890", "4111-1111-1111-1111 5500 0000 0000 0004 1234567",
    "9" * 3000, "mail " + "x@y.com " * 500, "call +1 (310) 555-4510 or +1 (310) 555-4511, from 10.0.0.1",
]


def accepted(kind, text):
    digits = [int(c) for c in re.sub("[^0-9]", "", text)]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_plain_rules_and_additions(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(TEXTS):
        expected = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if accepted(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in found[i] if s.base] == expected
        assert all(s.end <= len(text or "") for s in found[i])


def test_mask_keeps_all_else(spark):
    docs = spark.createDataFrame([(1, "é write to a@b.com, now", 7), (2, None, 8), (3, "clean", 9)], "doc_id long, text string, row int")
    assert [tuple(r) for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()] == [(1, "é write to [email], now", 7), (2, None, 8), (3, "clean", 9)]


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_unreliable_labelers_lose_weight():
    counts = {("card", "111111"): 500, ("card", "000000"): 500, ("card", "111110"): 250, ("card", "000001"): 250}
    belief = personal_data.estimate_reliability(counts)
    assert belief["card", "111110"] > 0.9 > 0.1 > belief["card", "000001"]

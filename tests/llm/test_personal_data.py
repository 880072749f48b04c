"""Personal data: patterns against their plain regular expressions, and labels carried by the field."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F
from rows import frame, odd_texts

from cardwatch.llm import personal_data

# Addresses and numbers are made up for the test.
TEXTS = [
    "mail a.b@c.org, x@y.z_q@r.st and @no.one a@b q@@w.ee ü@x.yz.",
    "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.004 999999.1.1.1 1.2.3",
    "card 4111 1111-1111 1111 and 4111111111111112 and 4111111111111111 4",
    "call +44 (20) 7946-0958 or +1 2 or +123456789012345678 now +33.1.23.45.67.89.",
    "\U0001f600 +49 30 1234567 then again 030 1234567 and 49 30 1234567 much later",
    "+" * 50 + "@" * 50 + "1." * 50,
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    order = list(PATTERNS)
    found = [
        (m.start(), order.index(kind), m.end())
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if fits(kind, m[0])
    ]
    return ",".join(f"{order[k]}:{s}:{e}" for s, k, e in sorted(found))


def test_pattern_spans_match_the_regular_expressions(spark, tmp_path):
    rows = list(enumerate(odd_texts() + TEXTS + [" ".join(TEXTS)]))
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in personal_data.personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        want = expected(text)
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text
        assert (got[i].n_email, got[i].n_phone) == (want.count("email:"), want.count("phone:"))
        assert set(filter(None, want.split(","))) <= set(got[i].spans.split(","))


def test_field_labels_repeated_numbers_and_leaves_others(spark):
    known = "reach me at +49 30 1234567 any time"
    rows = [(i, f"+49 30 55512{i:02} or order 1234567{i:02}") for i in range(30)]
    rows += [(100, f"{known}; {'filler ' * 300} fax 49 30 1234567, order 987654321"), (None, None), (7, "")]
    docs = frame(spark, rows).withColumn("spans", F.lit(1))
    field = personal_data.fit_field(docs)
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, field).collect()}
    text = rows[30][1]
    assert [text[s.start : s.end] for s in got[100].spans] == ["+49 30 1234567", "49 30 1234567"]
    assert len(got[100].base) == 1 and len(got[3].spans) == 1
    assert personal_data.find_personal_data(docs.limit(0), personal_data.fit_field(docs.limit(0))).count() == 0


def test_repeats_stay_labelled_in_a_large_corpus(spark):
    # Numbers are made up for the test.
    text = "call +1 212 555 0187, order 3141592653, then 212 555 0187, order 2718281828" + ", or 2125550187" * 50
    unrelated = [(i, f"orders {2_000_000_000 + i} and {3_000_000_000 + i} and {4_000_000_000 + i}") for i in range(3000)]
    for others in ([], unrelated):
        docs = frame(spark, [(-1, text), *others])
        found = personal_data.find_personal_data(docs, personal_data.fit_field(docs)).filter("size(spans) > 0").collect()
        assert [r.doc_id for r in found] == [-1]
        assert [text[s.start : s.end] for s in found[0].spans] == [
            "+1 212 555 0187", "212 555 0187", *["2125550187"] * 50
        ]


def test_the_word_before_decides_about_a_repeated_number(spark):
    # Numbers are made up for the test.
    text = "call +1 212 555 0187 or dial 212 555 0187, see invoice 2125550187"
    corpus = [(i, f"invoice {2_000_000_000 + 7919 * i} of today, call +1 303 555 {1000 + i}") for i in range(400)]
    docs = frame(spark, [(-1, text), *corpus])
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs)).filter("doc_id = -1").first()
    assert [text[s.start : s.end] for s in found.spans] == ["+1 212 555 0187", "212 555 0187"]


def test_long_mentions_are_found(spark):
    # Made-up addresses; the second one ends a long link.
    text = "john.doe@example.test wrote john.doe@" + "x" * 300
    docs = frame(spark, [(1, text)])
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs)).first()
    assert [(s.start, s.end) for s in found.spans] == [(0, 21), (28, len(text))]
